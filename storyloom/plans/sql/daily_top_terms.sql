, per AS (
  SELECT CAST(date AS DATE) AS day, token AS term, count(*) AS count,
         count(DISTINCT id) AS n_articles
  FROM tok_rows GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, term COLLATE "binary") AS rank
  FROM per
)
SELECT day, CAST(rank AS INT) AS rank, term, count, n_articles FROM ranked WHERE rank <= 10
