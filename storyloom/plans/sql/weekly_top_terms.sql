, per AS (
  SELECT CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_monday, token AS term,
         count(*) AS count
  FROM tok_rows GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_monday ORDER BY count DESC, term COLLATE "binary") AS rank
  FROM per
)
SELECT week_monday, CAST(rank AS INT) AS rank, term, count FROM ranked WHERE rank <= 10
