SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "binary") - 1 AS INT) AS term_id,
       count(*) AS df, sum(count) AS total
FROM counts GROUP BY term
