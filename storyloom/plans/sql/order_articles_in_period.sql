SELECT id, day AS period_start, date,
       CAST(row_number() OVER (PARTITION BY day ORDER BY date, id) AS INT) AS rank
FROM valid
