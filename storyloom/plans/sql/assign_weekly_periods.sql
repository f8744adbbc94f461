, weeks AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS wk, min(day) AS period_start, max(day) AS period_end
  FROM valid GROUP BY 1
)
SELECT v.id, v.day, w.period_start, w.period_end
FROM valid v JOIN weeks w ON CAST(date_trunc('week', v.day) AS DATE) = w.wk
