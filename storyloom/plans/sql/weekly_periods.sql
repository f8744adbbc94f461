SELECT CAST(date_trunc('week', day) AS DATE) AS week_monday, min(day) AS period_start,
       max(day) AS period_end,
       strftime(min(day), '%Y%m%d') || '-' || strftime(max(day), '%Y%m%d') AS label
FROM valid GROUP BY 1
