SELECT DISTINCT day AS period_start, day AS period_end, strftime(day, '%Y%m%d') AS label FROM valid
