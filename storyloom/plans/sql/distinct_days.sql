SELECT day, count(*) AS n_articles FROM valid GROUP BY day
