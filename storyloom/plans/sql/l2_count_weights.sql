SELECT id, term, count / sqrt(sum(count * count) OVER (PARTITION BY id)) AS weight FROM counts
