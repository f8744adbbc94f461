, idf AS (
  SELECT term, ln((1.0 + (SELECT n FROM n_docs)) / (1.0 + count(*))) + 1.0 AS idf
  FROM counts GROUP BY term
), raw AS (SELECT c.id, c.term, c.count * i.idf AS w FROM counts c JOIN idf i USING (term))
SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw
