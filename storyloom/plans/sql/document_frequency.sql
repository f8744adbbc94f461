SELECT term, count(*) AS df, ln((1.0 + (SELECT n FROM n_docs)) / (1.0 + count(*))) + 1.0 AS idf
FROM counts GROUP BY term
