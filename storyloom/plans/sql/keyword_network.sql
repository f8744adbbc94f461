, df AS (SELECT term, count(*) AS n FROM counts GROUP BY term)
, pairs AS (
  SELECT x.term, y.term AS partner, count(*) AS a
  FROM counts x JOIN counts y ON x.id = y.id AND x.term <> y.term GROUP BY ALL
), cells AS (
  SELECT p.term, p.partner, a, f.n - a AS b, s.n - a AS c, (SELECT n FROM n_docs) - f.n - s.n + a AS d,
         f.n AS first, s.n AS second, (SELECT n FROM n_docs) AS n
  FROM pairs p JOIN df f ON f.term = p.term JOIN df s ON s.term = p.partner
), scored AS (
  SELECT term, partner, a AS n_articles, 2 * (
      a * ln(a * n / (first::double * second))
      + CASE WHEN b > 0 THEN b * ln(b * n / (first::double * (n - second))) ELSE 0 END
      + CASE WHEN c > 0 THEN c * ln(c * n / (second::double * (n - first))) ELSE 0 END
      + CASE WHEN d > 0 THEN d * ln(d * n / ((n - first)::double * (n - second))) ELSE 0 END
    ) AS strength
  FROM cells WHERE a * n > first * second
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY round(strength, 9) DESC, partner) AS INTEGER) AS rank,
       partner, n_articles, strength
FROM scored QUALIFY rank <= 5
