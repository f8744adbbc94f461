, day_ids AS (
  SELECT id FROM tagged_news
  WHERE date >= TIMESTAMP '2020-05-01' AND date < TIMESTAMP '2020-05-02'
), w AS (
  SELECT c.id, c.term, c.count / sqrt(sum(c.count * c.count) OVER (PARTITION BY c.id)) AS weight
  FROM counts c JOIN day_ids USING (id)
), seeds AS (
  SELECT id AS seed_id, (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster
  FROM (SELECT DISTINCT id FROM w)
  QUALIFY row_number() OVER (ORDER BY id) <= 20
), centers AS (
  SELECT s.cluster, w.term, w.weight FROM seeds s JOIN w ON w.id = s.seed_id
), nx AS (
  SELECT d.id, coalesce(sum(w.weight * w.weight), 0.0) AS nx
  FROM day_ids d LEFT JOIN w USING (id) GROUP BY d.id
), nc AS (
  SELECT cluster, sum(weight * weight) AS nc FROM centers GROUP BY cluster
), dots AS (
  SELECT w.id, c.cluster, sum(w.weight * c.weight) AS dot
  FROM w JOIN centers c USING (term) GROUP BY w.id, c.cluster
), candidates AS (
  -- every article of the day against each of the 20 seeds
  SELECT nx.id, nc.cluster,
         greatest(0.0, nx.nx + nc.nc - 2.0 * coalesce(dots.dot, 0.0)) AS squared
  FROM nx CROSS JOIN nc
  LEFT JOIN dots ON dots.id = nx.id AND dots.cluster = nc.cluster
)
SELECT id, cluster, sqrt(squared) AS distance
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(squared, 9), cluster) = 1
