-- shared prefix: every tagged article with its tokens, and the token rows
WITH toks AS (
  SELECT id, date, regexp_extract_all(lower(coalesce(nouns, '')), '[\pL\pN_]{2,}') AS t
  FROM tagged_news
), tok_rows AS (
  SELECT id, date, unnest(t) AS token, unnest(generate_series(0, len(t) - 1)) AS pos
  FROM toks WHERE len(t) > 0
), counts AS (
  SELECT id, token AS term, count(*) AS count FROM tok_rows GROUP BY id, token
), n_docs AS (SELECT count(*) AS n FROM tagged_news)
