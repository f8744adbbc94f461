-- shared prefix: archive rows with their strictly parsed day and timestamp
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(date, ''), '[0-9]{8}')
         THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS p_day,
    CASE WHEN regexp_full_match(coalesce(dttm, ''), '[0-9]{14}')
          AND CAST(substr(dttm, 9, 2) AS INT) <= 23
          AND CAST(substr(dttm, 11, 2) AS INT) <= 59
          AND CAST(substr(dttm, 13, 2) AS INT) <= 59
         THEN try_strptime(dttm, '%Y%m%d%H%M%S') END AS p_ts
  FROM news_archive
), valid AS (
  SELECT id, p_day AS day, p_ts AS date, titl AS title, sour AS source, cod2 AS code,
         data AS content
  FROM parsed WHERE p_day IS NOT NULL AND p_ts IS NOT NULL
)
