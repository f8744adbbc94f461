SELECT id,
  CASE WHEN p_day IS NULL AND p_ts IS NULL THEN 'both' WHEN p_day IS NULL THEN 'date' ELSE 'dttm' END AS reason,
  date AS raw_date, dttm AS raw_dttm
FROM parsed WHERE p_day IS NULL OR p_ts IS NULL
