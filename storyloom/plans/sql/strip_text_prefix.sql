SELECT id, CASE WHEN starts_with(coalesce(data, ''), 'text://') THEN substr(data, 8)
                ELSE coalesce(data, '') END AS content
FROM news_archive
