SELECT id, date, title, nouns FROM tagged_news
WHERE date >= TIMESTAMP '2020-05-01 00:00:00' AND date < TIMESTAMP '2020-05-02 00:00:00'
ORDER BY date, id LIMIT 200
