SELECT id, day, date, title, source, code, content FROM valid
WHERE day BETWEEN DATE '2020-04-27' AND DATE '2020-05-03'
