SELECT id, day, date, title, source, code, content FROM valid
