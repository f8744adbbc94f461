SELECT word, CAST(len(string_split_regex(word, ' +')) AS INT) AS words
FROM (SELECT DISTINCT trim(word, ' ' || chr(9)) AS word FROM stopword_list)
WHERE word <> ''
