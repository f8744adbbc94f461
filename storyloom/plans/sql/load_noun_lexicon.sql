SELECT noun, list_sort(list(DISTINCT kind)) AS kinds
FROM (SELECT regexp_replace(noun, '^\s+|\s+$', '', 'g') AS noun, kind FROM noun_lexicon)
WHERE noun <> '' GROUP BY noun
