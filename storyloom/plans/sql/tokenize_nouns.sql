SELECT id, CAST(pos AS INT) AS pos, token FROM tok_rows
