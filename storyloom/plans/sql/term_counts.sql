SELECT id, term, count FROM counts
