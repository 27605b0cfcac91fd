SELECT * EXCLUDE (cut) FROM matrices WHERE cut = 'per_source'
