SELECT * EXCLUDE (cut, split_name) FROM matrices WHERE cut = 'window' AND split_name = 'score'
