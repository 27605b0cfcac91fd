SELECT * EXCLUDE (cut, split_name) FROM pairs WHERE cut = 'full' AND split_name = 'train'
