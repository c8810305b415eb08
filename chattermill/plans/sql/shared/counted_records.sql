SELECT * FROM valid_records WHERE lang IS NOT NULL
