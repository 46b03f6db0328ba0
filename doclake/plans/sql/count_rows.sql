SELECT count(*) AS row_count FROM objects WHERE collection = 'calls'
