SELECT * FROM replies WHERE endpoint = 'TIME_SERIES_DAILY'
