SELECT * FROM clean_consumption
