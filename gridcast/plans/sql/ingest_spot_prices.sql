SELECT * FROM clean_spot_prices
