SELECT * FROM clean_supply
