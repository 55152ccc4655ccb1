SELECT * FROM price_slice
