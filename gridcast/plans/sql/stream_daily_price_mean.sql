SELECT * FROM daily_mean_price
