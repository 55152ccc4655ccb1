SELECT count(*) AS n_rows, min(TimeUTC) AS first_time, max(TimeUTC) AS last_time,
       list_sort(list(DISTINCT upper(regexp_replace(PriceArea, '\s', '', 'g')))) AS areas,
       min(DayAheadPriceEUR) AS min_eur, max(DayAheadPriceEUR) AS max_eur,
       avg(DayAheadPriceEUR) AS mean_eur, min(DayAheadPriceDKK) AS min_dkk,
       max(DayAheadPriceDKK) AS max_dkk, avg(DayAheadPriceDKK) AS mean_dkk
FROM spot_prices
