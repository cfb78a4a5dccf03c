-- Raw rows with the UTC time of their landing and the row rules they break.
SELECT *, make_timestamp(epoch_us(ingested_at)) AS landed,
       least(open, high, low, close) <= 0 AS is_non_positive,
       high < low OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high AS is_inconsistent
FROM raw_prices
