WITH distances AS (
    SELECT *,
           CASE WHEN abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180 AND abs(merch_long) <= 180 THEN
               2 * 6371 * asin(least(1, sqrt(
                   sin(radians(merch_lat - lat) / 2) ** 2
                   + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2)))
           END AS distance_km
    FROM card_transactions
    WHERE trans_num IS NOT NULL
)
SELECT trans_num AS transaction_id, cc_num AS customer_id, trans_date_trans_time AS transaction_timestamp, distance_km,
       avg(distance_km) FILTER (cc_num IS NOT NULL) OVER (PARTITION BY cc_num) AS customer_avg_distance_km,
       distance_km / nullif(customer_avg_distance_km, 0) AS distance_ratio
FROM distances
