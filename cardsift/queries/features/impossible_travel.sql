WITH stops AS (
    SELECT DISTINCT cc_num, t, trans_num, merch_lat AS lat, merch_long AS long
    FROM (${card_timeline})
    WHERE abs(merch_lat) <= 90 AND abs(merch_long) <= 180
),
legs AS (SELECT *, lag(stops) OVER (PARTITION BY cc_num ORDER BY t, trans_num, lat, long) AS origin FROM stops)
SELECT cc_num AS customer_id, origin.trans_num AS previous_transaction_id, trans_num AS transaction_id,
       t AS transaction_timestamp,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(lat - origin.lat) / 2) ** 2
           + cos(radians(origin.lat)) * cos(radians(lat)) * sin(radians(long - origin.long) / 2) ** 2))) AS distance_km,
       (epoch_us(t) - epoch_us(origin.t)) / 1000000 AS elapsed_seconds
FROM legs
WHERE distance_km > 100 AND distance_km > elapsed_seconds / 4
