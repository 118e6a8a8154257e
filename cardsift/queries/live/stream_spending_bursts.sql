WITH purchases AS (
    SELECT cc_num, trans_num, trans_date_trans_time AS t, max(amt) AS amount FROM transaction_feed
    WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
),
paused AS (SELECT *, t > lag(t) OVER (PARTITION BY cc_num ORDER BY t) + INTERVAL 30 MINUTE AS after_pause FROM purchases),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cc_num ORDER BY t) AS burst FROM paused)
SELECT cc_num AS customer_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS purchase_count,
       coalesce(sum(amount), 0) AS total_amount
FROM numbered
GROUP BY cc_num, burst
HAVING count(*) >= 3
