WITH features AS (
    SELECT *, trans_date_trans_time AS t, count(*) OVER (PARTITION BY trans_num) AS copies
    FROM card_transactions
    WHERE trans_num IS NOT NULL
),
run AS (
    SELECT count(*) AS built,
           count(*) FILTER ((copies = 1 AND cc_num = cc_num AND t = t AND amt >= 0 AND is_fraud IN (0, 1)) IS NOT TRUE)
               AS failing,
           count(*) FILTER (amt < 0 OR cc_num IS NULL) AS blocking,
           count(*) FILTER (t >= TIMESTAMP '2020-10-01') AS to_score,
           blocking = 0 AND to_score > 0
               AND count(DISTINCT is_fraud) FILTER (t < TIMESTAMP '2020-10-01' AND is_fraud IN (0, 1)) = 2 AS scored
    FROM features
)
SELECT unnest(['features', 'tests', 'gate', 'score', 'alert', 'run']) AS step,
       unnest(['SUCCESS', if(failing = 0, 'SUCCESS', 'FAILED'), if(blocking = 0, 'SUCCESS', 'FAILED'),
               if(scored, 'SUCCESS', if(blocking = 0, 'FAILED', 'SKIPPED')), if(scored, 'SUCCESS', 'SKIPPED'),
               if(scored, 'SUCCESS', 'FAILED')]) AS status,
       unnest([built, failing, blocking, if(scored, to_score, 0), NULL, NULL]) AS row_count
FROM run
