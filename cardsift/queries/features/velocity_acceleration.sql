WITH days AS (SELECT cc_num, t::DATE AS day, count(DISTINCT trans_num) AS n FROM (${card_timeline}) GROUP BY ALL)
SELECT today.cc_num AS customer_id, today.day AS activity_date, today.n AS txn_count,
       today.n - coalesce(max(past.n) FILTER (past.day = today.day - 1), 0) AS daily_change,
       2 * daily_change - today.n + coalesce(max(past.n) FILTER (past.day = today.day - 2), 0) AS acceleration,
       coalesce(sum(past.n), 0)::BIGINT AS prior_week_count,
       7 * today.n / sum(past.n) AS surge_ratio
FROM days AS today
LEFT JOIN days AS past ON past.cc_num = today.cc_num AND past.day BETWEEN today.day - 7 AND today.day - 1
GROUP BY today.cc_num, today.day, today.n
