WITH alerts AS (
    SELECT *, transaction_amount::VARCHAR::DECIMAL(38, 20) AS amount,
           round(fraud_probability::VARCHAR::DECIMAL(30, 20), 4) * 100 AS chance
    FROM (${send_critical_alerts})
)
SELECT count(*)::INTEGER AS alert_count,
       format('CRITICAL Fraud Alert: {} transactions detected', count(*)) AS header,
       '$' || format('{:,.2f}', round(coalesce(sum(amount), 0), 2)) AS total_at_risk,
       string_agg(
           concat_ws(' | ', transaction_id, coalesce('$' || format('{:,.2f}', round(amount, 2)), 'n/a'),
                     format('{:.2f}%', chance), strftime(transaction_timestamp, '%Y-%m-%d %H:%M:%S')),
           chr(10) ORDER BY alert_rank
       ) FILTER (alert_rank <= 5) AS details,
       CASE WHEN count(*) > 5 THEN format('{} more high-risk transactions not shown', count(*) - 5) END AS footer
FROM alerts
HAVING count(*) > 0
