-- uses: unique_events
SELECT
    transaction_id,
    count(*) FILTER (event_name = 'payment_completed') AS completed_events,
    count(*) FILTER (event_name = 'payment_failed') AS failed_events,
    replace(last(event_name ORDER BY ts, event_name), 'payment_', '') AS last_outcome
FROM unique_events
WHERE event_name IN ('payment_completed', 'payment_failed') AND transaction_id <> ''
GROUP BY transaction_id
HAVING completed_events > 0 AND failed_events > 0
