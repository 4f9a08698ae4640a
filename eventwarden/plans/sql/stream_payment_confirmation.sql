-- uses: unique_events
SELECT
    event_id, e.transaction_id, ts AS event_timestamp, min(b.confirmed_micros) AS confirmed_micros,
    if(count(b.confirmed_micros) = 0, 'unconfirmed', if(ts < min(b.confirmed_micros), 'early', 'confirmed')) AS verdict
FROM unique_events AS e
LEFT JOIN (FROM backend_payments WHERE status = 'succeeded') AS b
    ON b.transaction_id = e.transaction_id AND b.confirmed_micros BETWEEN ts - 3600000000 AND ts + 3600000000
WHERE event_name = 'payment_completed' AND e.transaction_id <> ''
GROUP BY 1, 2, 3
