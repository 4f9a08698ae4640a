-- uses: unique_events, settled_payments
SELECT event_id, transaction_id, platform, app_version, e.amount AS event_amount, b.amount AS backend_amount
FROM unique_events AS e
JOIN settled_payments AS b USING (transaction_id)
WHERE event_name = 'payment_completed' AND b.amount > 0
    AND e.amount BETWEEN 99 * b.amount::DECIMAL(28, 2) AND 101 * b.amount::DECIMAL(28, 2)
