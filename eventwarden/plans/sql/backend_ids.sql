-- What the backend knows of each transaction and claim.
SELECT
    event_name, business_key,
    count(*) FILTER (status = 'succeeded') > 0 AS succeeded,
    min(confirmed_micros) FILTER (status = 'succeeded') AS confirmed_micros,
    coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS backend_statuses
FROM (
    SELECT 'payment_completed', transaction_id, status, confirmed_micros FROM backend_payments
    UNION ALL
    SELECT 'claim_submitted', claim_id, status, confirmed_micros FROM backend_claims
) AS states(event_name, business_key, status, confirmed_micros)
WHERE business_key <> ''
GROUP BY ALL
