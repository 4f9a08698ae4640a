-- uses: unique_events
SELECT id_kind, business_id, count(*) AS events, count(DISTINCT nullif(device, '')) AS devices, min(ts) AS first_micros
FROM (
    SELECT 'transaction_id', transaction_id, device, ts
    FROM unique_events ANTI JOIN backend_payments USING (transaction_id)
    UNION ALL
    SELECT 'claim_id', claim_id, device, ts
    FROM unique_events ANTI JOIN backend_claims USING (claim_id)
) AS strays(id_kind, business_id, device, ts)
WHERE business_id <> ''
GROUP BY ALL
