-- uses: unique_events
SELECT
    transaction_id, event_id, ts AS event_timestamp, event_date, device AS user_pseudo_id, user_id, platform,
    app_version, claim_id, amount, currency,
    [p.value.string_value FOR p IN event_params IF p.key = 'payment_method'][1] AS payment_method,
    count(*) OVER (PARTITION BY transaction_id) AS firings
FROM unique_events
WHERE event_name = 'payment_completed' AND transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts, event_id) = 1
