-- uses: event_rows, release_events
WITH observed AS (
    SELECT
        app_version, rollout_micros,
        count(*) FILTER (event_name = 'payment_completed' AND coalesce(transaction_id, '') = '') AS null_transaction_id,
        count(*) FILTER (event_name = 'claim_submitted' AND coalesce(claim_id, '') = '') AS null_claim_id,
        count(nullif(business_key, '')) FILTER (event_name = 'payment_completed')
            - count(DISTINCT nullif(business_key, '')) FILTER (event_name = 'payment_completed') AS duplicate_payments,
        count(nullif(business_key, '')) FILTER (event_name = 'claim_submitted')
            - count(DISTINCT nullif(business_key, '')) FILTER (event_name = 'claim_submitted') AS duplicate_claims,
        count(*) FILTER (environment = 'debug') AS debug_events,
        count(*) FILTER (os = 'IOS') AS ios, count(*) FILTER (os = 'ANDROID') AS android
    FROM release_events
    GROUP BY 1, 2
),
baselines AS (
    SELECT o.app_version, count(*) FILTER (os = 'IOS') AS ios_then, count(*) FILTER (os = 'ANDROID') AS android_then
    FROM observed AS o
    JOIN event_rows ON ts < rollout_micros AND ts >= rollout_micros - 720 * 3600000000
    GROUP BY 1
    HAVING android_then > 0
)
SELECT app_version, check_name, n::DOUBLE AS observed, n = 0 AS passed
FROM (UNPIVOT observed ON COLUMNS('^(null|duplicate|debug)_') INTO NAME check_name VALUE n)
UNION ALL
SELECT
    app_version, 'platform_parity',
    100 * abs(ios * android_then - ios_then * android) / nullif(ios_then * android, 0) AS shift, (shift < 30) IS TRUE
FROM observed
LEFT JOIN baselines USING (app_version)
