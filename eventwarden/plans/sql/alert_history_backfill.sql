-- The alerts of the five daily checks for a week of run dates.
-- uses: event_rows
WITH seen AS (
    SELECT
        DATE '2026-03-10' + step::INTEGER AS run_date, run_date - shard_date AS age,
        event_date, platform, os, event_name, app_version, device, ts, user_id, business_key, is_conversion
    FROM event_rows, range(7) AS runs(step)
    WHERE age > 0
),
identifiers AS (
    SELECT
        run_date, event_date, platform, event_name, app_version,
        is_conversion OR event_name IN ('claim_approved', 'login_success', 'signup_completed') AS is_core,
        count(*) AS total,
        count(*) FILTER (coalesce(user_id, '') = '')
            + count(*) FILTER (is_conversion AND coalesce(business_key, '') = '') AS bad
    FROM seen
    WHERE age <= 14 AND (is_core OR event_name IN (
        'purchase_initiated', 'payment_failed', 'claim_started', 'document_uploaded', 'onboarding_completed', 'logout'
    ))
    GROUP BY ALL
),
duplicates AS (
    SELECT run_date, event_date, platform, event_name, count(*) AS total, total - count(DISTINCT business_key) AS bad
    FROM seen
    WHERE age <= 7 AND is_conversion
    GROUP BY 1, 2, 3, 4
),
volumes AS (
    SELECT
        run_date, event_name,
        count(*) FILTER (os = 'IOS' AND run_date - event_date BETWEEN 8 AND 37) AS ios_then,
        count(*) FILTER (os = 'ANDROID' AND run_date - event_date BETWEEN 8 AND 37) AS android_then,
        count(*) FILTER (os = 'IOS' AND run_date - event_date < 8) AS ios_now,
        count(*) FILTER (os = 'ANDROID' AND run_date - event_date < 8) AS android_now
    FROM seen
    WHERE age <= 37 AND event_name NOT IN ('user_engagement', 'os_update', 'app_update')
    GROUP BY ALL
),
parity AS (
    SELECT
        *,
        abs(ios_now * android_then - ios_then * android_now) AS shift,
        nullif(ios_then * android_now, 0) AS scale,
        (ios_now = 0 AND ios_then > 100) OR (android_now = 0 AND android_then > 100) OR 2 * shift > scale AS is_critical
    FROM volumes
    WHERE android_then > 0 AND ios_then + android_then > 200 AND ios_now + android_now > 0
),
orphans AS (
    SELECT closing.*
    FROM seen AS closing
    ANTI JOIN (FROM seen WHERE age <= 7) AS opening
        ON opening.run_date = closing.run_date AND opening.device = closing.device
        AND opening.event_date = closing.event_date AND opening.ts < closing.ts
        AND opening.event_name = if(closing.event_name = 'claim_submitted', 'claim_started', 'purchase_initiated')
    WHERE closing.age <= 7 AND closing.is_conversion
)
SELECT
    run_date, 'CHECK_01_NULL_IDENTIFIERS' AS check_id, event_date, platform, event_name, app_version,
    if(is_core, 'P0', 'P1') AS priority, total, bad AS anomaly_count,
    ((20000 * bad + total) // (2 * total)) / 100 AS anomaly_rate_pct,
    if(is_core OR 100 * bad > 3 * total, 'CRITICAL', 'WARNING') AS alert_status
FROM identifiers
WHERE bad > 0
UNION ALL
SELECT
    run_date, 'CHECK_02_DUPLICATE_CONVERSIONS', event_date, platform, event_name, NULL, 'P0', total, bad,
    ((20000 * bad + total) // (2 * total)) / 100, 'CRITICAL'
FROM duplicates
WHERE bad > 0
UNION ALL
SELECT
    run_date, 'CHECK_03_NAMING_COMPLIANCE', event_date, platform, event_name, NULL, 'P1', count(*), count(*),
    NULL, 'WARNING'
FROM seen
WHERE age <= 30 AND (NOT regexp_full_match(event_name, '[a-z0-9_]*') OR event_name IN (
    'submit_claim', 'notif_clicked', 'documentUploaded', 'payment_screen_view', 'user_registered', 'step_done'
))
GROUP BY 1, 3, 4, 5
UNION ALL
SELECT
    run_date, 'CHECK_04_PLATFORM_PARITY', run_date, 'IOS+ANDROID', event_name, NULL,
    if(event_name IN ('payment_completed', 'claim_submitted', 'login_success', 'signup_completed'), 'P0', 'P1'),
    ios_now + android_now, abs(ios_now - android_now),
    ((2000 * shift + scale) // (2 * scale)) / 10, if(is_critical, 'CRITICAL', 'WARNING')
FROM parity
WHERE is_critical OR 10 * shift > 3 * scale
UNION ALL
SELECT
    run_date, 'CHECK_05_SEQUENCE_INTEGRITY', event_date, platform,
    event_name || if(event_name = 'claim_submitted', '_no_start', '_no_initiation'), NULL, 'P0', count(*), count(*),
    NULL, 'CRITICAL'
FROM orphans
GROUP BY 1, 3, 4, 5
