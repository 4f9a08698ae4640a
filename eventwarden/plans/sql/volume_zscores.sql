-- Going through text rounds a double as it is written, halves away from zero.
-- uses: daily_volume
SELECT
    event_date, platform, event_name,
    -- The events of each priority.
    CASE
        WHEN event_name IN (
            'payment_completed', 'claim_submitted', 'login_success', 'signup_completed', 'consent_granted'
        ) THEN 'P0'
        WHEN event_name IN (
            'purchase_initiated', 'payment_failed', 'onboarding_step_completed', 'claim_started', 'document_uploaded'
        ) THEN 'P1'
        ELSE 'P2'
    END AS event_priority,
    daily_count,
    v.rolling_avg::VARCHAR::DECIMAL(18, 1)::DOUBLE AS rolling_avg_7d,
    v.rolling_stddev::VARCHAR::DECIMAL(18, 1)::DOUBLE AS rolling_stddev_7d,
    v.z_score::VARCHAR::DECIMAL(18, 2)::DOUBLE AS z_score,
    v.dod_change_pct::VARCHAR::DECIMAL(18, 1)::DOUBLE AS dod_change_pct,
    CASE WHEN abs(v.z_score) > 3 THEN 'CRITICAL' WHEN abs(v.z_score) > 2 THEN 'WARNING' ELSE 'OK' END AS alert_status,
    CASE WHEN daily_count < rolling_avg THEN 'DROP' WHEN daily_count > rolling_avg THEN 'SPIKE' ELSE 'STABLE' END
        AS direction
FROM daily_volume AS v
WHERE event_date >= '2026-03-09' AND rolling_avg >= 100
    AND event_name NOT IN ('user_engagement', 'screen_view', 'session_start', 'app_open', 'os_update', 'app_update')
