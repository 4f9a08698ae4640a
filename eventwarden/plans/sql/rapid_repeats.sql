-- uses: unique_events
WITH gaps AS (
    SELECT
        *,
        ts - lag(ts) OVER (
            PARTITION BY
                device, event_name, session_id, step_index,
                [p.value.string_value FOR p IN event_params IF p.key = 'screen_name'][1]
            ORDER BY ts, event_id
        ) AS gap_micros
    FROM unique_events
    WHERE device <> '' AND event_name NOT IN ('payment_completed', 'claim_submitted', 'submit_claim')
)
SELECT
    event_name, platform, app_version, count(*) AS events,
    count(*) FILTER (gap_micros < 1000000) AS callback_races,
    count(*) FILTER (gap_micros BETWEEN 1000000 AND 30000000) AS double_taps,
    100 * (callback_races + double_taps) / events AS repeat_pct,
    count(DISTINCT device) FILTER (gap_micros <= 30000000) AS repeat_devices
FROM gaps
GROUP BY 1, 2, 3
