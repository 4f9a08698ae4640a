-- uses: event_rows
WITH devices AS (
    SELECT
        min(ts) FILTER (is_custom) AS tracked,
        min(ts) FILTER (user_id <> '') AS identified,
        min(ts) FILTER (event_name = 'consent_granted') AS granted,
        min(ts) FILTER (session_id <> '') AS began,
        first(session_id ORDER BY ts, event_id) FILTER (session_id <> '') AS first_session,
        list(session_id) FILTER (event_name IN ('consent_granted', 'consent_declined')) AS answered_in
    FROM event_rows
    WHERE device <> ''
    GROUP BY device
),
examined(rule_id, ts, violated) AS (
    SELECT 'P-01', tracked, granted IS NULL OR tracked < granted FROM devices
    UNION ALL
    SELECT 'P-02', identified, granted IS NULL OR identified < granted FROM devices
    UNION ALL
    SELECT 'P-03', began, list_contains(answered_in, first_session) IS NOT TRUE FROM devices
    UNION ALL
    SELECT 'P-04', ts, [p.value.string_value FOR p IN event_params IF p.key = 'consent_source'][1] IS NULL
    FROM event_rows
    WHERE event_name IN ('consent_granted', 'consent_declined', 'consent_updated')
)
SELECT
    rule_id, date_trunc('week', make_timestamp(ts))::DATE AS week_start,
    if(rule_id = 'P-04', 'P1', 'P0') AS priority,
    count(*) AS total, count(*) FILTER (violated) AS violations, 100 * violations / total AS violation_pct,
    CASE
        WHEN violations = 0 OR (rule_id = 'P-03' AND 20 * violations <= total) THEN 'OK'
        WHEN rule_id IN ('P-01', 'P-02') THEN 'CRITICAL'
        ELSE 'WARNING'
    END AS alert_status
FROM examined
WHERE ts IS NOT NULL
GROUP BY 1, 2
