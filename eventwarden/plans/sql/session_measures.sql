-- uses: unique_events
WITH earlier AS (
    SELECT
        c.event_id,
        (c.ts - max(e.ts) FILTER (e.event_name = 'claim_started')) // 1000000 AS seconds,
        count(DISTINCT e.step_index) FILTER (e.event_name = 'claim_step_completed') AS steps,
        count(*) FILTER (e.event_name = 'payment_failed') > 0 AS failed
    FROM (FROM unique_events WHERE is_conversion AND device <> '' AND session_id <> '') AS c
    LEFT JOIN unique_events AS e ON e.device = c.device AND e.session_id = c.session_id AND e.ts < c.ts
    GROUP BY c.event_id, c.ts
)
SELECT
    event_id, event_name,
    if(event_name = 'claim_submitted', seconds, NULL) AS time_to_submit_seconds,
    if(event_name = 'claim_submitted', steps, NULL) AS step_count,
    if(event_name = 'payment_completed', failed, NULL) AS is_retry,
    coalesce(
        time_to_submit_seconds <> [p.value.int_value FOR p IN event_params IF p.key = 'time_to_submit_seconds'][1]
        OR step_count <> [p.value.int_value FOR p IN event_params IF p.key = 'step_count'][1]
        OR is_retry::VARCHAR <> [p.value.string_value FOR p IN event_params IF p.key = 'is_retry'][1],
        false
    ) AS mismatch
FROM unique_events
LEFT JOIN earlier USING (event_id)
WHERE is_conversion
