-- uses: unique_events, expected_params, backend_ids, consent_state
SELECT *, params_ok AND timing_ok AND user_ok AND consent_ok AND unique_ok AS valid
FROM (
    SELECT
        event_id, event_name,
        event_id NOT IN (SELECT event_id FROM expected_params WHERE required AND is_absent AND param <> 'user_id')
            AS params_ok,
        (confirmed_micros <= ts) IS TRUE AS timing_ok,
        (user_id <> '') IS TRUE AS user_ok,
        analytics AS consent_ok,
        (business_key <> '' AND device <> '' AND session_id <> '') IS NOT TRUE
            OR row_number() OVER (PARTITION BY event_name, business_key, device, session_id ORDER BY ts, event_id) = 1
            AS unique_ok
    FROM unique_events
    JOIN consent_state USING (event_id)
    LEFT JOIN backend_ids USING (event_name, business_key)
    WHERE is_conversion
)
