-- uses: unique_events, backend_ids
SELECT
    event_id, event_name, business_key, platform, app_version, confirmed_micros, confirmed_micros - ts AS early_micros
FROM unique_events
JOIN backend_ids USING (event_name, business_key)
WHERE ts < confirmed_micros
