-- uses: unique_events, backend_ids
SELECT event_id, event_name, business_key, backend_statuses
FROM unique_events
JOIN backend_ids USING (event_name, business_key)
WHERE NOT succeeded
