-- uses: event_rows, consent_state
SELECT event_id, device AS user_pseudo_id, event_name, ts AS event_timestamp, analytics AS accepted
FROM event_rows
JOIN consent_state USING (event_id)
WHERE is_custom AND event_name <> 'consent_updated'
