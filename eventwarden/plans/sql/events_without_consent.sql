-- uses: event_rows, consent_state
SELECT
    event_name, platform, if(choice_micros IS NULL, 'unknown', 'declined') AS consent_status,
    if(is_custom, 'custom', 'automatic') AS kind, count(*) AS events, count(DISTINCT nullif(device, '')) AS devices
FROM event_rows
JOIN consent_state USING (event_id)
WHERE NOT analytics AND event_name NOT IN ('consent_granted', 'consent_declined', 'consent_updated')
GROUP BY ALL
