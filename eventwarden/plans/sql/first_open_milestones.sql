-- uses: event_rows
SELECT
    device AS user_pseudo_id,
    min(ts) FILTER (event_name = 'first_open') AS opened_micros,
    min(ts) FILTER (event_name IN ('consent_granted', 'consent_declined')) AS answered_micros,
    min(ts) FILTER (is_custom) AS tracked_micros
FROM event_rows
WHERE shard_age = 1
GROUP BY device
HAVING bool_or(event_name = 'first_open')
