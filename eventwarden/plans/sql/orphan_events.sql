-- uses: event_rows
WITH last_week AS (
    SELECT *, if(event_name = 'claim_submitted', 'claim_started', 'purchase_initiated') AS opening_event
    FROM event_rows
    WHERE shard_age BETWEEN 1 AND 7
)
SELECT event_id, event_name, ts AS event_timestamp, device AS user_pseudo_id, platform, event_date, opening_event
FROM last_week AS c
ANTI JOIN last_week AS o
    ON o.event_name = c.opening_event AND o.device = c.device AND o.event_date = c.event_date AND o.ts < c.ts
WHERE is_conversion
