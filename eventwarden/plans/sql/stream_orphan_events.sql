-- uses: unique_events
WITH conversions AS (
    SELECT *, if(event_name = 'claim_submitted', 'claim_started', 'purchase_initiated') AS missing_event
    FROM unique_events
    WHERE is_conversion
)
SELECT event_id, event_name, device AS user_pseudo_id, platform, event_date, missing_event
FROM conversions AS c
ANTI JOIN unique_events AS o
    ON o.event_name = c.missing_event AND o.device = c.device AND o.event_date = c.event_date AND o.ts < c.ts
