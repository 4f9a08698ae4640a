-- uses: unique_events, conversion_facts_upsert
WITH opens AS (
    SELECT
        *,
        coalesce(
            nullif([p.value.string_value FOR p IN event_params IF p.key = 'campaign_id'][1], ''),
            nullif([p.value.string_value FOR p IN event_params IF p.key = 'notif_id'][1], '')
        ) AS campaign_id
    FROM unique_events
    WHERE event_name IN ('notification_opened', 'notif_clicked')
),
credited AS (
    SELECT o.campaign_id, f.kind
    FROM conversion_facts_upsert AS f
    JOIN unique_events AS c USING (event_id)
    JOIN opens AS o ON o.device = c.device AND o.session_id = c.session_id AND o.ts < c.ts
    WHERE c.device <> '' AND c.session_id <> ''
    QUALIFY row_number() OVER (PARTITION BY f.event_id ORDER BY o.ts DESC, o.event_id) = 1
)
SELECT
    campaign_id, count(*) FILTER (kind LIKE 'notif%') AS opens,
    count(*) FILTER (kind = 'notif_clicked') AS legacy_opens,
    count(*) FILTER (kind = 'claim') AS claims, count(*) FILTER (kind = 'payment') AS payments
FROM (FROM credited UNION ALL SELECT campaign_id, event_name FROM opens)
GROUP BY campaign_id
