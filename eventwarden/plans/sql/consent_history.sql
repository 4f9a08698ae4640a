-- uses: event_rows
WITH choices AS (
    SELECT
        device, ts, event_name,
        [p.value.string_value FOR p IN event_params IF p.key = 'consent_analytics'][1] AS on_analytics,
        [p.value.string_value FOR p IN event_params IF p.key = 'consent_marketing'][1] AS on_marketing,
        [p.value.string_value FOR p IN event_params IF p.key = 'consent_personalization'][1] AS on_personalization,
        [p.value.string_value FOR p IN event_params IF p.key = 'consent_source'][1] AS origin
    FROM event_rows
    WHERE device <> '' AND event_name IN ('consent_granted', 'consent_declined', 'consent_updated')
)
SELECT
    device AS user_pseudo_id, ts AS valid_from_micros,
    lead(ts) OVER (PARTITION BY device ORDER BY ts) AS valid_to_micros,
    min(if(event_name = 'consent_updated', on_analytics = 'granted', event_name = 'consent_granted') IS TRUE)
        AS analytics,
    min((on_marketing = 'granted') IS TRUE) AS marketing,
    min((on_personalization = 'granted') IS TRUE) AS personalization,
    min(origin) AS consent_source
FROM choices
GROUP BY device, ts
