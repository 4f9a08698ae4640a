-- uses: unique_events, consent_history
SELECT
    event_id, analytics IS TRUE AS analytics, marketing IS TRUE AS marketing,
    personalization IS TRUE AS personalization, valid_from_micros AS choice_micros
FROM unique_events AS e
ASOF LEFT JOIN consent_history AS h ON h.user_pseudo_id = e.device AND e.ts >= h.valid_from_micros
