-- uses: unique_events, consent_state
WITH renamed AS (
    SELECT
        event_id, ts, environment, analytics,
        coalesce(c.replaced_by, e.event_name) AS name,
        if(name = 'claim_submitted', claim_id, transaction_id) AS own_key,
        name IN ('payment_completed', 'claim_submitted') AS converts
    FROM unique_events AS e
    JOIN consent_state USING (event_id)
    LEFT JOIN event_catalog AS c ON c.event_name = e.event_name
),
tested AS (
    SELECT
        *,
        CASE
            WHEN name IS NULL THEN 'unapproved'
            WHEN name NOT IN (SELECT event_name FROM event_catalog WHERE NOT deprecated)
                AND name NOT IN ('user_engagement', 'os_update', 'app_update') THEN 'unapproved'
            WHEN environment IN ('debug', 'staging') THEN 'non_production'
            WHEN NOT analytics AND name NOT IN ('consent_granted', 'consent_declined', 'consent_updated')
                THEN 'no_consent'
            WHEN converts AND coalesce(own_key, '') = '' THEN 'missing_key'
        END AS failure
    FROM renamed
)
SELECT
    event_id, name AS event_name,
    coalesce(failure, if(
        converts AND row_number() OVER (PARTITION BY failure, name, own_key ORDER BY ts, event_id) > 1,
        'duplicate', 'trusted'
    )) AS verdict
FROM tested
