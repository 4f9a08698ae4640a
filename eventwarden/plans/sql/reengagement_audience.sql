-- The tables hold no shard after the run date, so all of the log is known to the run.
-- uses: unique_events, migrate_taxonomy, consent_state, consent_snapshot_upsert
WITH submitted_claims AS (
    SELECT claim_id FROM unique_events WHERE event_name IN ('claim_submitted', 'submit_claim') AND claim_id <> ''
),
actions AS (
    SELECT
        m.user_id, e.event_name, ts, m.step_index, nullif(e.claim_id, '') AS claim_id,
        CASE WHEN shard_date - event_date BETWEEN 0 AND 21 THEN event_date ELSE shard_date END AS active_on,
        then_.analytics AND coalesce(environment, '') NOT IN ('debug', 'staging') AS usable,
        bool_and((now_.analytics AND now_.marketing) IS TRUE) OVER (PARTITION BY m.user_id) AS permitted,
        e.event_name IN ('onboarding_started', 'onboarding_step_completed', 'step_done') AS is_onboarding
    FROM unique_events AS e
    JOIN (SELECT DISTINCT event_id, user_id, step_index FROM migrate_taxonomy) AS m USING (event_id)
    JOIN consent_state AS then_ USING (event_id)
    LEFT JOIN consent_snapshot_upsert AS now_ ON now_.user_pseudo_id = e.device
    WHERE e.device <> '' AND m.user_id <> ''
),
accounts AS (
    SELECT
        user_id,
        max(step_index) FILTER (is_onboarding AND step_index BETWEEN 1 AND 6) AS last_onboarding_step,
        max(active_on) AS last_active,
        (DATE '2026-03-16' - last_active)::INTEGER AS days_inactive,
        bool_or(event_name = 'claim_started' AND claim_id IS NOT NULL AND claim_id NOT IN (FROM submitted_claims))
            AS has_open_claim,
        max(ts) FILTER (event_name = 'claim_started' AND claim_id IS NULL) AS started_without_id,
        max(ts) FILTER (event_name IN ('claim_submitted', 'submit_claim')) AS last_submitted,
        bool_or(is_onboarding) AND NOT bool_or(event_name = 'onboarding_completed') AS onboarding_open
    FROM actions
    WHERE usable AND permitted
    GROUP BY user_id
)
SELECT
    user_id, segment,
    CASE
        WHEN days_inactive < 2 THEN NULL
        WHEN has_open_claim THEN 'claim_unfinished'
        WHEN started_without_id IS NOT NULL AND (last_submitted >= started_without_id) IS NOT TRUE
            THEN 'claim_unfinished'
        WHEN onboarding_open THEN 'onboarding_stalled'
        WHEN days_inactive >= 14 THEN 'dormant'
    END AS "trigger",
    last_onboarding_step, last_active, days_inactive
FROM accounts
JOIN (
    SELECT user_id, first(segment ORDER BY segment IS NULL, created_date NULLS LAST, segment) AS segment
    FROM crm_users
    GROUP BY user_id
) USING (user_id)
WHERE "trigger" IS NOT NULL
