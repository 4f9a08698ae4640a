-- uses: gated_calls, unique_events, migrate_taxonomy, backend_ids
WITH calls AS (
    SELECT
        event_name, if(event_name = 'claim_submitted', claim_id, transaction_id) AS business_key,
        count(DISTINCT call_id) FILTER (accepted) AS accepted_count,
        count(DISTINCT call_id) FILTER (NOT accepted) AS rejected_count,
        first(reject_reason ORDER BY called_micros, call_id) FILTER (NOT accepted) AS reject_reason
    FROM gated_calls
    GROUP BY 1, 2
),
logged AS (
    SELECT
        m.event_name, if(m.event_name = 'claim_submitted', e.claim_id, m.transaction_id) AS business_key,
        count(DISTINCT event_id) AS event_count
    FROM migrate_taxonomy AS m
    JOIN unique_events AS e USING (event_id)
    WHERE m.event_name IN ('payment_completed', 'claim_submitted')
    GROUP BY 1, 2
),
conversions AS (
    SELECT * FROM calls FULL JOIN logged USING (event_name, business_key)
)
SELECT
    event_name, business_key, coalesce(accepted_count, 0) AS accepted_calls,
    coalesce(rejected_count, 0) AS rejected_calls, coalesce(event_count, 0) AS events,
    CASE
        WHEN accepted_calls > 0 AND events > 0 THEN 'delivered'
        WHEN accepted_calls > 0 THEN 'lost'
        WHEN rejected_calls > 0 AND events > 0 THEN 'leaked'
        WHEN rejected_calls > 0 THEN 'blocked'
        ELSE 'bypassed'
    END AS outcome,
    reject_reason, succeeded IS TRUE AS backend_succeeded
FROM conversions
LEFT JOIN backend_ids USING (event_name, business_key)
WHERE business_key <> ''
