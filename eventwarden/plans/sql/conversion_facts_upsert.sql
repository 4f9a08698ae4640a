-- However the shards are merged, the table equals this single load.
-- uses: unique_events
WITH firings AS (
    SELECT
        * EXCLUDE (business_key),
        if(event_name = 'payment_completed', 'payment', 'claim') AS kind,
        if(event_name = 'payment_completed', transaction_id, claim_id) AS business_key
    FROM unique_events
    WHERE event_name IN ('payment_completed', 'claim_submitted', 'submit_claim')
)
SELECT
    kind, business_key, event_id, ts AS event_timestamp, event_date, platform, user_id,
    min(shard_date) OVER same_key AS first_shard, max(shard_date) OVER same_key AS last_shard,
    count(*) OVER same_key AS firings
FROM firings
WHERE business_key <> ''
WINDOW same_key AS (PARTITION BY kind, business_key)
QUALIFY row_number() OVER (PARTITION BY kind, business_key ORDER BY ts, event_id) = 1
