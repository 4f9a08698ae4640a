-- uses: event_rows
WITH claims AS (
    SELECT
        os, event_name = 'claim_started' AS is_start,
        if(claim_id <> '', 'claim ' || claim_id, 'event ' || event_id) AS identity
    FROM event_rows
    WHERE event_name IN ('claim_started', 'claim_submitted')
)
SELECT
    os AS platform,
    count(*) FILTER (is_start) AS raw_starts, count(*) FILTER (NOT is_start) AS raw_submissions,
    count(DISTINCT identity) FILTER (is_start) AS unique_starts,
    count(DISTINCT identity) FILTER (NOT is_start) AS unique_submissions,
    100 * raw_submissions / nullif(raw_starts, 0) AS raw_cvr,
    100 * unique_submissions / nullif(unique_starts, 0) AS unique_cvr
FROM claims
GROUP BY os
