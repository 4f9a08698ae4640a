-- uses: event_rows
WITH RECURSIVE steps AS (
    SELECT
        claim_id, os, ts, event_id,
        CASE
            WHEN event_name = 'claim_started' THEN 1
            WHEN event_name = 'claim_step_completed' AND step_index BETWEEN 1 AND 4 THEN step_index + 1
            WHEN event_name = 'document_uploaded' THEN 6
            WHEN event_name = 'claim_submitted' THEN 7
        END AS stage
    FROM event_rows
    WHERE claim_id <> ''
),
entered AS (
    FROM steps WHERE stage = 1 QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ts, event_id) = 1
),
walk AS (
    SELECT claim_id, os, stage, ts, NULL::BIGINT AS waited FROM entered
    UNION ALL
    SELECT w.claim_id, w.os, s.stage, min(s.ts), min(s.ts) - w.ts
    FROM walk AS w
    JOIN steps AS s ON s.claim_id = w.claim_id AND s.stage = w.stage + 1 AND s.ts > w.ts
    GROUP BY w.claim_id, w.os, s.stage, w.ts
),
totals AS (
    SELECT
        os AS platform, wanted::INTEGER AS stage, count(*) FILTER (walk.stage = wanted) AS claims,
        sum(waited) FILTER (walk.stage = wanted) AS waited
    FROM walk, range(1, 8) AS stages(wanted)
    GROUP BY os, wanted
)
SELECT
    platform, stage, claims,
    100 * claims / nullif(lag(claims) OVER (PARTITION BY platform ORDER BY stage), 0) AS pct_of_previous,
    waited::DOUBLE / nullif(claims * 1e6, 0) AS avg_seconds
FROM totals
