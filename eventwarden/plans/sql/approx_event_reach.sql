-- The true counts, which the job's sketches equal for up to a few thousand devices.
-- uses: event_rows
WITH sent AS (
    SELECT event_date, event_name, device, count(*) AS n
    FROM event_rows
    WHERE event_name IS NOT NULL AND device <> ''
    GROUP BY ALL
),
days AS (
    SELECT event_date, event_name, sum(n)::BIGINT AS events, count(*) AS devices FROM sent GROUP BY ALL
)
SELECT d.*, count(DISTINCT s.device) AS devices_7d
FROM days AS d
JOIN sent AS s ON s.event_name = d.event_name AND s.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
