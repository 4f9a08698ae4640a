-- One column per rule: true for a violation, null outside the rule's scope.
-- uses: event_rows
WITH verdicts AS (
    SELECT
        shard_date, platform, event_name,
        shard_date - event_date > 1 AS "T-01",
        shard_date - event_date < 0 AS "T-02",
        upper([p.value.string_value FOR p IN event_params IF p.key = 'platform'][1]) <> os AS "CS-01",
        upper(operating_system) <> os AS "CS-02",
        [p.value.string_value FOR p IN event_params IF p.key = 'app_version'][1] <> app_version AS "CS-03"
    FROM event_rows
    WHERE shard_age > 0
)
SELECT
    check_id, shard_date, platform, event_name,
    CASE WHEN check_id IN ('T-02', 'CS-02') THEN 'P2' ELSE 'P1' END AS priority,
    count(*) AS total, count(*) FILTER (violated) AS anomaly_count, 100 * anomaly_count / total AS anomaly_rate_pct,
    CASE
        WHEN 100 * anomaly_count > 5 * total THEN 'CRITICAL'
        WHEN 100 * anomaly_count > 1 * total THEN 'WARNING'
        ELSE 'OK'
    END AS alert_status
FROM (UNPIVOT verdicts ON COLUMNS('-') INTO NAME check_id VALUE violated)
GROUP BY check_id, shard_date, platform, event_name
