-- uses: rule_catalog_run
SELECT
    event_date, count(*) AS evaluations,
    count(*) FILTER (alert_status = 'OK') AS passed,
    count(*) FILTER (alert_status = 'WARNING') AS warnings,
    count(*) FILTER (alert_status = 'CRITICAL') AS criticals,
    100 * passed / evaluations AS pass_rate_pct,
    count(DISTINCT check_id) FILTER (alert_status <> 'OK') AS failing_rules
FROM rule_catalog_run
GROUP BY event_date
