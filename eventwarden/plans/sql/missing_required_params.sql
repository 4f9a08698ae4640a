-- uses: expected_params
SELECT
    event_name, platform, param, count(*) AS total, count(*) FILTER (is_absent) AS missing,
    100 * missing / total AS missing_pct
FROM app_events
JOIN expected_params USING (event_id)
WHERE required
GROUP BY 1, 2, 3
HAVING missing > 0
