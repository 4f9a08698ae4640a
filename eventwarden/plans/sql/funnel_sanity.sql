-- uses: funnel_report
WITH scopes AS (
    SELECT
        scope, if(scope = 'all', NULL, platform) AS platform,
        sum(started)::BIGINT AS started, sum(submitted)::BIGINT AS submitted, min(overall_cvr) AS worst_cvr,
        least(sum(step_1), sum(step_2), sum(step_3), sum(step_4), sum(uploaded)) AS narrowest
    FROM funnel_report, (VALUES ('all'), ('platform')) AS levels(scope)
    GROUP BY 1, 2
)
SELECT
    scope, platform, started, submitted,
    ((2000 * submitted + started) // (2 * started)) / 10 AS overall_cvr,
    overall_cvr BETWEEN 59 AND 69 AS near_baseline,
    worst_cvr >= 55 AS no_p0_alert,
    submitted <= narrowest AS upstream_ok,
    near_baseline AND no_p0_alert AND upstream_ok AS passed
FROM scopes
