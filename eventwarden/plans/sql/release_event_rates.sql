-- uses: event_rows
WITH builds AS (
    SELECT app_version, os, rollout_micros, count(DISTINCT (device, session_id)) AS sessions
    FROM event_rows
    JOIN app_releases USING (app_version)
    WHERE os IN ('IOS', 'ANDROID') AND device <> '' AND session_id <> ''
    GROUP BY ALL
),
rates AS (
    SELECT
        app_version, os AS platform, event_name, sessions, coalesce(n, 0) AS events,
        100 * events / sessions AS per_100_sessions, rollout_micros
    FROM (FROM builds, (SELECT event_name FROM event_catalog WHERE NOT deprecated))
    LEFT JOIN (SELECT app_version, os, event_name, count(*) AS n FROM event_rows GROUP BY ALL)
        USING (app_version, os, event_name)
)
SELECT
    * EXCLUDE (rollout_micros),
    lag(app_version) OVER releases AS previous_version,
    per_100_sessions / nullif(lag(per_100_sessions) OVER releases, 0) AS rate_ratio
FROM rates
WINDOW releases AS (PARTITION BY platform, event_name ORDER BY rollout_micros, app_version)
