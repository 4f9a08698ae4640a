-- uses: event_rows
WITH devices AS (
    SELECT
        first(os ORDER BY ts, event_id) FILTER (event_name = 'signup_started') AS platform,
        list(CASE
            WHEN event_name = 'signup_started' THEN 1
            WHEN event_name = 'signup_completed' THEN 2
            WHEN event_name = 'onboarding_started' THEN 3
            WHEN event_name = 'onboarding_step_completed' AND step_index BETWEEN 1 AND 6 THEN step_index + 3
            WHEN event_name = 'onboarding_completed' THEN 10
        END) AS stages
    FROM event_rows
    WHERE device <> ''
    GROUP BY device
),
totals AS (
    SELECT
        platform, stage::INTEGER AS stage,
        count(*) FILTER (list_contains(stages, stage)) AS devices, count(*) AS entered
    FROM devices, range(1, 11) AS numbers(stage)
    WHERE list_contains(stages, 1)
    GROUP BY 1, 2
)
SELECT
    platform, stage, devices,
    100 * devices / nullif(lag(devices) OVER (PARTITION BY platform ORDER BY stage), 0) AS pct_of_previous,
    100 * devices / entered AS pct_of_first
FROM totals
