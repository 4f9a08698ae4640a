-- uses: first_open_milestones
SELECT
    count(*) AS new_installs,
    count(*) FILTER (tracked_micros < answered_micros) AS pre_consent_custom_events,
    count(tracked_micros) FILTER (answered_micros IS NULL) AS missing_consent_event,
    ((20000 * pre_consent_custom_events + new_installs) // nullif(2 * new_installs, 0)) / 100 AS violation_rate_pct
FROM first_open_milestones
