-- uses: unique_events, expected_params, duplicate_gaps, fired_before_confirmation, fired_without_success
-- uses: consent_state
WITH audited AS (
    SELECT event_name, platform, priority, owner_team
    FROM event_catalog, (VALUES ('IOS'), ('ANDROID')) AS mobile(platform)
    WHERE NOT deprecated AND list_contains(string_split(upper(platforms), '|'), platform)
),
sent AS (
    SELECT a.event_name, a.platform, e.event_id, e.event_name AS sent_name, e.app_version
    FROM unique_events AS e
    JOIN event_catalog AS c USING (event_name)
    JOIN audited AS a ON a.platform = e.os AND a.event_name IN (c.event_name, c.replaced_by)
),
shown AS (
    SELECT *, 'naming_inconsistency' AS issue_type FROM sent WHERE sent_name <> event_name
    UNION ALL
    SELECT *, 'missing_parameter' FROM sent
    WHERE event_id IN (SELECT event_id FROM expected_params WHERE required AND is_absent)
    UNION ALL
    SELECT *, 'event_duplication' FROM sent WHERE event_id IN (SELECT event_id FROM duplicate_gaps)
    UNION ALL
    SELECT *, 'trigger_timing' FROM sent
    WHERE event_id IN (SELECT event_id FROM fired_before_confirmation UNION SELECT event_id FROM fired_without_success)
    UNION ALL
    SELECT *, 'pre_consent_tracking' FROM sent
    WHERE event_id IN (SELECT event_id FROM consent_state WHERE choice_micros IS NULL)
        AND sent_name NOT IN ('consent_granted', 'consent_declined', 'consent_updated')
),
builds AS (
    SELECT
        event_name, platform, app_version, rollout_micros, count(*) AS build_events,
        lead(app_version) OVER (PARTITION BY event_name, platform ORDER BY rollout_micros, app_version) AS next_version
    FROM sent
    JOIN app_releases USING (app_version)
    GROUP BY 1, 2, 3, 4
),
issues AS (
    SELECT
        event_name, platform, issue_type AS found_type, sum(hits)::BIGINT AS total_hits,
        last(app_version ORDER BY rollout_micros, app_version) FILTER (100 * hits > build_events)
            AS last_affected_version,
        last(next_version ORDER BY rollout_micros, app_version) FILTER (100 * hits > build_events) AS fix_version
    FROM (SELECT event_name, platform, app_version, issue_type, count(*) AS hits FROM shown GROUP BY ALL)
    LEFT JOIN builds USING (event_name, platform, app_version)
    GROUP BY 1, 2, 3
)
SELECT
    event_name, platform,
    coalesce(found_type, if(total IS NULL, 'missing_implementation', 'approved')) AS issue_type,
    CASE issue_type WHEN 'pre_consent_tracking' THEN 'P0' WHEN 'approved' THEN 'P2' ELSE priority END AS severity,
    owner_team, coalesce(total, 0) AS events, coalesce(total_hits, 0) AS affected, last_affected_version, fix_version
FROM audited
LEFT JOIN (SELECT event_name, platform, count(*) AS total FROM sent GROUP BY ALL) USING (event_name, platform)
LEFT JOIN issues USING (event_name, platform)
