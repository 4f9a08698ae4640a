-- uses: validation_suite
WITH incidents AS (
    SELECT
        check_id, event_name, platform, min(priority) AS priority, min(alert_status) AS alert_status,
        count(*) AS alerts, sum(anomaly_count)::BIGINT AS anomaly_count,
        min(event_date) AS first_date, max(event_date) AS last_date,
        CASE event_name
            WHEN 'payment_completed_no_initiation' THEN 'payment_completed'
            WHEN 'claim_submitted_no_start' THEN 'claim_submitted'
            ELSE event_name
        END AS subject
    FROM validation_suite
    GROUP BY 1, 2, 3
)
SELECT
    i.* EXCLUDE (subject),
    (SELECT owner_team FROM event_catalog AS c WHERE c.event_name = i.subject) AS owner_team,
    (
        SELECT count(*) FROM audit_findings AS f
        WHERE f.event_name = i.subject
            AND (f.platform = 'both' OR i.platform = 'IOS+ANDROID' OR upper(f.platform) = upper(i.platform))
    ) AS known_findings
FROM incidents AS i
