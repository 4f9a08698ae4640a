-- uses: release_events, event_validity, post_release_checks, reconciliation_checks
WITH judged AS (
    SELECT
        e.app_version, e.event_name, e.event_id, v.params_ok AND v.user_ok AS payload_ok, v.timing_ok, v.consent_ok,
        NOT EXISTS (
            FROM post_release_checks AS c
            WHERE c.app_version = e.app_version AND NOT c.passed
                AND NOT regexp_matches(
                    c.check_name, if(e.event_name = 'claim_submitted', 'transaction|payment', 'claim')
                )
        ) AS release_ok,
        NOT EXISTS (
            FROM reconciliation_checks AS r
            WHERE r.event_date = e.event_date AND NOT r.passed
                AND (r.signal = 'claim_count') = (e.event_name = 'claim_submitted')
        ) AS reconciliation_ok
    FROM release_events AS e
    JOIN event_validity AS v USING (event_id)
)
SELECT
    app_version, event_name, count(DISTINCT event_id) AS events, bool_and(COLUMNS('_ok$')),
    bool_and(payload_ok AND timing_ok AND consent_ok AND release_ok AND reconciliation_ok) AS signed_off
FROM judged
GROUP BY 1, 2
