-- uses: unique_events, fired_before_confirmation, fired_without_success, claims_exactly_once
-- uses: payment_facts, conflicting_outcomes, revenue_gap_streaks
WITH names(name) AS (VALUES ('claim_submitted'), ('payment_completed')),
counts(event_name, rule, failures) AS (
    SELECT
        name, 'key_populated',
        (SELECT count(*) FROM unique_events WHERE event_name = name AND coalesce(business_key, '') = '')
    FROM names
    UNION ALL
    SELECT name, 'after_confirmation', (SELECT count(*) FROM fired_before_confirmation WHERE event_name = name)
    FROM names
    UNION ALL
    SELECT name, 'only_on_success', (SELECT count(*) FROM fired_without_success WHERE event_name = name)
    FROM names
    UNION ALL
    SELECT 'claim_submitted', 'user_populated', count(*)
    FROM unique_events
    WHERE event_name = 'claim_submitted' AND coalesce(user_id, '') = ''
    UNION ALL
    SELECT 'claim_submitted', 'exactly_once', count(*) FROM claims_exactly_once
    UNION ALL
    SELECT 'payment_completed', 'no_duplicates', count(*) FROM payment_facts WHERE firings > 1
    UNION ALL
    SELECT 'payment_completed', 'exclusive_outcome', count(*) FROM conflicting_outcomes
    UNION ALL
    SELECT 'payment_completed', 'revenue_tolerance', count(*) FROM revenue_gap_streaks
)
SELECT *, failures = 0 AS passed FROM counts
