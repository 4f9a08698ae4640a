-- uses: event_rows
WITH periods AS (
    SELECT
        os, event_date < '2026-03-01' AS is_before,
        100 * count(*) FILTER (event_name = 'payment_completed' AND coalesce(transaction_id, '') = '')
            / nullif(count(*) FILTER (event_name = 'payment_completed'), 0) AS transaction_id_null_pct,
        100 * count(*) FILTER (is_core AND coalesce(user_id, '') = '')
            / nullif(count(*) FILTER (is_core), 0) AS user_id_null_pct,
        100 * (count(submitted) - count(DISTINCT submitted)) / nullif(count(submitted), 0) AS claim_duplicate_pct,
        count(DISTINCT event_name) FILTER (NOT regexp_full_match(event_name, '[a-z0-9_]*') OR event_name IN (
            'submit_claim', 'notif_clicked', 'payment_screen_view', 'user_registered', 'step_done'
        ))::DOUBLE AS noncompliant_names
    FROM (
        SELECT
            *,
            is_conversion OR event_name IN ('claim_approved', 'login_success', 'signup_completed') AS is_core,
            if(event_name = 'claim_submitted', nullif(claim_id, ''), NULL) AS submitted
        FROM event_rows
        WHERE event_date BETWEEN '2026-02-01' AND '2026-02-14' OR event_date BETWEEN '2026-03-02' AND '2026-03-15'
    )
    GROUP BY 1, 2
)
SELECT
    os AS platform, metric,
    coalesce(max(figure) FILTER (is_before), if(metric = 'noncompliant_names', 0, NULL)) AS before_value,
    coalesce(max(figure) FILTER (NOT is_before), if(metric = 'noncompliant_names', 0, NULL)) AS after_value
FROM periods
UNPIVOT INCLUDE NULLS (
    figure FOR metric IN (transaction_id_null_pct, user_id_null_pct, claim_duplicate_pct, noncompliant_names)
)
GROUP BY 1, 2
