-- uses: event_rows
WITH closed AS (
    SELECT
        *,
        [p.value.string_value FOR p IN event_params IF p.key = 'auth_method'][1] AS auth_method,
        [p.value.string_value FOR p IN event_params IF p.key = 'document_type'][1] AS document_type,
        [p.value.string_value FOR p IN event_params IF p.key = 'error_type'][1] AS error_type,
        coalesce(sent_amount['double_value'], sent_amount['int_value']) AS number,
        row_number() OVER (PARTITION BY event_name, business_key ORDER BY ts, event_id) AS nth_of_key,
        row_number() OVER (PARTITION BY event_name, device, step_index ORDER BY ts, event_id) AS nth_of_step
    FROM event_rows
    WHERE shard_age > 0
),
-- One column per rule: true for a violation, null outside the rule's scope.
verdicts AS (
    SELECT
        event_date, platform, event_name,
        if(is_conversion OR event_name IN ('login_success', 'logout'), coalesce(user_id, '') = '', NULL) AS "C-01",
        if(event_name IN ('payment_completed', 'payment_refunded'), coalesce(transaction_id, '') = '', NULL) AS "C-02",
        if(event_name IN ('claim_submitted', 'claim_approved', 'claim_rejected'), coalesce(claim_id, '') = '', NULL)
            AS "C-03",
        if(event_name = 'payment_completed', number IS NULL OR isnan(number) OR number <= 0, NULL) AS "C-04",
        if(event_name = 'onboarding_step_completed', coalesce(step_index, 0) NOT BETWEEN 1 AND 6, NULL) AS "C-05",
        if(event_name IN ('login_success', 'signup_completed'), auth_method IS NULL, NULL) AS "C-06",
        if(event_name = 'document_uploaded', document_type IS NULL, NULL) AS "C-07",
        if(event_name = 'payment_completed' AND business_key <> '', nth_of_key > 1, NULL) AS "U-01",
        if(event_name = 'claim_submitted' AND business_key <> '', nth_of_key > 1, NULL) AS "U-02",
        if(event_name = 'onboarding_step_completed' AND device <> '' AND step_index IS NOT NULL, nth_of_step > 1, NULL)
            AS "U-03",
        regexp_matches(event_name, '[[:upper:]]| |-') AS "CF-01",
        event_name IN (
            'submit_claim', 'notif_clicked', 'documentUploaded', 'payment_screen_view', 'user_registered', 'step_done'
        ) AS "CF-02",
        auth_method NOT IN ('email', 'google', 'apple', 'sms') AS "CF-03",
        error_type NOT IN (
            'auth_error', 'network_timeout', 'validation_failed', 'server_error', 'permission_denied',
            'session_expired', 'file_too_large', 'unsupported_format', 'payment_declined', 'unknown'
        ) AS "CF-04",
        claim_type NOT IN ('property', 'vehicle', 'health', 'travel') AS "CF-05",
        platform NOT IN ('IOS', 'ANDROID') AS "CF-06"
    FROM closed
),
severities(check_id, priority, warning_pct, critical_pct) AS (
    VALUES
        ('C-01', 'P0', 0, 1), ('C-02', 'P0', 0, 0), ('C-03', 'P0', 0, 0), ('C-04', 'P0', 0, 0),
        ('C-05', 'P1', 2, 5), ('C-06', 'P1', 1, 100), ('C-07', 'P2', 3, 100),
        ('U-01', 'P0', 0, 0), ('U-02', 'P0', 0, 0), ('U-03', 'P1', 1, 100),
        ('CF-01', 'P1', 0, 100), ('CF-02', 'P1', 0, 100), ('CF-03', 'P1', 0, 100),
        ('CF-04', 'P2', 5, 100), ('CF-05', 'P1', 0, 100), ('CF-06', 'P2', 0, 100)
)
SELECT
    DATE '2026-03-16' AS run_date, check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, priority,
    count(*) AS total, count(*) FILTER (violated) AS anomaly_count, 100 * anomaly_count / total AS anomaly_rate_pct,
    CASE
        WHEN 100 * anomaly_count > critical_pct * total THEN 'CRITICAL'
        WHEN 100 * anomaly_count > warning_pct * total THEN 'WARNING'
        ELSE 'OK'
    END AS alert_status
FROM (UNPIVOT verdicts ON COLUMNS('-') INTO NAME check_id VALUE violated)
JOIN severities USING (check_id)
GROUP BY check_id, event_date, platform, event_name, priority, warning_pct, critical_pct
