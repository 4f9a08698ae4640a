-- Every claim and payment call with its payload defaults and its verdict.
SELECT
    * EXCLUDE (environment, page_name),
    event_name AS event,
    if(coalesce(environment, '') = '', 'production', environment) AS environment,
    coalesce(page_name, '') AS page_name,
    nullif(if(
        event_name = 'claim_submitted',
        concat_ws(', ',
            if(user_id <> '', NULL, 'user_id'), if(claim_id <> '', NULL, 'claim_id'),
            if(claim_type <> '', NULL, 'claim_type')),
        concat_ws(', ',
            if(user_id <> '', NULL, 'user_id'), if(transaction_id <> '', NULL, 'transaction_id'),
            if(amount IS NOT NULL, NULL, 'amount'), if(currency <> '', NULL, 'currency'),
            if(payment_method <> '', NULL, 'payment_method'))
    ), '') AS missing_params,
    CASE
        WHEN missing_params IS NOT NULL THEN 'missing_params'
        WHEN event_name = 'payment_completed' AND (isnan(amount) OR amount <= 0) THEN 'invalid_amount'
        WHEN analytics_consent IS NOT TRUE THEN 'no_consent'
    END AS reject_reason,
    reject_reason IS NULL AS accepted
FROM tracker_calls
WHERE event_name IN ('claim_submitted', 'payment_completed')
