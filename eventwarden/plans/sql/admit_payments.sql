-- uses: gated_calls
SELECT
    call_id, event, environment, page_name, user_id, transaction_id, if(isnan(amount), NULL, amount) AS amount,
    currency, payment_method, coalesce(claim_id, '') AS claim_id, accepted, reject_reason, missing_params
FROM gated_calls
WHERE event = 'payment_completed'
