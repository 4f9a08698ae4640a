-- uses: gated_calls
SELECT
    call_id, event, if(event = 'claim_submitted', claim_id, transaction_id) AS business_key,
    environment, page_name, accepted, reject_reason, missing_params
FROM gated_calls
