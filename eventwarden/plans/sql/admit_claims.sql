-- uses: gated_calls
SELECT
    call_id, event, environment, page_name, user_id, claim_id, claim_type,
    if(has_documents, 'true', 'false') AS has_documents, accepted, reject_reason, missing_params
FROM gated_calls
WHERE event = 'claim_submitted'
