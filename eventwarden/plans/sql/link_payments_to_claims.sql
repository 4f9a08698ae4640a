-- uses: payment_facts, claim_facts
SELECT
    p.transaction_id, p.claim_id, p.event_timestamp AS paid_micros,
    CASE
        WHEN c.claim_id IS NOT NULL THEN 'linked'
        WHEN p.claim_id <> '' THEN 'claim_not_found'
        ELSE 'no_claim_id'
    END AS link_status,
    c.claim_type, c.event_timestamp AS submitted_micros,
    nullif(p.user_id, '') = nullif(c.user_id, '') AS same_user
FROM payment_facts AS p
LEFT JOIN claim_facts AS c ON c.claim_id = p.claim_id
