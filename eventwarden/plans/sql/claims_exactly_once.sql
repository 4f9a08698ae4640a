-- uses: unique_events, backend_ids
SELECT
    business_key AS claim_id, count(event_id) AS firings, if(firings = 0, 'missing', 'duplicated') AS problem,
    confirmed_micros
FROM backend_ids
LEFT JOIN unique_events USING (event_name, business_key)
WHERE event_name = 'claim_submitted' AND succeeded
GROUP BY business_key, confirmed_micros
HAVING firings <> 1
