-- uses: event_rows, claim_facts
SELECT
    upper(platform) AS platform, app_version, count(*) AS claims,
    count(*) FILTER ('document_uploaded' IN names) AS tracked,
    count(*) FILTER ('documentUploaded' IN names AND NOT 'document_uploaded' IN names) AS retired_only,
    100 * tracked / claims AS coverage_pct
FROM claim_facts
JOIN (SELECT claim_id, list(event_name) AS names FROM event_rows GROUP BY claim_id) USING (claim_id)
WHERE has_documents = 'true'
GROUP BY 1, 2
