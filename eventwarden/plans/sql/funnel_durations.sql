-- uses: funnel_report
SELECT platform, claim_type, COLUMNS('_minutes$') FROM funnel_report
