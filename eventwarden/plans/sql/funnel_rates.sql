-- uses: funnel_report
SELECT platform, claim_type, COLUMNS('cvr'), pct_submitted_with_docs FROM funnel_report
