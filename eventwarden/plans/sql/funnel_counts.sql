-- uses: funnel_report
SELECT platform, claim_type, started, COLUMNS('^step_'), uploaded, submitted FROM funnel_report
