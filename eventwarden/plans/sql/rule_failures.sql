-- uses: rule_catalog_run
SELECT * EXCLUDE (run_date) FROM rule_catalog_run WHERE alert_status <> 'OK'
