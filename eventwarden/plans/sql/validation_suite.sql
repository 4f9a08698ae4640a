-- uses: alert_history_backfill
SELECT * EXCLUDE (run_date) FROM alert_history_backfill WHERE run_date = DATE '2026-03-16'
