-- uses: volume_zscores
SELECT
    *,
    format(
        '[{}] {} on {} — {} events vs {:.1f} expected (z={:.2f}, {}, {:.1f}% DoD)',
        alert_status, event_name, platform, daily_count, rolling_avg_7d, z_score, direction, abs(dod_change_pct)
    ) AS alert_message
FROM volume_zscores
WHERE alert_status <> 'OK'
