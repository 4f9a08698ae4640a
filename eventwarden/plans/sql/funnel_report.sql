-- Rates and minutes are rounded to whole tenths first, which keeps a half exact.
-- The percentiles are exact here, as the job's sketch is for up to a few thousand attempts.
-- uses: funnel_segments
SELECT
    platform, claim_type, started, step_1, step_2, step_3, step_4, uploaded, submitted,
    round(1000 * step_1 / started) / 10 AS cvr_start_to_s1,
    round(1000 * step_2 / nullif(step_1, 0)) / 10 AS cvr_s1_to_s2,
    round(1000 * step_3 / nullif(step_2, 0)) / 10 AS cvr_s2_to_s3,
    round(1000 * step_4 / nullif(step_3, 0)) / 10 AS cvr_s3_to_s4,
    round(1000 * uploaded / nullif(step_4, 0)) / 10 AS cvr_s4_to_upload,
    round(1000 * submitted / nullif(uploaded, 0)) / 10 AS cvr_upload_to_submit,
    round(1000 * submitted / started) / 10 AS overall_cvr,
    round(p25_micros / 6000000) / 10 AS p25_minutes,
    round(p50_micros / 6000000) / 10 AS p50_minutes,
    round(p90_micros / 6000000) / 10 AS p90_minutes,
    round(1000 * submitted_with_docs / nullif(submitted, 0)) / 10 AS pct_submitted_with_docs,
    -- The alert thresholds and their labels, most serious first.
    CASE
        WHEN overall_cvr < 55 THEN 'P0 — overall conversion below 55% (baseline 64%)'
        WHEN cvr_s2_to_s3 < 72 THEN 'P1 — step 2→3 drop-off below 72% (baseline 82%)'
        WHEN cvr_s3_to_s4 < 74 THEN 'P1 — step 3→4 drop-off below 74% (baseline 84%)'
        WHEN cvr_upload_to_submit < 85 THEN 'P1 — upload→submit drop below 85% (baseline 93%)'
        WHEN p90_minutes > 45 THEN 'P2 — p90 time-to-submit above 45 min (baseline 28 min)'
    END AS alert_flag
FROM funnel_segments
