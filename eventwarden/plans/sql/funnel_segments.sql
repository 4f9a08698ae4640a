-- The started attempts per segment: how many reach each stage, and how long submitting takes.
-- uses: funnel_attempts
SELECT
    upper(platform) AS platform,
    claim_type,
    count(*) AS started,
    count(*) FILTER (did_step_1 = 1) AS step_1,
    count(*) FILTER (did_step_2 = 1) AS step_2,
    count(*) FILTER (did_step_3 = 1) AS step_3,
    count(*) FILTER (did_step_4 = 1) AS step_4,
    count(*) FILTER (did_upload = 1) AS uploaded,
    count(*) FILTER (did_submit = 1) AS submitted,
    count(*) FILTER (did_submit = 1 AND did_upload = 1) AS submitted_with_docs,
    quantile_disc(ts_submitted - ts_started, 0.25) AS p25_micros,
    quantile_disc(ts_submitted - ts_started, 0.5) AS p50_micros,
    quantile_disc(ts_submitted - ts_started, 0.9) AS p90_micros
FROM funnel_attempts
WHERE did_start = 1
GROUP BY 1, 2
