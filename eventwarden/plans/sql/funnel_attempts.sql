-- uses: event_rows
WITH steps AS (
    SELECT
        *,
        if(event_name = 'claim_step_completed', 'step ' || step_index, event_name) AS stage,
        [
            if(regexp_full_match(piece, '\s*[+-]?[0-9]+\s*'), TRY_CAST(piece AS BIGINT), NULL)
            FOR piece IN string_split(app_version, '.')
        ] AS numbers
    FROM event_rows
    WHERE shard_age BETWEEN 1 AND 30 AND user_id IS NOT NULL
        AND event_name IN ('claim_started', 'claim_step_completed', 'document_uploaded', 'claim_submitted')
),
attempts AS (
    SELECT
        coalesce(claim_id, device || '-' || (ts // 1800000000)) AS attempt_key,
        max(COLUMNS(['user_id', 'platform', 'claim_id', 'claim_type', 'app_version'])),
        list(stage) AS stages,
        min(ts) FILTER (stage = 'claim_started') AS ts_started,
        min(ts) FILTER (stage = 'claim_submitted') AS ts_submitted
    FROM steps
    WHERE os <> 'ANDROID' OR numbers[1] <> 4 OR numbers[2] >= 12
    GROUP BY 1
)
SELECT
    attempt_key, user_id, platform, claim_id, coalesce(claim_type, 'unknown') AS claim_type, app_version,
    list_contains(stages, 'claim_started')::INTEGER AS did_start,
    list_contains(stages, 'step 1')::INTEGER AS did_step_1,
    list_contains(stages, 'step 2')::INTEGER AS did_step_2,
    list_contains(stages, 'step 3')::INTEGER AS did_step_3,
    list_contains(stages, 'step 4')::INTEGER AS did_step_4,
    list_contains(stages, 'document_uploaded')::INTEGER AS did_upload,
    list_contains(stages, 'claim_submitted')::INTEGER AS did_submit,
    ts_started, ts_submitted
FROM attempts
