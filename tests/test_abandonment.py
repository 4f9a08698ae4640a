import pytest

from eventwarden.operators.abandonment import claim_features, score_abandonment
from eventwarden.plans import lifecycle
from tests.building import YESTERDAY, days_ago, event, create_df
from tests.comparing import row_multiset, collect_by_key


def test_features_use_only_session_events_before_claim_start(spark):
    rows = [
        event("error_occurred", 0, session_id="s"),
        event("claim_started", 0, session_id="s", claim_id="simultaneous"),
        event("claim_started", 5, session_id="s", claim_id="simultaneous"),
        event("claim_started", 1, session_id="s", claim_id="later"),
        event("claim_started", 1, session_id="other", claim_id="elsewhere"),
        event("submit_claim", -9, claim_id="elsewhere"),
        event("claim_submitted", claim_id="never started"),
    ]
    assert collect_by_key(
        claim_features(create_df(spark, rows)), "claim_id", "after_error", "abandoned"
    ) == {
        "simultaneous": (0, True),
        "later": (1, True),
        "elsewhere": (0, False),
    }


@pytest.mark.parametrize(
    ("abandoned", "submitted", "expected"), [(0, 0, 0.5), (3, 0, 0.8), (1, 1, 0.5)]
)
def test_insufficient_history_falls_back_to_base_rate(
    spark, abandoned, submitted, expected
):
    training_ids = [f"old {i}" for i in range(abandoned + submitted)]
    rows = [
        event("claim_started", day=days_ago(9), claim_id=claim_id)
        for claim_id in training_ids
    ]
    rows += [
        event("claim_submitted", claim_id=claim_id)
        for claim_id in training_ids[:submitted]
    ]
    rows.append(event("claim_started", claim_id="new"))
    scores = score_abandonment(create_df(spark, rows), YESTERDAY)
    assert collect_by_key(scores, "claim_id", "abandon_probability") == {
        "new": pytest.approx(expected)
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_scores_meet_min_auc_and_are_calibrated_and_deterministic(
    spark, samples, scale
):
    scores, rerun_scores = (
        lifecycle.claim_abandonment_model(spark, str(samples / scale)) for _ in "12"
    )
    claims = scores.toPandas()
    n_abandoned = claims.abandoned.sum()
    n_submitted = (~claims.abandoned).sum()
    rank_sum = claims.abandon_probability.rank()[claims.abandoned].sum()
    auc = (rank_sum - n_abandoned * (n_abandoned + 1) / 2) / (n_abandoned * n_submitted)
    assert auc > 0.66
    assert claims.abandon_probability.mean() == pytest.approx(
        claims.abandoned.mean(), abs=0.05
    )
    assert row_multiset(scores) == row_multiset(rerun_scores)
