"""Abandonment prediction: which started claims will never be submitted."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import midnight_micros
from eventwarden.functions.events import (
    EVENT_ORDER,
    SESSION_KEYS,
    has_session_keys,
    has_event_name,
    upper_platform,
)
from eventwarden.functions.logic import holds
from eventwarden.functions.params import param, string_params
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.events import extract_params, filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import first_per_key, lookup
from eventwarden.operators.rules import CLAIM_TYPES
from eventwarden.operators.sessions import NOTIFICATION_OPENS
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import CLAIM_SUBMISSIONS

# Features that flag events occurring earlier in the session in which a claim is started.
SESSION_SIGNALS = {
    "after_error": ("error_occurred",),
    "after_notification": NOTIFICATION_OPENS,
    "after_failure": ("login_failed", "document_upload_failed", "payment_failed"),
    "after_install": ("first_open",),
    "after_browsing": ("policy_viewed", "search_performed", "chat_opened"),
}
FEATURES = (
    *SESSION_SIGNALS,
    *(f"is_{claim_type}" for claim_type in CLAIM_TYPES),
    "on_ios",
    "signed_in",
)

# The lasso penalty drops features whose effect is within about this many standard errors of zero.
NOISE_DEVIATIONS = 2


@dataclass(frozen=True)
class AbandonmentModel:
    """A logistic regression model over the binary features from :func:`claim_features`."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability that a claim is abandoned."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def claim_features(events: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``abandoned`` label for each started claim.

    To prevent target leakage, features use only the start event and strictly earlier events in
    the same session.
    """
    is_submission = has_event_name(*CLAIM_SUBMISSIONS)
    claim_events = select_with_barrier(
        filter_events(events, ["claim_started", *CLAIM_SUBMISSIONS]),
        *string_params("claim_id", "session_id", "claim_type"),
        *EVENT_ORDER,
        "event_name",
        "user_pseudo_id",
        upper_platform(),
        is_not_blank(param("user_id")).alias("signed_in"),
    )
    claim_starts = first_per_key(
        claim_events.filter(is_not_blank("claim_id")),
        ["claim_id"],
        order=[is_submission, *EVENT_ORDER],
        abandoned=~F.bool_or(is_submission),
    ).filter(~is_submission)

    signals = filter_events(
        events, [name for names in SESSION_SIGNALS.values() for name in names]
    )
    first_signal_times = (
        extract_params(signals, {"session_id": "string"})
        .filter(has_session_keys())
        .groupBy(*SESSION_KEYS)
        .agg(
            *(
                F.min(F.when(has_event_name(*names), F.col("event_timestamp"))).alias(
                    signal
                )
                for signal, names in SESSION_SIGNALS.items()
            )
        )
    )
    features = {
        **{
            signal: F.col(signal) < F.col("event_timestamp")
            for signal in SESSION_SIGNALS
        },
        **{
            f"is_{claim_type}": F.col("claim_type") == claim_type
            for claim_type in CLAIM_TYPES
        },
        "on_ios": F.col("platform") == "IOS",
        "signed_in": F.col("signed_in"),
    }
    return lookup(claim_starts, first_signal_times, SESSION_KEYS).select(
        "claim_id",
        F.col("event_timestamp").alias("started_micros"),
        "abandoned",
        *(holds(features[name]).cast("double").alias(name) for name in FEATURES),
    )


def fit_abandonment(claims: DataFrame) -> AbandonmentModel:
    """Fit the model to claims with known outcomes.

    Claims are first aggregated into weighted rows by features and label. This gives the same fit
    as individual claims, but each iteration reads at most a few thousand rows regardless of input
    size. The rows are summed in a fixed order so that results are exactly reproducible.
    """
    counts = claims.groupBy(
        *FEATURES, F.col("abandoned").cast("double").alias("label")
    ).count()
    training_data = materialize(
        counts.repartition(1).sortWithinPartitions(*counts.columns)
    )
    label_counts = dict(training_data.groupBy("label").sum("count").collect())
    n_abandoned = label_counts.get(1, 0)
    n_submitted = label_counts.get(0, 0)
    if not n_abandoned or not n_submitted:
        return AbandonmentModel(math.log((n_abandoned + 1) / (n_submitted + 1)), {})

    n_claims = n_abandoned + n_submitted
    standard_error = math.sqrt(n_abandoned * n_submitted / n_claims**3)
    regression = LogisticRegression(
        weightCol="count",
        regParam=NOISE_DEVIATIONS * standard_error,
        elasticNetParam=1.0,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = regression.fit(assembler.transform(training_data))
    weights = dict(zip(FEATURES, map(float, model.coefficients.toArray()), strict=True))
    return AbandonmentModel(model.intercept, weights)


def score_abandonment(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on claims started before ``cutoff_date`` (UTC) and score those started on or after."""
    claims = materialize(claim_features(events))
    is_recent = F.col("started_micros") >= midnight_micros(cutoff_date)
    model = fit_abandonment(claims.filter(~is_recent))
    return claims.filter(is_recent).select(
        "claim_id", "abandoned", model.probability().alias("abandon_probability")
    )
