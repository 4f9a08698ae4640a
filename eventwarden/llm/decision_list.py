"""Learning an ordered list of threshold rules by sequential covering (IREP; Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 16
MAX_CONDITIONS = 4

# A rule must be right more often than wrong by this many standard deviations of a fair coin.
MIN_SIGNIFICANCE = 1.7
# It must also hold on this share of the examples, so that it cannot describe stray wrong labels.
MIN_SUPPORT = 0.001


@dataclass(frozen=True)
class Condition:
    """A statistic is above a threshold, or is not."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: pd.DataFrame | Column) -> pd.Series | Column:
        """Evaluate on a table of examples or on a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Reject a row that meets all of the conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: pd.DataFrame | Column) -> pd.Series | Column:
        """Evaluate on a table of examples or on a struct column."""
        return reduce(
            operator.and_, (part.holds(statistics) for part in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """The list as one ordered ``CASE``: the text of the first rule that holds, else null."""
    cases = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(rule.holds(statistics), str(rule))
    return cases


def _find_best_condition(
    examples: pd.DataFrame, is_bad: np.ndarray
) -> Condition | None:
    """The condition of the highest FOIL gain; of equals, the one with the widest margin."""
    best, best_merit = None, (1e-9, 0.0)
    for name in examples.columns:
        values, rank = np.unique(examples[name].to_numpy(float), return_inverse=True)
        if len(values) < 2:
            continue
        rows_below = np.bincount(rank).cumsum()[:-1]
        bad_below = np.bincount(rank, is_bad).cumsum()[:-1]
        sides = {
            False: (bad_below, rows_below),
            True: (is_bad.sum() - bad_below, len(is_bad) - rows_below),
        }
        for above, (bad, rows) in sides.items():
            gains = bad * np.log2(np.maximum(bad, 1e-9) / rows / is_bad.mean())
            cut = gains.argmax()
            merit = gains[cut], (values[cut + 1] - values[cut]) / (
                values[-1] - values[0]
            )
            if merit > best_merit:
                best = Condition(name, above, float(values[cut : cut + 2].mean()))
                best_merit = merit
    return best


def _grow_rule(examples: pd.DataFrame, is_bad: np.ndarray) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS and is_bad.any() and not is_bad.all():
        if not (condition := _find_best_condition(examples, is_bad)):
            break
        conditions.append(condition)
        covered = condition.holds(examples).to_numpy()
        examples = examples[covered]
        is_bad = is_bad[covered]
    return conditions


def _evaluate_rule(
    rule: Rule, examples: pd.DataFrame, is_bad: np.ndarray
) -> tuple[int, int]:
    """How many examples a rule covers, and how many more of them it gets right than wrong."""
    covered = is_bad[rule.holds(examples).to_numpy()]
    return len(covered), 2 * int(covered.sum()) - len(covered)


def _prune_rule(
    conditions: list[Condition], examples: pd.DataFrame, is_bad: np.ndarray
) -> Rule:
    """Drop the last conditions as far as that costs no accuracy on examples held out."""
    shortest_first = (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions)))
    best = max(
        shortest_first, key=lambda rule: _evaluate_rule(rule, examples, is_bad)[1]
    )
    tightest = {(part.statistic, part.above): part for part in best.conditions}
    return Rule(tuple(tightest.values()))


def learn_rules(examples: pd.DataFrame, is_bad: np.ndarray) -> list[Rule]:
    """Rules that reject the bad examples, from a table with one column per statistic.

    Each rule is grown on two thirds of the examples and pruned on the rest. The examples that it
    covers are then set aside, until the next rule would be no better than chance. Examples of
    only one kind give no rules.
    """
    rules: list[Rule] = []
    least_covered = MIN_SUPPORT * len(examples)
    while len(rules) < MAX_RULES:
        held_out = np.arange(len(examples)) % 3 == 2
        if not (conditions := _grow_rule(examples[~held_out], is_bad[~held_out])):
            break
        rule = _prune_rule(conditions, examples[held_out], is_bad[held_out])
        covered, lead = _evaluate_rule(rule, examples, is_bad)
        if covered < least_covered or lead < MIN_SIGNIFICANCE * np.sqrt(covered):
            break
        rules.append(rule)
        rest = ~rule.holds(examples).to_numpy()
        examples, is_bad = examples[rest], is_bad[rest]
    return rules
