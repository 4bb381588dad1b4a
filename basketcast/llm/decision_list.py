"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the uncovered examples by greedily adding the condition with
the highest information gain, then pruned to the prefix that performs best on the held-out third
(Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the predicate on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_support: int = 2,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that predict the positive class of boolean ``labels``, in evaluation order.

    Learning stops when none of the three grow/prune splits of the remaining examples yields a rule
    with at least ``min_support`` more true positives than false positives.
    """
    rules, failures = [], 0
    while labels.any() and failures < 3:
        prune_mask = _stratified_fold_mask(labels, failures)
        grown_rule = _grow_rule(
            _select_rows(features, ~prune_mask), labels[~prune_mask], max_conditions
        )
        rule = _prune_rule(
            grown_rule, _select_rows(features, prune_mask), labels[prune_mask]
        )
        covered = _coverage_mask(rule, features) if rule else np.zeros_like(labels)
        if (
            _class_margin(labels[covered]) >= min_support
            and _class_margin(labels[covered & prune_mask]) > 0
        ):
            rules.append(rule)
            features = _select_rows(features, ~covered)
            labels = labels[~covered]
            failures = 0
        else:
            failures += 1
    return rules


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule as text, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(col(condition.feature)) for condition in rule)
        )
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr


def _grow_rule(features: Features, labels: np.ndarray, max_conditions: int) -> Rule:
    rule = ()
    while len(rule) < max_conditions and labels.any() and not labels.all():
        candidates = [
            _find_best_split(name, features[name], labels) for name in features
        ]
        score, condition = max(candidates, key=lambda candidate: candidate[0])
        if score[0] <= 0:
            break
        rule += (condition,)
        covered = condition.holds(features[condition.feature])
        features, labels = _select_rows(features, covered), labels[covered]
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, margin), condition)`` for a feature's best split.

    The margin is the standardized gap between the values around the threshold, and breaks ties.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return (0.0, 0.0), None
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    row_counts = np.stack([rows_below, len(values) - rows_below])
    positive_counts = np.stack([positives_below, labels.sum() - positives_below])
    gains = positive_counts * np.log2(
        np.maximum(positive_counts, 1) / row_counts / labels.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_index : split_index + 2]
    condition = Condition(feature, bool(above), float(low + high) / 2)
    return (gains[above, split_index], (high - low) / values.std()), condition


def _prune_rule(rule: Rule, features: Features, labels: np.ndarray) -> Rule:
    """Return the rule prefix that scores best on these examples, or the shortest on a tie."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _class_margin(labels[_coverage_mask(prefix, features)]),
        default=(),
    )


def _stratified_fold_mask(labels: np.ndarray, fold: int) -> np.ndarray:
    """Return a mask that selects a third of the positive and a third of the negative examples."""
    return np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == fold


def _coverage_mask(rule: Rule, features: Features) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.feature]) for condition in rule)
    )


def _class_margin(labels: np.ndarray) -> int:
    return 2 * int(labels.sum()) - len(labels)


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}
