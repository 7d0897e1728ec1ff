"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

This follows IREP* (Cohen, "Fast Effective Rule Induction", 1995): grow a conjunction on two thirds
of the examples, prune it on the rest, remove the covered examples, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MIN_PRECISION = 0.8
MIN_COVERED_SHARE = 0.002
MAX_FAILED_RULES = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on a mapping of NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each covering a subset of the positive examples."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the first matching rule as text, or null if none."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(examples: Examples, labels: np.ndarray) -> DecisionList:
    """Learn rules for the positive class. The list is empty unless both classes are present."""
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    min_support = max(2, MIN_COVERED_SHARE * len(labels))
    rng = np.random.default_rng(0)
    failures = 0
    while failures < MAX_FAILED_RULES and (remaining & labels).sum() >= min_support:
        grow_mask = rng.random(len(labels)) < 2 / 3
        conditions = _grow_rule(examples, labels, remaining & grow_mask)
        rule = _prune_rule(conditions, examples, labels, remaining & ~grow_mask)
        covered_labels = (
            labels[remaining & rule.holds(examples)] if rule else labels[:0]
        )
        if covered_labels.sum() >= max(
            min_support, MIN_PRECISION * len(covered_labels)
        ):
            rules.append(rule)
            remaining &= ~rule.holds(examples)
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Add the condition with the highest FOIL gain until no negative example is covered."""
    conditions = []
    while labels[covered].any() and not labels[covered].all():
        splits = [
            _find_best_split(feature, above, values[covered], labels[covered])
            for feature, values in examples.items()
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, margin and condition of the best split midway between adjacent values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    totals = np.cumsum(np.bincount(inverse))[:-1]
    if above:
        positives = labels.sum() - positives
        totals = len(values) - totals
    gains = positives * np.log2(np.maximum(positives, 1) / totals / labels.mean())
    best_index = int(np.argmax(gains))
    low, high = unique_values[best_index : best_index + 2]
    condition = Condition(feature, above, float((low + high) / 2))
    return float(gains[best_index]), float((high - low) / values.std()), condition


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule | None:
    """Return the shortest prefix with the fewest holdout errors, or None if worse than no rule."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[holdout_mask & rule.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    prefixes = [Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))]
    best_rule = max(prefixes, key=score_rule, default=None)
    return best_rule if best_rule and score_rule(best_rule) >= 0 else None
