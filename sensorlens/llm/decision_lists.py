"""Decision lists of threshold rules, learned by sequential covering.

As in Cohen, "Fast Effective Rule Induction" (1995), a rule is grown by information gain on two thirds of the
examples and pruned on the other third. The examples that it covers are removed, and the next rule is learned
from the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.functions.columns import all_of


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of conditions. The first matching rule applies."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression over the feature columns that returns the first matching rule as text, or null."""
        expression = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            predicate = all_of(
                condition.holds(F.col(condition.feature)) for condition in rule
            )
            expression = expression.when(predicate, " AND ".join(map(str, rule)))
        return expression


def learn_decision_list(
    features: Sequence[str],
    values: Sequence[Sequence[float]],
    labels: Sequence[bool],
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples. Returns an empty list unless both classes are present.

    Learning stops at the first rule that covers fewer than ``min_support`` positives, or whose precision is below
    ``min_precision`` on either all remaining examples or the holdout set.
    """
    examples = np.array(
        [tuple(row) for row in values], [(name, float) for name in features]
    )
    labels = np.array(labels, bool)
    rules = []
    while labels.any() and not labels.all():
        is_holdout = np.where(labels, labels.cumsum(), (~labels).cumsum()) % 3 == 0
        rule = _prune_rule(
            _grow_rule(examples[~is_holdout], labels[~is_holdout]),
            examples[is_holdout],
            labels[is_holdout],
        )
        covered = _coverage_mask(rule, examples)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & is_holdout)
        )
        if not rule or not meets_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        examples, labels = examples[~covered], labels[~covered]
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    covered = np.ones(len(examples), bool)
    for condition in rule:
        covered &= condition.holds(examples[condition.feature])
    return covered


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no negatives or no condition has positive gain."""
    rule = ()
    while not labels.all():
        candidates = [
            _find_best_condition(feature, above, examples[feature], labels)
            for feature in examples.dtype.names
            for above in (True, False)
            if np.ptp(examples[feature]) > 0
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        covered = _coverage_mask(rule, examples)
        examples, labels = examples[covered], labels[covered]
    return rule


def _find_best_condition(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return (gain, relative margin, condition) for the best threshold among the midpoints of adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = labels[order].cumsum()
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    gains = true_positives[split_indices] * np.log2(
        np.maximum(true_positives[split_indices], 1)
        / (split_indices + 1)
        / labels.mean()
    )
    best_split = split_indices[gains.argmax()]
    last_covered = values[best_split]
    first_uncovered = values[best_split + 1]
    return (
        gains.max(),
        abs(last_covered - first_uncovered) / np.ptp(values),
        Condition(feature, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(rule: Rule, examples: np.ndarray, labels: np.ndarray) -> Rule:
    """Return the shortest prefix with the best holdout score, or the full rule if no prefix scores above zero."""

    def score(prefix: Rule) -> int:
        covered_labels = labels[_coverage_mask(prefix, examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score, default=rule
    )
    return best_prefix if score(best_prefix) > 0 else rule
