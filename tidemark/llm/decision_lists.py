"""Decision lists learned by sequential covering with IREP-style grow and prune (Fürnkranz and Widmer, 1994)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

FeatureTable = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: FeatureTable | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Return the description of the first rule matching the `statistics` struct, or null if none matches."""
    cases = when(lit(False), lit(""))
    for rule in rules:
        cases = cases.when(
            reduce(and_, (cond.holds(statistics) for cond in rule)),
            " and ".join(map(str, rule)),
        )
    return cases


def learn_rules(
    table: FeatureTable,
    target: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn an ordered list of conjunctive rules covering the rows where `target` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. The split is positional, so
    shuffle the rows first. Learning stops at the first rule that falls below `min_support` or `min_precision`.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(target), bool)
    holdout = np.arange(len(target)) % 3 == 2
    while rule := _prune_rule(
        _grow_rule(table, target, uncovered & ~holdout),
        table,
        target,
        uncovered & holdout,
    ):
        covered = _coverage_mask(rule, table, uncovered)
        if (
            target[covered].sum() < min_support
            or target[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _coverage_mask(rule: Rule, table: FeatureTable, mask: np.ndarray) -> np.ndarray:
    return reduce(and_, (condition.holds(table) for condition in rule), mask)


def _grow_rule(table: FeatureTable, target: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered or no condition has any gain."""
    rule: Rule = ()
    while 0 < target[mask].sum() < mask.sum():
        splits = [
            split
            for name in table
            for split in _find_best_splits(name, table[name][mask], target[mask])
        ]
        gain, condition = max(splits, default=(0, None))
        if gain <= 1e-9:
            break
        rule, mask = (*rule, condition), mask & condition.holds(table)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, Condition]]:
    """For each direction, find the threshold between adjacent values that maximises FOIL information gain."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_pos = np.cumsum(target[order])
    cuts = np.flatnonzero(values[1:] > values[:-1])
    splits = []
    sides = {
        False: (cum_pos[cuts], cuts + 1),
        True: (cum_pos[-1] - cum_pos[cuts], len(values) - cuts - 1),
    }
    for above, (positives, covered) in sides.items() if len(cuts) else ():
        gains = positives * (
            np.log2(np.maximum(positives, 1) / covered) - np.log2(target.mean())
        )
        cut = cuts[gains.argmax()]
        splits.append(
            (
                float(gains.max()),
                Condition(name, above, float(values[cut : cut + 2].mean())),
            )
        )
    return splits


def _prune_rule(
    rule: Rule, table: FeatureTable, target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix maximising true minus false positives, or the full rule if no prefix covers a row."""
    if not rule or not _coverage_mask(rule[:1], table, mask).any():
        return rule

    def score_prefix(prefix: Rule) -> int:
        covered = target[_coverage_mask(prefix, table, mask)]
        return 2 * covered.sum() - len(covered)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
