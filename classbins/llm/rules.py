"""Conjunctive rules extracted from the paths of boosted trees (Friedman and Popescu, 2008)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column

from classbins.llm.training import sigmoid

_NUM_THRESHOLDS = 63
_LEARNING_RATE = 0.2
_MIN_ROWS_PER_NODE = 2

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> Self:
        """Return a copy with ``condition``, replacing any of the same statistic and direction."""
        other_conditions = [
            existing for existing in self.conditions if existing[:2] != condition[:2]
        ]
        return type(self)(tuple(sorted([*other_conditions, condition])))

    def holds(self, statistics: Statistics | Column) -> np.ndarray | Column:
        """Evaluate the rule on named arrays, or compile it to an expression on a struct column."""
        predicates = [
            statistics[name] > threshold if above else statistics[name] <= threshold
            for name, above, threshold in self.conditions
        ]
        return reduce(and_, predicates)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def extract_tree_rules(
    statistics: Statistics, is_positive: np.ndarray, num_trees: int, max_depth: int
) -> list[Rule]:
    """Fit boosted trees and return the shortest rule for each distinct row set selected by a node.

    Each tree uses a random half of the features to diversify the rules.
    """
    if is_positive.all() or not is_positive.any():
        return []
    rng = np.random.default_rng(0)
    features = [_BinnedStatistic(name, values) for name, values in statistics.items()]
    margins = np.full(
        len(is_positive), np.log(is_positive.sum() / (~is_positive).sum())
    )
    rules_by_mask: dict[bytes, Rule] = {}
    for _ in range(num_trees):
        sampled_features = [
            features[i]
            for i in rng.permutation(len(features))[: (len(features) + 1) // 2]
        ]
        probabilities = sigmoid(margins)
        residuals = is_positive - probabilities
        hessians = probabilities * (1 - probabilities)
        leaf_values = np.zeros(len(is_positive))
        for rule, row_mask in _grow_tree(
            Rule(),
            np.ones_like(is_positive),
            sampled_features,
            residuals,
            hessians,
            max_depth,
        ):
            leaf_values[row_mask] = residuals[row_mask].sum() / (
                hessians[row_mask].sum() + 1
            )
            mask_key = np.packbits(row_mask).tobytes()
            rules_by_mask[mask_key] = min(
                rules_by_mask.get(mask_key, rule), rule, key=lambda r: len(r.conditions)
            )
        margins += _LEARNING_RATE * leaf_values
    return list(rules_by_mask.values())


class _BinnedStatistic:
    """A statistic's values and the quantile bin of each row."""

    def __init__(self, name: str, values: np.ndarray) -> None:
        self.name, self.values = name, values
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, _NUM_THRESHOLDS + 2)[1:-1])
        )
        self.bins = edges.searchsorted(values)

    def best_split(
        self, row_mask: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[float, str, float]:
        """Return the best split's gain, statistic name and threshold (midway between the sides)."""
        bins = self.bins[row_mask]
        histogram_weights = None, residuals[row_mask], hessians[row_mask]
        cum_count, cum_resid, cum_hess = (
            np.cumsum(np.bincount(bins, w)) for w in histogram_weights
        )
        scores = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        gains = (scores - scores[-1]) * (
            np.minimum(cum_count, cum_count[-1] - cum_count) >= _MIN_ROWS_PER_NODE
        )
        if gains.max() <= 0:
            return 0.0, self.name, 0.0
        left_mask = bins <= gains.argmax()
        values = self.values[row_mask]
        return (
            gains.max(),
            self.name,
            float(values[left_mask].max() + values[~left_mask].min()) / 2,
        )


def _grow_tree(
    parent_rule: Rule,
    row_mask: np.ndarray,
    features: list[_BinnedStatistic],
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Yield the rule and row mask of each node below ``parent_rule``, in preorder."""
    gain, name, threshold = max(
        feature.best_split(row_mask, residuals, hessians) for feature in features
    )
    if gain <= 0:
        return
    values = next(feature.values for feature in features if feature.name == name)
    for above in (False, True):
        rule = parent_rule.narrowed(Condition(name, above, threshold))
        child_mask = row_mask & ((values > threshold) == above)
        yield rule, child_mask
        if max_depth > 1:
            yield from _grow_tree(
                rule, child_mask, features, residuals, hessians, max_depth - 1
            )
