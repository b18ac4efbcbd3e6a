"""Edge-case tests for bin aggregation, weight of evidence, rule mining and feature selection."""

import math
import random
from collections import Counter
from itertools import combinations
from statistics import fmean

import pytest

from classbins.analysis import patterns
from classbins.analysis.patterns import aggregate_by_bins, mine_rules
from classbins.analysis.selection import select_dimensions
from classbins.ml.evidence import WeightOfEvidenceEncoder
from classbins.plans.storage import store
from tests import brute_force
from tests.helpers import NAN, rows, table


@pytest.fixture
def readings(spark):
    records = [
        (1, 1, "a"),
        (2, 2, "a"),
        (3, 3, "b"),
        (4, NAN, "b"),
        (4, 3, "a"),
        (9, None, None),
    ]
    return table(spark, records, "x double, z double, y string")


def test_aggregates_rows_with_same_bins(readings):
    assert rows(aggregate_by_bins(readings, ["x", "z"], "y")) == [
        (1, 1, 2, "a", 0),
        (2, 0, 1, "b", 0),
        (2, 2, 2, "a", 1),
    ]


def test_returns_only_minimal_rules(readings):
    rules_df = mine_rules(
        readings, ["z", "x"], "y", min_support=0.4, min_confidence=2 / 3
    )
    assert rows(rules_df) == [
        (["x=1"], "a", 2, 2),
        (["x=2"], "b", 3, 2),
        (["z=1"], "a", 2, 2),
    ]
    assert mine_rules(readings.limit(0), ["x"], "y").isEmpty()


def test_rules_are_mined_from_aggregated_counts(spark, monkeypatch):
    row_counts = []

    def spy_store(df, **options):
        stored = store(df, **options)
        row_counts.append(stored.rows)
        return stored

    monkeypatch.setattr(patterns, "store", spy_store)
    repeated_df = spark.range(20_000).selectExpr(
        "id % 2 AS x", "id div 2 % 2 AS z", "x * z AS y"
    )
    two_bin_df = repeated_df.selectExpr("x * (1 + z) AS x", "z * (1 + x) AS z", "y")
    assert rows(mine_rules(two_bin_df, ["x", "z"], "y")) == [
        (["x=1"], 0, 15_000, 15_000),
        (["x=2"], 1, 5_000, 5_000),
        (["z=1"], 0, 15_000, 15_000),
        (["z=2"], 1, 5_000, 5_000),
    ]
    assert max(row_counts) <= 4


def test_mined_rules_match_exhaustive_search(spark, either_plan):
    rng = random.Random(0)
    features = "abcd"
    records = []
    for _ in range(400):
        values = [rng.randrange(4) for _ in features]
        label = min(2, sum(value > 1 for value in values)) if rng.random() < 0.95 else 0
        records.append(
            (*[None if rng.random() < 0.05 else value for value in values], label)
        )

    transactions = [[] for _ in records]
    for i, name in enumerate(features):
        fitted = brute_force.fit(
            [(row[i], row[-1], 1) for row in records if row[i] is not None]
        )
        for items, row in zip(transactions, records):
            if row[i] is not None:
                items.append(
                    f"{name}={brute_force.find_bin(row[i], fitted.boundaries[1:-1])}"
                )
    coverage, support = Counter(), Counter()
    for items, row in zip(transactions, records):
        itemsets = [
            itemset for size in range(1, 5) for itemset in combinations(items, size)
        ]
        coverage.update(itemsets)
        support.update((itemset, row[-1]) for itemset in itemsets)
    rules = [
        rule
        for rule, n in support.items()
        if n >= 4 and 10 * n >= 9 * coverage[rule[0]]
    ]
    expected = sorted(
        (list(itemset), label, coverage[itemset], support[itemset, label])
        for itemset, label in rules
        if not any(rhs == label and set(lhs) < set(itemset) for lhs, rhs in rules)
    )

    df = table(spark, records, "a int, b int, c int, d int, y int")
    assert {len(rule[0]) for rule in expected} >= {2, 4}
    assert rows(mine_rules(df, list("dbca"), "y")) == expected


def test_encodes_rows_with_bin_weight_of_evidence(readings):
    encoder = WeightOfEvidenceEncoder.train(readings, ["x", "z"], "y", "b")
    assert encoder.counts["z"].tolist() == [[1, 0], [0, 2], [1, 1]]
    missing, _, high = encoder.weights("x")
    assert (missing, high) == pytest.approx(
        [math.log(4.5 / 3.5), math.log(2.5 / 3.5 * 4.5 / 1.5)]
    )
    unlabelled_df = encoder.encode(readings).filter("y IS NULL")
    assert rows(unlabelled_df) == [(high, encoder.weights("z")[0], None)]


def information(xs: list, ys: list) -> float:
    x_counts = Counter(xs)
    y_counts = Counter(ys)
    total = len(xs)
    joint = Counter(zip(xs, ys)).items()
    return sum(
        n / total * math.log2(n * total / x_counts[x] / y_counts[y])
        for (x, y), n in joint
    )


def test_selected_dimensions_match_dense_mrmr_reference(spark):
    rng, points = random.Random(0), []
    for _ in range(200):
        label = rng.choice([0, 0.5, 2])
        active_dims = [dim for dim in range(8) if rng.random() < 0.5]
        vector = {dim: round(label + rng.gauss(-1, 1 + dim)) for dim in active_dims}
        vector |= {8: vector.get(0, 0), 9: 1} | ({3: NAN} if rng.random() < 0.1 else {})
        points.append((label, vector))

    bins, labels = {}, [label for label, _ in points]
    for dim in range(10):
        values = [vector.get(dim, 0) for _, vector in points]
        fitted = brute_force.fit(
            [(v, y, 1) for v, y in zip(values, labels) if not math.isnan(v)]
        )
        if cuts := fitted.boundaries[1:-1]:
            bins[dim] = [
                0 if math.isnan(v) else brute_force.find_bin(v, cuts) for v in values
            ]
    expected = []
    for rank in range(1, 7):
        selected, candidates = [dim for _, dim, _, _ in expected], []
        for dim in sorted(bins.keys() - selected):
            redundancy = fmean(
                [information(bins[dim], bins[other]) for other in selected] or [0]
            )
            candidates.append((rank, dim, information(bins[dim], labels), redundancy))
        expected.append(max(candidates, key=lambda c: round(c[2] - c[3], 12)))

    invalid_rows = [(None, {0: 1}), (NAN, {0: 1}), (2, None)]
    vectors_df = table(spark, points + invalid_rows, "y double, v map<int, double>")
    assert rows(select_dimensions(vectors_df, "v", "y", 6)) == list(
        map(pytest.approx, expected)
    )
    assert select_dimensions(vectors_df.limit(0), "v", "y", 6).isEmpty()
