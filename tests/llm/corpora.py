"""Small synthetic corpora and brute-force reference implementations for tests."""

import random
from collections.abc import Collection, Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "id",
    "size",
    "found",
    "pos",
    "count",
    "whole",
    "label",
    "words",
    "a.b",
)


def make_corpus(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (ID, text) pairs, with extra columns to expose name collisions."""
    docs = table(spark, records, "doc_id long, text string").coalesce(2)
    return docs.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the extra columns added by :func:`make_corpus` are unchanged."""
    actual_rows = result_df.select(
        *[f"`{name}`" for name in CONFLICTING_COLUMNS]
    ).collect()
    assert {tuple(row) for row in actual_rows} == {CONFLICTING_COLUMNS}


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_prose(
    rng: random.Random, num_sentences: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate random eight-word sentences, each containing two articles."""
    template = "The {} {} {} a {} {} {}."
    return " ".join(
        template.format(*words(rng, 6, syllables)) for _ in range(num_sentences)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def brute_force_clusters(
    sets_by_id: Mapping[int, Collection[Hashable]], threshold: float
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component.

    Two sets are connected if they overlap with a Jaccard similarity of at least ``threshold``.
    """
    clusters = {set_id: set_id for set_id in sets_by_id}
    for (left_id, left), (right_id, right) in combinations(sets_by_id.items(), 2):
        overlap = len(set(left) & set(right))
        if overlap and Fraction(overlap, len({*left, *right})) >= Fraction(
            str(threshold)
        ):
            min_root, max_root = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                set_id: min_root if root == max_root else root
                for set_id, root in clusters.items()
            }
    return clusters
