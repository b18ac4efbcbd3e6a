"""Initial states for the cut point search."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from classbins.functions.sql import double, double_array_sql
from classbins.plans.joins import LookupTable


class InitialState(Protocol):
    """Provides each group's ascending ``cuts`` and the ``given_score`` a new cut must exceed.

    A null score means that the score is computed from the cuts.
    """

    def attach(self, groups_df: DataFrame) -> DataFrame:
        """Add ``cuts`` and ``given_score`` to a DataFrame with one row per group."""

    def with_keys_renamed(self, key_mapping: dict[str, str]) -> Self:
        """Return an equivalent state with the group key columns renamed."""


@dataclass(frozen=True)
class SharedInitialState:
    """Initial state shared by all groups. Any first cut improves on the default: one bin, score 0."""

    cuts: Sequence[float] = ()
    score: float = 0.0

    def attach(self, groups_df: DataFrame) -> DataFrame:
        """Add ``cuts`` and ``given_score`` as literal columns."""
        cuts_sql = double_array_sql(sorted(self.cuts))
        score_sql = double(self.score)
        return groups_df.withColumns(
            {"cuts": expr(cuts_sql), "given_score": expr(score_sql)}
        )

    def with_keys_renamed(self, key_mapping: dict[str, str]) -> Self:
        """Return this state unchanged, since it does not use group keys."""
        return self


@dataclass(frozen=True)
class PerGroupInitialState:
    """Initial state with cuts per group. Groups with no entry start with one bin and a score of 0."""

    lookup: LookupTable

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build from a DataFrame of some or all group keys, ``cuts`` and optional ``given_score``."""
        if "given_score" not in df.columns:
            df = df.withColumn("given_score", expr("double(NULL)"))
        return cls(LookupTable.of(df))

    def attach(self, groups_df: DataFrame) -> DataFrame:
        """Left join each group to its initial state, using defaults for unmatched groups."""
        join_keys = [
            name
            for name in self.lookup.table.columns
            if name not in ("cuts", "given_score")
        ]
        return groups_df.join(self.lookup.hinted(), join_keys, "left").withColumns(
            {
                "cuts": expr("coalesce(cuts, array())"),
                "given_score": expr("if(cuts IS NULL, 0D, given_score)"),
            }
        )

    def with_keys_renamed(self, key_mapping: dict[str, str]) -> Self:
        """Return a copy with the lookup table's key columns renamed."""
        return type(self)(
            self.lookup.part(self.lookup.table.withColumnsRenamed(key_mapping))
        )


DEFAULT_INITIAL_STATE = SharedInitialState()
