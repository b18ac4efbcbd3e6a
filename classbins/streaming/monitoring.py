"""Incrementally updated counts and scores over a stream.

Running counts are kept in Spark's state store. Each micro-batch publishes only the changed counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classbins.functions.values import named
from classbins.operators.bins import count_by_bin_and_label
from classbins.operators.frequencies import count_classes
from classbins.operators.observations import from_columns
from classbins.operators.schemes import BinningSchemes, score_bin_counts
from classbins.plans.storage import scratch, store
from classbins.sources.versions import VersionedTable


@dataclass(frozen=True)
class FrequencyStream:
    """Maintains class counts for each distinct value of a feature."""

    folder: str
    feature: str
    label: str

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that updates the counts."""
        counts_df = count_classes(
            from_columns(stream_df, [self.feature], self.label).drop("feature_no")
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(self._publish)
        return [writer.option("checkpointLocation", f"{self.folder}/checkpoint")]

    def counts(self, spark: SparkSession) -> DataFrame | None:
        """Return ``value``, ``label`` and ``row_count`` as of the last completed batch."""
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/counts")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even already published batches: the state store requires every batch to run.
        with scratch(batch_df.sparkSession):
            updates_df = store(batch_df).table
            self._table(batch_df.sparkSession).upsert(
                updates_df, ["value", "label"], str(batch_id)
            )


@dataclass(frozen=True)
class DailyScoreStream:
    """Maintains daily scores for each scheme. Late rows update the score for their event date.

    The state holds one count per scheme, day, bin and class, so no watermark is needed.
    """

    folder: str
    schemes: BinningSchemes
    label: str
    time: str

    _DAY = ("scheme", "day")
    _BIN = (*_DAY, "bin_count", "bin_id")

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that updates the scores."""
        timestamped_df = stream_df.filter(named(self.time).isNotNull())
        binned_df = self.schemes.locate(
            timestamped_df, self.label, day=named(self.time).cast("date")
        )
        counts_df = count_by_bin_and_label(binned_df, self._BIN)
        writer = counts_df.writeStream.outputMode("update").foreachBatch(self._publish)
        return [writer.option("checkpointLocation", f"{self.folder}/checkpoint")]

    def scores(self, spark: SparkSession) -> DataFrame | None:
        """Return ``scheme``, ``day``, ``row_count`` and ``score`` as of the last completed batch."""
        return self._table(spark, "scores").read()

    def _table(self, spark: SparkSession, name: str) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/{name}")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, tag = batch_df.sparkSession, str(batch_id)
        counts_table = self._table(spark, "tallies")
        scores_table = self._table(spark, "scores")
        with scratch(spark):
            updates_df = store(batch_df).table
            counts_table.upsert(updates_df, [*self._BIN, "label"], tag)
            affected_counts_df = counts_table.read().join(
                updates_df, list(self._DAY), "left_semi"
            )
            scores_table.upsert(
                score_bin_counts(affected_counts_df, self._DAY), self._DAY, tag
            )
