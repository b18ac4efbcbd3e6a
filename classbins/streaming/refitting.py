"""Incrementally refit cut points on a stream of labelled rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from classbins.fitting.binning import Binning
from classbins.fitting.refits import CountStore
from classbins.functions.bins import bin_number
from classbins.operators.bins import with_bin_edges
from classbins.operators.observations import from_columns
from classbins.plans.storage import scratch
from classbins.sources.versions import VersionedTable


@dataclass(frozen=True)
class RefitStream:
    """Publishes an exact fit of all rows seen so far after each micro-batch.

    Each batch is merged into persisted class counts and the model is fitted on those counts, so
    earlier batches are never reread.
    """

    folder: str
    feature: str
    label: str

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that processes each micro-batch."""
        writer = stream_df.writeStream.foreachBatch(self.process)
        return [writer.option("checkpointLocation", f"{self.folder}/checkpoint")]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the counts and refit the model. Idempotent per ``batch_id``."""
        count_store = CountStore(batch_df.sparkSession, f"{self.folder}/counts")
        count_store.merge(from_columns(batch_df, [self.feature], self.label), batch_id)
        with scratch(batch_df.sparkSession):
            model_df = count_store.fit().table.withColumn(
                "model_batch", _long_literal(batch_id)
            )
            self._models(batch_df.sparkSession).replace(model_df, str(batch_id))

    def model(self, spark: SparkSession) -> Binning | None:
        """Return the latest published model. Its ``model_batch`` column is the last batch fitted."""
        model_df = self._models(spark).read()
        return None if model_df is None else Binning(model_df, ["feature_no"])

    def _models(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/models")


@dataclass(frozen=True)
class AdaptiveBinningStream(RefitStream):
    """Bins each micro-batch with the latest model, then updates the model with that batch.

    This order prevents a row's label from leaking into its bin assignment, except when no model
    exists yet and the batch must be fitted first. Bin IDs are not comparable across models, so each
    row includes ``model_batch`` and the bin edges ``lo`` and ``hi`` alongside ``bin_id``.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Bin a batch and refit the model. Idempotent per ``batch_id``."""
        spark = batch_df.sparkSession
        previous_model = self._newest(spark)
        if previous_model is None:
            super().process(batch_df, batch_id)
        binned_df = self._with_bins(batch_df, previous_model or self._newest(spark))
        self._output(spark).append(
            binned_df.withColumn("batch_id", _long_literal(batch_id)), str(batch_id)
        )
        if previous_model is not None:
            super().process(batch_df, batch_id)

    def binned(self, spark: SparkSession) -> DataFrame | None:
        """Return the binned rows from all completed batches."""
        return self._output(spark).read()

    def _output(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/binned")

    def _newest(self, spark: SparkSession) -> Row | None:
        model = self.model(spark)
        return model and model.table.select("model_batch", "boundaries").first()

    def _with_bins(self, batch_df: DataFrame, model: Row | None) -> DataFrame:
        model_batch, boundaries = model or (None, [])
        bin_id = lit(None).cast("int")
        if boundaries:
            bin_id = bin_number(self.feature, boundaries, above="clamp", nan="null")
        binned_df = batch_df.withColumns(
            {"model_batch": _long_literal(model_batch), "bin_id": bin_id}
        )
        return with_bin_edges(binned_df, boundaries)


def _long_literal(value: int | None) -> Column:
    return lit(value).cast("long")
