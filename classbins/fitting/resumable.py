"""Checkpointed fitting, so that a later run can resume where the previous one stopped."""

import json
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit, sequence

from classbins.fitting.columns import compute_class_counts
from classbins.fitting.greedy import Rules
from classbins.fitting.search import CutSearch
from classbins.fitting.start import SharedInitialState
from classbins.sources import files


class AcceptedCut(NamedTuple):
    """An accepted cut and the run that found it."""

    point: float
    run: int


@dataclass(frozen=True)
class FitCheckpoint:
    """The state needed to resume a fit, excluding the input data."""

    feature: str
    label: str
    rows: int
    checksum: int
    step: int = 0
    run: int = 0
    cuts: tuple[AcceptedCut, ...] = ()
    score: float = 0.0
    minimum: float | None = None
    maximum: float | None = None
    finished: bool = False

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the latest checkpoint from ``folder``, or return None if there is none."""
        file_names = files.list_names(spark, folder)
        if not file_names:
            return None
        state = json.loads(files.read_text(spark, f"{folder}/{file_names[-1]}"))
        return cls(
            **state | {"cuts": tuple(AcceptedCut(*cut) for cut in state["cuts"])}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this checkpoint to ``folder``. The cuts and score round-trip exactly in JSON."""
        files.write_text(
            spark, f"{folder}/step-{self.step:06d}.json", json.dumps(asdict(self))
        )

    @property
    def start(self) -> SharedInitialState:
        """The initial state for resuming the search."""
        return SharedInitialState([cut.point for cut in self.cuts], self.score)

    def cut_points(self, spark: SparkSession) -> DataFrame:
        """Return ``cut_id``, ``cut_point`` and ``found_in_run`` (null for the outer boundaries)."""
        boundaries = [(self.minimum, None), *sorted(self.cuts), (self.maximum, None)]
        points, runs = map(list, zip(*boundaries, strict=True))
        columns = arrays_zip(
            sequence(lit(0), lit(len(points) - 1)).alias("cut_id"),
            lit(points).alias("cut_point"),
            lit(runs).cast("array<int>").alias("found_in_run"),
        )
        return spark.range(1, numPartitions=1).select(inline(columns))


def fit_resumably(
    df: DataFrame,
    feature: str,
    label: str,
    folder: str,
    *,
    stop_after: int | None = None,
    cuts_per_save: int = 1,
) -> FitCheckpoint:
    """Fit one feature, resuming from the checkpoint in ``folder`` if there is one.

    The run ends when the fit completes or after adding ``stop_after`` cuts. Checkpointed cuts are
    not recomputed, and a finished fit is returned without reading ``df``. Each checkpoint ends
    a Spark job, so a higher ``cuts_per_save`` is faster.
    """
    if cuts_per_save < 1 or (stop_after is not None and stop_after < 1):
        raise ValueError("cuts_per_save and stop_after must be at least 1")
    spark = df.sparkSession
    saved = FitCheckpoint.load(spark, folder)
    if saved and (saved.feature, saved.label) != (feature, label):
        raise ValueError(
            f"{folder} holds the fit of {saved.feature!r} by {saved.label!r}"
        )
    if saved and saved.finished:
        return saved

    counts = compute_class_counts(df, feature, label)
    checkpoint = saved or FitCheckpoint(feature, label, counts.rows, counts.checksum)
    if (checkpoint.rows, checkpoint.checksum) != (counts.rows, counts.checksum):
        raise ValueError(
            f"The input has changed since the progress in {folder} was saved"
        )
    checkpoint = replace(checkpoint, run=checkpoint.run + 1)

    search = CutSearch(counts, checkpoint.start, stepwise=True)
    remaining_cuts = counts.entries if stop_after is None else stop_after
    while remaining_cuts and not checkpoint.finished:
        max_cuts = min(cuts_per_save, remaining_cuts)
        checkpoint = _advance_fit(checkpoint, search, max_cuts)
        checkpoint.save(spark, folder)
        remaining_cuts -= max_cuts
    return checkpoint


def _advance_fit(
    checkpoint: FitCheckpoint, search: CutSearch, max_cuts: int
) -> FitCheckpoint:
    binning = search.run(Rules(max_cuts=max_cuts), checkpoint.start)
    [result] = binning.table.select("boundaries", "score", "trace").collect()
    return replace(
        checkpoint,
        step=checkpoint.step + 1,
        cuts=(
            *checkpoint.cuts,
            *[AcceptedCut(step.cut_point, checkpoint.run) for step in result.trace],
        ),
        score=result.score,
        minimum=result.boundaries[0],
        maximum=result.boundaries[-1],
        finished=len(result.trace) < max_cuts,
    )
