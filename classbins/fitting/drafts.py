"""Executor-side code for :mod:`~classbins.fitting.outlines`: draft fits and candidate cells."""

from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classbins.fitting.ceilings import (
    CandidateCells,
    CumulativeHistogram,
    cell_entries,
    doubts,
)
from classbins.fitting.greedy import Entries, SearchResult, Rules
from classbins.fitting.tasks import Batches, search_groups, with_columns, with_results

DOUBT = pa.struct(
    {
        "round_no": pa.int64(),
        "bin_count": pa.int64(),
        "other_terms": pa.float64(),
        "score_to_beat": pa.float64(),
        "cut_to_beat": pa.float64(),
        "cell": pa.int32(),
        "left": pa.list_(pa.int64()),
        "right": pa.list_(pa.int64()),
    }
)

# Candidate cells shift slightly whenever a cut improves, so their neighbours are expanded too.
_NEIGHBOURS = np.arange(-2, 3, dtype=np.int32)


class _DraftFit(NamedTuple):
    outcome: SearchResult
    doubts: pa.Array
    to_open: np.ndarray
    open_entries: int
    """Number of entries a task would hold after expanding the cells in ``to_open``."""


def draft_groups(batches: Batches, rules: Rules, look_ahead: int) -> Batches:
    """Fit each row's group from its ``cells``, ``opened`` and ``winners``, for ``mapInArrow``.

    A stepwise search also prefetches the cells that later steps will need, as long as the total
    stays within ``look_ahead`` entries.
    """
    for group in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        known_entries, classes = _collect_known_entries(group)
        draft = expansion = _draft(group, known_entries, rules)
        if look_ahead and len(draft.doubts):
            full_fit = _draft(group, known_entries, rules._replace(max_cuts=None))
            expansion = full_fit if full_fit.open_entries <= look_ahead else draft

        shared_columns = group.drop_columns(["cells", "opened", "winners", "edges"])
        shared_bytes = shared_columns.nbytes + classes.nbytes
        yield with_columns(
            with_results(
                group, _as_entries(known_entries), classes, draft.outcome, rules
            ),
            classes=_wrap_in_list_array(classes),
            doubts=_wrap_in_list_array(draft.doubts),
            doubt_bytes=pa.array(
                [shared_bytes * len(draft.doubts) + draft.doubts.nbytes]
            ),
            to_open=_wrap_in_list_array(expansion.to_open),
            open_bytes=pa.array([shared_bytes * len(expansion.to_open)]),
            open_entries=pa.array([expansion.open_entries]),
        )


def _collect_known_entries(group: pa.RecordBatch) -> tuple[np.recarray, pa.Array]:
    """Return a group's known entries, sorted by value, and its classes.

    Expanded cells contribute their individual entries. Other cells contribute aggregated counts,
    split at the values in ``winners``.
    """
    cells, expanded, best_cuts = (
        group[name].flatten() for name in ("cells", "opened", "winners")
    )
    cell, value, label, rows = (
        pa.concat_arrays([cells.field(name), expanded.field(name)])
        for name in ("cell", "value", "label", "row_count")
    )
    label = label.dictionary_encode()
    totals, detail = np.split(
        cell_entries(cell, value, label.indices, rows), [len(cells)]
    )

    histogram = CumulativeHistogram.of(totals[np.argsort(totals.value)])
    if len(best_cuts):
        cell, value, in_cell = best_cuts.flatten()
        in_cell = (
            in_cell.flatten()
            .to_numpy()
            .reshape(len(cell), -1)[:, : len(label.dictionary)]
        )
        histogram = histogram.with_points(value.to_numpy(), cell.to_numpy(), in_cell)
    totals = histogram.entries()
    merged = np.concatenate([totals[~np.isin(totals.cell, detail.cell)], detail]).view(
        np.recarray
    )
    return merged[np.argsort(merged.value)], label.dictionary


def _as_entries(records: np.recarray) -> Entries:
    return Entries(
        np.zeros(len(records), dtype=int), records.value, records.label, records.rows
    )


def _draft(
    group: pa.RecordBatch, known_entries: np.recarray, rules: Rules
) -> _DraftFit:
    """Run the search and list the candidate cells for rounds that are not yet ``settled``.

    Once there are as many candidates as histogram points, later rounds are deferred to the next
    pass.
    """
    entries = _as_entries(known_entries)
    result = search_groups(group, entries, group["bin_limit"].to_numpy(), rules)

    cuts = group["cuts"][0].as_py()
    last_settled_round = group["settled"][0].as_py()
    cells = group["cells"].flatten()
    expanded = group["opened"].flatten().field("cell").to_numpy()
    histogram = CumulativeHistogram.of(
        known_entries, [*cuts, *result.rounds["cut_point"]]
    )
    candidate_cells = doubts(histogram, cuts, result, rules, expanded)
    candidates = pa.array([], DOUBT)
    for round_no, round_cells in groupby(
        candidate_cells, lambda candidate: candidate.round_no
    ):
        if len(candidates) >= len(histogram.values):
            break
        if round_no > last_settled_round:
            candidates = pa.concat_arrays(
                [candidates, *map(_explode_candidate_cells, round_cells)]
            )

    to_expand = np.setdiff1d(
        np.add.outer(candidates.field("cell"), _NEIGHBOURS), expanded
    )
    cell_sizes = cells.field("entries").to_numpy()[
        np.isin(cells.field("cell"), to_expand)
    ]
    return _DraftFit(
        result, candidates, to_expand, len(expanded) + int(cell_sizes.sum())
    )


def _explode_candidate_cells(doubt: CandidateCells) -> pa.StructArray:
    *scalars, cell, left, right = doubt
    offsets = np.arange(len(cell) + 1) * left.shape[1]
    sides = [pa.ListArray.from_arrays(offsets, side.ravel()) for side in (left, right)]
    columns = [
        *[pa.repeat(scalar, len(cell)) for scalar in scalars],
        pa.array(cell),
        *sides,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(DOUBT))


def _wrap_in_list_array(items: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(items)], items)
