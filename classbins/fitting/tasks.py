"""Cut point search on Arrow batches, where each row holds one group of bounded size."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from classbins.fitting.greedy import (
    Entries,
    SearchResult,
    Rules,
    class_counts,
    run_starts,
    search,
)

Batches = Iterator[pa.RecordBatch]

# Groups are searched in chunks of about this many entries so that the arrays fit in the CPU cache.
_PORTION_ENTRIES = 32_768


def fit_groups(batches: Batches, carried: Sequence[str], rules: Rules) -> Batches:
    """Fit each group from its complete ``entries`` list. Intended for ``mapInArrow``."""
    for batch in (
        chunk for input_batch in batches for chunk in _split_batch(input_batch)
    ):
        entry_lists = batch["entries"]
        group_ids = np.repeat(
            np.arange(len(entry_lists)), entry_lists.value_lengths().to_numpy()
        )
        values, labels, row_counts = entry_lists.flatten().flatten()
        values = values.to_numpy()
        labels = labels.dictionary_encode()
        order = np.argsort(values)
        order = order[np.argsort(group_ids[order], kind="stable")]
        columns = (values, labels.indices.to_numpy(), row_counts.to_numpy())
        entries = Entries(group_ids, *[column[order] for column in columns])

        num_classes = class_counts(entries)
        num_distinct = np.bincount(group_ids[run_starts(group_ids, entries.value)])
        result = search_groups(
            batch, entries, np.minimum(num_classes, num_distinct - 1), rules
        )
        yield with_results(
            batch.select(carried), entries, labels.dictionary, result, rules
        )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    chunk_ids = batch["entries"].offsets.to_numpy()[:-1] // _PORTION_ENTRIES
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(chunk_ids)), batch.num_rows]
    ):
        yield batch.slice(start, end - start)


def search_groups(
    groups: pa.RecordBatch, entries: Entries, bin_limit: np.ndarray, rules: Rules
) -> SearchResult:
    """Search each group's entries, starting from the initial state in its row of ``groups``."""
    return search(
        entries,
        rules,
        minimum=groups["minimum"].to_numpy(),
        bin_limit=bin_limit,
        cuts=groups["cuts"].to_pylist(),
        score=groups["given_score"].to_numpy(zero_copy_only=False),
    )


def with_results(
    groups: pa.RecordBatch,
    entries: Entries,
    labels: pa.Array,
    result: SearchResult,
    rules: Rules,
) -> pa.RecordBatch:
    """Add the columns of :func:`~classbins.fitting.binning.result_schema` to ``groups``."""
    rounds = (
        result.rounds if rules.explain else result.rounds[result.rounds["accepted"]]
    )
    trace = {name: rounds[name].copy() for name in ("cut_point", "score", "accepted")}

    batch_bin_ids = np.cumsum(run_starts(entries.group, result.bin_id))
    order = np.argsort(batch_bin_ids * len(labels) + entries.label)
    run_offsets = np.flatnonzero(run_starts(batch_bin_ids[order], entries.label[order]))
    first_indices = order[run_offsets]
    bin_class_counts = {
        "bin_id": result.bin_id[first_indices],
        "label": labels.take(entries.label[first_indices]),
        "row_count": np.add.reduceat(entries.rows[order], run_offsets),
    }
    return with_columns(
        groups,
        start_score=pa.array(result.first_score),
        score=pa.array(result.last_score),
        trace=_lists_by_group(trace, rounds["group"], groups.num_rows),
        tallies=_lists_by_group(
            bin_class_counts, entries.group[first_indices], groups.num_rows
        ),
    )


def _lists_by_group(
    fields: Mapping[str, Sequence], group: np.ndarray, groups: int
) -> pa.Array:
    offsets = np.searchsorted(group, np.arange(groups + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """Return the batch with ``columns`` appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
