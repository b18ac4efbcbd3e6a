"""Find duplicate keys in a large collection of mostly unique hashes.

Each document produces hundreds of signatures or spans. One row per entry would need a shuffle to
count and another to join, so entries are packed into per-shard arrays and shuffled once.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from classbins.llm.batches import to_list_array, mix64

Entries = dict[str, np.ndarray]

_ENTRIES_PER_SHARD = 500_000
_ENTRIES_PER_BATCH = 250_000


def entries_with_shared_key(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    schema_ddl: str,
    estimated_entries: int,
) -> DataFrame:
    """Return entries that share a ``key`` with a different entry. Exact duplicates may remain.

    ``extract_entries`` maps input batches to integer columns matching ``schema_ddl``, and
    ``estimated_entries`` sets the number of fixed-size shards. To avoid skew, a hot key sends only
    one entry per batch to its shard; the rest are flagged as shared and distributed evenly.
    """
    shards = 1 + estimated_entries // _ENTRIES_PER_SHARD
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names
    arrays_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in schema
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in extract_entries(batch))
        return (
            _pack_by_shard(_deduplicate_entries(entries), shards)
            for entries in _batch_entries(chunks)
        )

    def filter_shared_entries(shard: pa.Table) -> pa.Table:
        entries = {
            name: pc.list_flatten(shard[name]).to_numpy() for name in field_names
        }
        shared_keys = entries["key"][pc.list_flatten(shard["shared"]).to_numpy()]
        entries = _deduplicate_entries(entries)
        keys = pd.Series(entries["key"])
        return pa.table(
            _take(
                entries,
                (keys.duplicated(keep=False) | keys.isin(shared_keys)).to_numpy(),
            )
        )

    # Shard assignment depends on row order, so sort to make task retries deterministic.
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    packed_df = sorted_df.mapInArrow(
        pack_partition, f"shard long, shared array<boolean>, {arrays_ddl}"
    )
    return packed_df.groupBy("shard").applyInArrow(filter_shared_entries, schema)


def _batch_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    buffer: list[Entries] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(entries["key"]) for entries in buffer) >= _ENTRIES_PER_BATCH:
            yield _concatenate(buffer)
            buffer = []
    if buffer:
        yield _concatenate(buffer)


def _pack_by_shard(entries: Entries, shards: int) -> pa.RecordBatch:
    keys = entries["key"]
    is_duplicate = pd.Series(keys).duplicated().to_numpy()
    is_shared = pd.Series(keys).isin(keys[is_duplicate]).to_numpy()
    shard_ids = ((keys >> 1) + is_duplicate * np.arange(len(keys))) % shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    unique_shards, sizes = np.unique(shard_ids[order], return_counts=True)
    columns = _take({"shared": is_shared, **entries}, order)
    return pa.record_batch(
        {"shard": unique_shards}
        | {n: to_list_array(v, sizes) for n, v in columns.items()}
    )


def _deduplicate_entries(entries: Entries) -> Entries:
    digest = np.uint64(0)
    for values in entries.values():
        digest = mix64(digest + values.astype(np.uint64))
    return _take(entries, ~pd.Series(digest).duplicated().to_numpy())


def _concatenate(chunks: list[Entries]) -> Entries:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _take(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}
