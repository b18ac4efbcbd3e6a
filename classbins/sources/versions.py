"""A versioned Parquet table with idempotent writes."""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from classbins.sources import files

# Number of parts at the same compaction level that are merged into one.
_MERGED_AT_ONCE = 8


class VersionedTable:
    """A versioned table that supports a single writer and concurrent readers.

    Each write creates a directory under ``data`` and becomes visible only when a file under
    ``commits`` references it, so readers never see partial writes. Each write also has a *tag* that
    acts as an idempotency key: committed tags are skipped, so replaying a batch after a failure is
    safe.

    Parts are merged by tiered compaction, so commit size, commit lookup cost and write
    amplification all grow logarithmically with the number of writes. Old parts are retained for
    active readers; any part not referenced by the latest commit may be deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._newest().get("tag") == tag or files.exists(
            self._spark, self._tag_path(tag)
        )

    def read(self) -> DataFrame | None:
        """Read the latest version, or return None if nothing has been committed."""
        commit = self._newest()
        if not commit:
            return None
        return _latest_rows_by_key(
            self._rows(commit, commit["parts"]), commit["keys"]
        ).drop("_version")

    def replace(self, table: DataFrame, tag: str) -> None:
        """Replace all existing rows with the rows of ``table``."""
        self._commit(table, tag, parts=[])

    def append(
        self,
        table: DataFrame,
        tag: str,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the rows of ``table``. If given, ``condense`` reduces rows during compaction."""
        self._commit(table, tag, self._newest().get("parts", []), condense=condense)

    def upsert(self, table: DataFrame, keys: Sequence[str], tag: str) -> None:
        """Insert rows, replacing existing rows with the same ``keys``. Input keys must be unique."""
        parts = self._newest().get("parts", [])
        self._commit(table, tag, parts, keys, partial(_latest_rows_by_key, keys=keys))

    def _commit_path(self, version: int) -> str:
        return f"{self._folder}/commits/{version:09d}"

    def _tag_path(self, tag: str) -> str:
        return f"{self._folder}/tags/tag-{quote(tag, safe='')}"

    def _newest(self) -> dict:
        """Find the latest commit by exponential search, which relies on consecutive versions."""
        version, step, expanding = 0, 1, True
        while step:
            found = files.exists(self._spark, self._commit_path(version + step))
            version = version + step * found
            expanding = expanding and found
            step = step * 2 if expanding else step // 2
        if not version:
            return {}
        return json.loads(files.read_text(self._spark, self._commit_path(version)))

    def _rows(self, commit: dict, parts: Sequence[dict]) -> DataFrame:
        paths = [f"{self._folder}/data/{part['name']}" for part in parts]
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )

    def _commit(
        self,
        table: DataFrame,
        tag: str,
        parts: list[dict],
        keys: Sequence[str] = (),
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        if self.has(tag):
            return
        previous_commit = self._newest()
        version, level, retained_parts = previous_commit.get("version", 0) + 1, 0, parts
        while (
            sum(part["merges"] == level for part in retained_parts)
            >= _MERGED_AT_ONCE - 1
        ):
            retained_parts, level = [
                part for part in retained_parts if part["merges"] > level
            ], level + 1
        output_df = table.withColumn("_version", lit(version))
        if level:
            output_df = output_df.unionByName(
                self._rows(previous_commit, parts[len(retained_parts) :])
            )
            output_df = (condense(output_df) if condense else output_df).withColumn(
                "_version", lit(version)
            )
        part_name = f"{version:09d}-{uuid.uuid4().hex}"
        output_df.write.parquet(f"{self._folder}/data/{part_name}")

        # The latest tag is read from its commit, so write its marker before superseding that commit.
        if previous_commit and not files.exists(
            self._spark, self._tag_path(previous_commit["tag"])
        ):
            files.write_text(self._spark, self._tag_path(previous_commit["tag"]), "")
        commit = {
            "version": version,
            "tag": tag,
            "parts": [*retained_parts, {"name": part_name, "merges": level}],
            "keys": list(keys) if retained_parts else [],
            "schema": output_df.schema.jsonValue(),
        }
        files.write_text(self._spark, self._commit_path(version), json.dumps(commit))


def _latest_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, or all rows if ``keys`` is empty."""
    if not keys:
        return rows
    value_cols = rows.drop("_version", *keys).columns
    latest_df = rows.groupBy(*keys).agg(
        *[max_by(name, "_version").alias(name) for name in value_cols]
    )
    return latest_df.select(rows.drop("_version").columns)
