"""Tests for intermediate file cleanup and count compaction in streaming jobs."""

import json
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from classbins.plans.storage import shared_folder
from classbins.sources import versions
from classbins.streaming.refitting import RefitStream
from tests.helpers import rows, table


def test_batches_clean_up_intermediates_and_limit_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_MERGED_AT_ONCE", 3)
    job = RefitStream(str(tmp_path), "x", "y")
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    initial_paths = set(shared_dir.rglob("*"))
    for batch_id in range(11):
        job.process(
            spark.range(batch_id, batch_id + 1).selectExpr("id AS x", "id > 5 AS y"),
            batch_id,
        )

    assert rows(job.model(spark).table, "boundaries") == [([0, 5, 10],)]
    assert set(shared_dir.rglob("*")) <= initial_paths
    write_counts = (
        spark.read.parquet(f"{tmp_path}/counts/data/*").groupBy("value").count()
    )
    assert max(count for _, count in write_counts.collect()) == 3
    commits = [
        json.loads(path.read_text()) for path in tmp_path.glob("counts/commits/[0-9]*")
    ]
    assert max(len(commit["parts"]) for commit in commits) == 4
