"""Tests for query plans that bound resource usage on large or skewed inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    rand,
    sequence,
    spark_partition_id,
)

from classbins import fit_column
from classbins.fitting.grids import Grids
from classbins.fitting.outlines import CumulativeHistograms
from classbins.fitting.start import DEFAULT_INITIAL_STATE
from classbins.operators.frequencies import ClassCounts, count_classes
from classbins.operators.observations import from_columns
from classbins.plans.joins import LookupTable
from classbins.plans.limits import (
    BROADCAST_BYTES,
    COLUMNAR_BYTES,
    TASK_BYTES,
    TASK_ENTRIES,
)
from classbins.plans.ordering import ValueGrid, number_rows, with_running_totals
from classbins.plans.storage import new_shared_path, materialize_result, scratch, store
from classbins.sources import files
from classbins.sources.parquet import read_and_repartition
from tests.helpers import limits, plan, rows, table


def max_partition_size(df) -> int:
    sizes = store(df).table.groupBy(spark_partition_id()).count()
    return max(size for _, size in sizes.collect())


@pytest.mark.parametrize("columnar", [False, True])
def test_store_truncates_lineage_and_counts_each_row_once(spark, columnar):
    stored = store(spark.range(100).repartition(4), columnar=columnar, total="sum(id)")
    assert (stored.rows, stored.figures) == (100, {"total": 4950})
    assert "Range" not in plan(stored.table)


@pytest.mark.parametrize(("groups", "slack"), [(1, 0), (8, 0), (20_000, 100)])
def test_group_size_upper_bound_is_tight(spark, groups, slack):
    skewed_key = f"if(id % 3 = 0, 0, id div 3 % {groups}) AS g"
    observations = spark.range(60_000).selectExpr(
        skewed_key, "double(id) AS value", "0 AS label"
    )
    max_size = observations.filter("g = 0").count()
    assert max_size <= ClassCounts.of(observations).group_bound <= max_size + slack


def test_shared_path_uses_session_checkpoint_dir(spark):
    path = new_shared_path(spark, "example")
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(f"{base_dir.rstrip('/')}/example-")


def test_shared_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(sparkContext=context, conf={}), "example")


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    with limits(spark, {BROADCAST_BYTES: 10_000}):
        for length, expect_broadcast in [(10, True), (5_000, False)]:
            lookup = LookupTable.of(
                spark.range(1).withColumn("a", sequence(lit(1), lit(length)))
            )
            joined = lookup.join(spark.range(10), ["id"])
            assert ("SortMergeJoin" not in plan(joined)) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 500 ELSE id % 200 END AS key"
    skewed_df = spark.range(8_000, numPartitions=8).selectExpr(key, "id")
    duplicate_keys_df = spark.range(200).selectExpr("id % 100 AS key", "id AS payload")
    with limits(spark, {BROADCAST_BYTES: 0}):
        salted_df = LookupTable.of(duplicate_keys_df).join(skewed_df, ["key"], how)
    assert rows(salted_df) == rows(skewed_df.join(duplicate_keys_df, "key", how))


def test_salted_join_distributes_duplicates_across_partitions(spark, uncoalesced):
    duplicates_df = spark.range(64_000, numPartitions=16).select(
        lit(7).cast("long").alias("id")
    )
    with limits(spark, {BROADCAST_BYTES: 0}):
        joined = LookupTable.of(spark.range(100)).join(
            store(duplicates_df).table, ["id"]
        )
        assert max_partition_size(joined) < 64_000 / 2


def test_number_rows_distributes_duplicates_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(8_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 5) AS n"
    )
    numbered, count = number_rows(skewed_df, ["n"], "position")
    assert count == 8_000
    assert rows(numbered, "position", "n") == list(
        enumerate(n for (n,) in rows(skewed_df))
    )
    assert max_partition_size(numbered) < count / 2


def test_running_totals_accumulate_across_cells(spark):
    amounts = [("a", 1, 1), ("a", 2, 10), ("a", 7, 100), ("a", 9, 1000), ("b", 9, 5)]
    values = table(spark, amounts, "g string, value double, n int")
    totals = with_running_totals(ValueGrid((2, 4, 5)).with_cell(values), ["g"], ["n"])
    assert "Broadcast" not in plan(totals)
    assert rows(totals, "g", "n", "n_total") == [
        *[("a", running_total, 1111) for running_total in (1, 11, 111, 1111)],
        ("b", 5, 5),
    ]


def test_grid_cells_are_balanced_for_long_tailed_values(spark):
    values = spark.range(100_000).selectExpr("exp(randn(0) * 9) AS value")
    sizes = (
        ValueGrid.sample(values, 100_000, 100).with_cell(values).groupBy("cell").count()
    )
    assert max(size for _, size in sizes.collect()) < 4 * 1_000


def test_count_classes_prunes_columns_and_uses_one_scan_and_shuffle(spark, data_dir):
    readings = spark.read.parquet(str(data_dir / "sf0.001" / "readings.parquet"))
    physical_plan = plan(
        count_classes(from_columns(readings, ["wear", "relay"], "grade"))
    )
    assert "ReadSchema: struct<wear:double,relay:int,grade:int>" in physical_plan
    assert "PushedFilters: [IsNotNull(grade)]" in physical_plan
    assert physical_plan.count("FileScan") == physical_plan.count("Exchange") == 1


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (64, False)])
def test_repartitions_only_tables_with_few_row_groups(spark, tmp_path, files, shuffled):
    if spark.sparkContext.defaultParallelism < 4:
        pytest.skip("with so few cores, one task is enough")
    path = str(tmp_path / "noise")
    spark.range(300_000, numPartitions=files).select(rand(0).alias("x")).write.parquet(
        path
    )
    result = read_and_repartition(spark, path)
    assert ("Exchange" in plan(result)) == shuffled
    assert result.count() == 300_000


def test_large_fit_uses_fewer_passes_than_cuts_and_bounds_task_size(spark, monkeypatch):
    task_sizes = []
    original_draft = CumulativeHistograms._draft

    def spy_draft(*args):
        drafts = original_draft(*args)
        task_sizes.append(
            drafts.table.selectExpr("size(cells) + size(opened)").first()[0]
        )
        return drafts

    monkeypatch.setattr(CumulativeHistograms, "_draft", spy_draft)
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "rand(1) * 10 AS x", "pmod(floor(x + randn(2) / 20), 10) AS y"
    )
    with limits(spark, {TASK_ENTRIES: 100_000}):
        assert rows(fit_column(df, "x", "y").summary(), "bin_count") == [(10,)]
    assert len(task_sizes) <= 4
    assert max(task_sizes) < 110_000


def test_class_count_parallelism_scales_with_input_size(spark, tmp_path, uncoalesced):
    num_files = 4 * max(8, spark.sparkContext.defaultParallelism)
    input_dir = tmp_path / "5% of it"
    df = spark.range(500 * num_files, numPartitions=num_files)
    df.selectExpr("rand(0) AS value", "id % 2 AS label").write.parquet(str(input_dir))
    observations = spark.read.parquet(str(input_dir)).withColumn(
        "reader", spark_partition_id()
    )
    min_file_bytes = min(path.stat().st_size for path in input_dir.glob("*.parquet"))
    with limits(spark, {TASK_BYTES: min_file_bytes}):
        original_conf = spark.conf.getAll
        counts = ClassCounts.of(observations)
        assert spark.conf.getAll == original_conf
    assert counts.rows == counts.entries == 500 * num_files
    for partition_id in (col("reader"), spark_partition_id()):
        sizes = counts.table.select(partition_id.alias("task")).groupBy("task").count()
        assert max(size for _, size in sizes.collect()) <= 1_000


def test_large_candidate_set_is_scored_across_tasks(spark, monkeypatch):
    task_sizes = []
    original_candidates = CumulativeHistograms._candidates

    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        values = candidates_df.select(
            spark_partition_id().alias("task"), "value"
        ).distinct()
        task_sizes.extend(size for _, size in values.groupBy("task").count().collect())
        return candidates_df

    monkeypatch.setattr(CumulativeHistograms, "_candidates", spy_candidates)
    monkeypatch.setattr("classbins.plans.sizing._MOST_ROWS_PER_TASK", 2_000)
    noisy_df = spark.range(20_000).selectExpr("double(id) AS x", "id % 2 AS y")
    single_task_cuts = rows(fit_column(noisy_df, "x", "y").cut_points())
    with limits(spark, {TASK_ENTRIES: 100}):
        assert rows(fit_column(noisy_df, "x", "y").cut_points()) == single_task_cuts
    assert sum(task_sizes) > 15_000
    assert max(task_sizes) < 3_000


def test_groups_with_disjoint_ranges_get_separate_grid_cells(spark):
    columns = "id div 2000 AS g", "double(id) AS value", "id % 2 AS label"
    with limits(spark, {TASK_ENTRIES: 1_000}):
        grids = Grids.of(
            ClassCounts.of(spark.range(1_000_000).selectExpr(*columns)),
            DEFAULT_INITIAL_STATE,
        )
    cells = grids.entries_in_cells().groupBy("g", "cell").count()
    num_groups, max_cell_size = cells.select(
        count_distinct("g"), F.max("count")
    ).first()
    assert num_groups == 500
    assert max_cell_size < 100


def test_later_pass_pushes_filter_below_cell_lookup(spark, capsys):
    entries = spark.range(10_000).selectExpr(
        "0 AS g", "double(id) AS value", "id % 2 AS label"
    )
    with limits(spark, {TASK_ENTRIES: 1_000, COLUMNAR_BYTES: 0}):
        grids = Grids.of(ClassCounts.of(entries), DEFAULT_INITIAL_STATE)
    pruned = grids.entries_in_cells(
        grids.lookup.table.withColumn("to_open", lit([0, 7, 8]))
    )
    pruned.explain("formatted")
    assert "LessThanOrEqual(value" in capsys.readouterr().out
    cell_filter = "cell IN (0, 7, 8)"
    assert rows(pruned.filter(cell_filter)) == rows(
        grids.entries_in_cells().filter(cell_filter)
    )
    assert pruned.count() < 500


def test_scratch_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch(spark):
        temp_df = store(spark.range(5)).table
        result = materialize_result(temp_df.filter("id > 2"))
        temp_files = temp_df.inputFiles()
    assert rows(result) == [(3,), (4,)]
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
