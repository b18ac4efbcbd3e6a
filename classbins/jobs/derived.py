"""Jobs that use fitted bins: row aggregation, WoE encoding, rule mining and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from classbins.analysis.patterns import aggregate_by_bins, mine_rules
from classbins.analysis.selection import select_dimensions
from classbins.jobs.duckdb_sql import bin_sql, fit_sql, unpivot_sql
from classbins.jobs.tables import MEASURES, read_readings, read_table
from classbins.ml.evidence import WeightOfEvidenceEncoder
from classbins.plans.storage import new_shared_path

EVENT_GRADE = -5

_MEASURE_COLUMNS_SQL = ", ".join(MEASURES)
_BINNED_MEASURES_SQL = ", ".join(
    f"(SELECT {bin_sql(f'readings.{name}::DOUBLE')} FROM fitted WHERE g = '{name}') AS {name}"
    for name in MEASURES
)
_BINNED_READINGS_CTE = f"""
    {fit_sql(f"SELECT feature, v, grade, 1 FROM ({unpivot_sql()})")},
    in_bins AS (SELECT {_BINNED_MEASURES_SQL}, grade FROM readings WHERE grade IS NOT NULL),
    tallies AS (SELECT *, count(*) AS n FROM in_bins GROUP BY ALL)
"""


def collapse_binned_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group graded readings by bin combination, with the top grade and row and conflict counts."""
    aggregated = aggregate_by_bins(
        read_readings(spark, sf_dir, spread=True), MEASURES, "grade"
    )
    return aggregated.withColumnRenamed("top_class", "top_grade")


COLLAPSE_BINNED_ROWS_SQL = f"""
    {_BINNED_READINGS_CTE}
    SELECT {", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)},
           sum(n)::BIGINT AS row_count, first(grade ORDER BY n DESC, grade) AS top_grade,
           (sum(n) - max(n))::BIGINT AS conflict_rows
    FROM tallies GROUP BY ALL
"""


def encode_bins_as_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write readings encoded as weight of evidence for ``EVENT_GRADE`` and return the weights."""
    readings = read_readings(spark, sf_dir, spread=True)
    encoder = WeightOfEvidenceEncoder.train(readings, MEASURES, "grade", EVENT_GRADE)
    encoder.encode(readings).write.parquet(
        new_shared_path(spark, "readings-as-evidence")
    )
    return encoder.report(spark)


ENCODE_BINS_AS_EVIDENCE_SQL = f"""
    {_BINNED_READINGS_CTE},
    counted AS (
        SELECT feature, coalesce(bin, 0) AS bin_id,
               sum(if(grade = {EVENT_GRADE}, n, 0))::BIGINT AS event_rows,
               sum(if(grade = {EVENT_GRADE}, 0, n))::BIGINT AS other_rows
        FROM (FROM tallies UNPIVOT INCLUDE NULLS (bin FOR feature IN ({_MEASURE_COLUMNS_SQL}))
              UNION ALL BY NAME SELECT unnest({list(MEASURES)}) AS feature, 0 AS n)
        GROUP BY ALL),
    shares AS (
        SELECT *, (event_rows + 0.5) / sum(event_rows + 0.5) OVER own AS p,
               (other_rows + 0.5) / sum(other_rows + 0.5) OVER own AS q
        FROM counted WINDOW own AS (PARTITION BY feature))
    SELECT feature, bin_id, event_rows, other_rows, ln(p / q) AS weight,
           sum((p - q) * weight) OVER (PARTITION BY feature) AS information_value
    FROM shares
"""


def mine_rules_on_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine minimal rules on the binned measures with at least 1% support and 90% confidence."""
    rules = mine_rules(read_readings(spark, sf_dir, spread=True), MEASURES, "grade")
    formatted = rules.withColumn("conditions", array_join("conditions", ","))
    return formatted.withColumnRenamed("label", "grade")


MINE_RULES_ON_BINS_SQL = f"""
    {_BINNED_READINGS_CTE},
    baskets AS (
        SELECT [{", ".join(f"'{name}=' || {name}" for name in MEASURES)}] AS items, grade, n
        FROM tallies),
    subsets AS (
        SELECT [item] AS chosen, items, grade, n
        FROM baskets, unnest(items) AS one(item) WHERE item IS NOT NULL
        UNION ALL
        SELECT list_append(chosen, item), items, grade, n
        FROM subsets, unnest(items) AS one(item) WHERE item > chosen[-1]),
    rules AS (
        SELECT chosen, grade, sum(sum(n)) OVER (PARTITION BY chosen)::BIGINT AS covered_rows,
               sum(n)::BIGINT AS hit_rows
        FROM subsets GROUP BY chosen, grade
        QUALIFY 100 * hit_rows >= (SELECT sum(n) FROM tallies)
            AND 10 * hit_rows >= 9 * covered_rows)
    SELECT array_to_string(chosen, ',') AS conditions, grade, covered_rows, hit_rows
    FROM rules WHERE NOT EXISTS (
        FROM rules shorter WHERE shorter.grade = rules.grade AND shorter.chosen != rules.chosen
        AND list_has_all(rules.chosen, shorter.chosen))
"""


def select_features_on_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 20 sparse vector dimensions with high relevance to the label and low redundancy."""
    points = read_table(spark, sf_dir, "sparse_points", spread=True)
    return select_dimensions(points, "features", "label", 20)
