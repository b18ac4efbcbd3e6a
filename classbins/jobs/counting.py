"""Jobs that expose the intermediate steps of a fit as separate DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from classbins.jobs.duckdb_sql import term_sql, unpivot_sql
from classbins.jobs.tables import MEASURES, read_readings
from classbins.operators import classes, frequencies, observations, splits, validation
from classbins.operators.observations import from_columns

GRADE_COUNT_ALIASES = {"value": "feature_value", "label": "grade"}


def project_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare readings for fitting by casting cycles to double and severity to an integer label."""
    readings_df = read_readings(spark, sf_dir)
    observations_df = observations.project_cast(
        readings_df, "cycles", "severity", keep=["reading_id"]
    )
    return observations_df.withColumnRenamed("value", "feature_value")


PROJECT_CAST_SQL = """
    SELECT reading_id, cycles::DOUBLE AS feature_value, try_cast(trunc(severity) AS INT) AS label
    FROM readings
"""


def interval_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter readings to a single bin: load percentages in the interval (30, 70]."""
    filtered_df = observations.interval_filter(
        read_readings(spark, sf_dir), "load_pct", 30, 70
    )
    return filtered_df.select("reading_id", "load_pct", "grade")


INTERVAL_FILTER_SQL = """
    SELECT reading_id, load_pct, grade FROM readings WHERE load_pct > 30 AND load_pct <= 70
"""


def label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct recipe code with its index in ascending order and the class count."""
    return classes.label_index(
        read_readings(spark, sf_dir).select(col("recipe").alias("label"))
    )


LABEL_INDEX_SQL = """
    SELECT recipe AS label, row_number() OVER (ORDER BY recipe)::INT - 1 AS class_idx,
           count(*) OVER ()::INT AS class_count
    FROM (SELECT DISTINCT recipe FROM readings WHERE recipe IS NOT NULL)
"""


def label_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each graded temperature with its one-hot encoded grade, such as '0,0,1,0,0'."""
    graded_df = (
        read_readings(spark, sf_dir)
        .filter("temperature IS NOT NULL AND grade IS NOT NULL")
        .selectExpr("reading_id", "temperature AS feature_value", "grade AS label")
    )
    one_hot_string = array_join(col("one_hot").cast("array<string>"), ",")
    return (
        classes.with_one_hot(graded_df)
        .withColumn("one_hot", one_hot_string)
        .drop("label")
    )


LABEL_ONE_HOT_SQL = """
    WITH used AS (FROM readings WHERE temperature IS NOT NULL AND grade IS NOT NULL)
    SELECT reading_id, temperature AS feature_value,
           array_to_string([(other = grade)::INT FOR other IN grades], ',') AS one_hot
    FROM (SELECT *, (SELECT list(DISTINCT grade ORDER BY grade) FROM used) AS grades FROM used)
"""


def frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings for each combination of temperature and grade, including zero counts."""
    observations_df = from_columns(
        read_readings(spark, sf_dir), ["temperature"], "grade"
    )
    return frequencies.frequency_table(
        observations_df.drop("feature_no")
    ).withColumnsRenamed(GRADE_COUNT_ALIASES)


FREQUENCY_TABLE_SQL = """
    WITH counted AS (
        SELECT temperature + 0 AS feature_value, grade, count(*) AS n FROM readings
        WHERE temperature IS NOT NULL AND grade IS NOT NULL GROUP BY ALL)
    SELECT feature_value, grade, coalesce(n, 0) AS row_count
    FROM (SELECT DISTINCT feature_value, unnest((SELECT list(DISTINCT grade) FROM counted)) AS grade
          FROM counted)
    LEFT JOIN counted USING (feature_value, grade)
"""


def feature_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each measure's min, max, distinct count and maximum cut count over graded readings."""
    return frequencies.feature_range(
        read_readings(spark, sf_dir, spread=True), MEASURES, "grade"
    )


FEATURE_RANGE_SQL = f"""
    SELECT feature, min(used) AS min_value, max(used) AS max_value,
           count(DISTINCT used) AS distinct_values, greatest(distinct_values - 2, 0) AS cut_budget
    FROM (SELECT feature, if(grade IS NOT NULL AND NOT isnan(v), v + 0, NULL) AS used
          FROM ({unpivot_sql()}))
    GROUP BY feature
"""


def validate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which sensor columns can be binned by grade and how many rows each fit would drop."""
    return validation.validate_features(
        read_readings(spark, sf_dir), [*MEASURES, "drift"], "grade"
    )


VALIDATE_FEATURES_SQL = f"""
    SELECT feature, count(*) FILTER (v IS NULL) AS null_values,
           count(*) FILTER (isnan(v)) AS nan_values,
           count(*) FILTER (NOT isnan(v) AND grade IS NULL) AS ungraded,
           count(*) FILTER (used) AS usable_rows,
           count(*) FILTER (used AND isinf(v)) AS infinite_values,
           (count(DISTINCT grade) FILTER (used))::INT AS class_count,
           CASE WHEN usable_rows = 0 THEN 'empty' WHEN class_count = 1 THEN 'one_class'
                WHEN count(DISTINCT v) FILTER (used) < 3 THEN 'too_few_values'
                ELSE 'ok' END AS verdict
    FROM (SELECT *, NOT isnan(v) AND grade IS NOT NULL AS used
          FROM ({unpivot_sql([*MEASURES, "drift"])}))
    GROUP BY feature
"""


def split_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings by grade on each side of every candidate vibration cut, given a cut at 0.25."""
    observations_df = from_columns(read_readings(spark, sf_dir), ["vibration"], "grade")
    histograms_df = splits.split_histograms(observations_df, cuts=[0.25])
    return histograms_df.drop("feature_no").withColumnsRenamed(GRADE_COUNT_ALIASES)


def _split_counts_sql(value: str, bin_id: str) -> str:
    """Return CTEs counting rows per bin and grade at or below, and above, each candidate cut."""
    return f"""
    WITH counted AS (
        SELECT {bin_id} AS bin_id, {value} + 0 AS cut_point, grade, count(*) AS n FROM readings
        WHERE NOT isnan({value}) AND grade IS NOT NULL GROUP BY ALL),
    sides AS (
        SELECT bin_id, cut_point, grade,
               sum(coalesce(n, 0)) OVER (in_bin ORDER BY cut_point)::BIGINT AS left_count,
               sum(coalesce(n, 0)) OVER in_bin::BIGINT - left_count AS right_count
        FROM (SELECT DISTINCT bin_id, cut_point,
                     unnest((SELECT list(DISTINCT grade) FROM counted)) AS grade FROM counted)
        LEFT JOIN counted USING (bin_id, cut_point, grade)
        WINDOW in_bin AS (PARTITION BY bin_id, grade)
        QUALIFY cut_point < max(cut_point) OVER in_bin)
    """


SPLIT_HISTOGRAMS_SQL = (
    _split_counts_sql("vibration", "if(vibration <= 0.25, 1, 2)") + "FROM sides"
)


def split_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every candidate third cut for temperature, given existing cuts at 8.5 and 85."""
    observations_df = from_columns(
        read_readings(spark, sf_dir), ["temperature"], "grade"
    )
    return splits.split_scores(observations_df, cuts=[8.5, 85]).drop("feature_no")


SPLIT_SCORES_SQL = f"""
    {_split_counts_sql("temperature", "1 + (temperature > 8.5)::INT + (temperature > 85)::INT")},
    terms AS (
        SELECT bin_id AS other, {term_sql("n")} AS term
        FROM (SELECT bin_id, grade, sum(n) AS n FROM counted GROUP BY ALL) GROUP BY bin_id)
    SELECT bin_id, row_number() OVER (PARTITION BY bin_id ORDER BY cut_point) AS candidate_no,
           cut_point, left_term, right_term,
           (left_term + right_term
            + coalesce((SELECT sum(term) FROM terms WHERE other <> bin_id), 0)) / 4 AS score
    FROM (SELECT bin_id, cut_point, {term_sql("left_count")} AS left_term,
                 {term_sql("right_count")} AS right_term
          FROM sides GROUP BY ALL)
"""
