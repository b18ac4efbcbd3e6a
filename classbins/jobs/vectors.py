"""Jobs on labelled vectors: ``dense_points``, ``sparse_points`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from classbins.analysis.ranking import top_groups
from classbins.fitting.binning import Binning
from classbins.fitting.vectors import bin_sparse_entries, discretize_dense, fit_vectors
from classbins.jobs.duckdb_sql import bin_sql, fit_sql
from classbins.jobs.tables import read_table
from classbins.operators import vectors
from classbins.operators.frequencies import count_classes
from classbins.operators.validation import find_invalid_vectors
from classbins.operators.vectors import LabelledVectors
from classbins.plans.storage import new_shared_path

DENSE_LENGTH = 16


def _feature_value() -> Column:
    return F.col("value").cast("float").alias("feature_value")


def _explode_points(points: DataFrame) -> DataFrame:
    entries = vectors.explode_vectors(points, "features", keep=["point_id", "label"])
    return entries.select("point_id", "dimension", _feature_value(), "label")


def _float_intervals(binning: Binning) -> DataFrame:
    return binning.intervals().withColumns(
        {col: F.col(col).cast("float") for col in ("lo", "hi")}
    )


def _padded_sql(table: str, vector: str) -> str:
    """Build a query exploding non-null vectors to (``dimension``, ``v``), padded to max length."""
    return f"""
    SELECT *, if(dimension < len({vector}), {vector}[dimension + 1], 0)::FLOAT::DOUBLE AS v
    FROM (SELECT *, unnest(range((SELECT max(len({vector})) FROM {table})))::INT AS dimension
          FROM {table} WHERE {vector} IS NOT NULL)
    """


def _vector_fit_sql(elements_sql: str) -> str:
    labelled_sql = (
        f"SELECT dimension, v, label, 1 FROM ({elements_sql}) WHERE NOT isnan(label)"
    )
    return fit_sql(labelled_sql, min_is_candidate=False)


def explode_dense(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode dense vectors to one row per element, cast to a 32-bit float."""
    return _explode_points(read_table(spark, sf_dir, "dense_points"))


EXPLODE_DENSE_SQL = """
    SELECT point_id, generate_subscripts(features, 1)::INT - 1 AS dimension,
           unnest(features)::FLOAT AS feature_value, label
    FROM dense_points
"""


def explode_sparse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode sparse vectors to one row per stored entry. Implicit zeros are omitted."""
    return _explode_points(read_table(spark, sf_dir, "sparse_points"))


EXPLODE_SPARSE_SQL = """
    SELECT point_id,
           unnest(coalesce(features.positions, range(len(features.entries))))::INT AS dimension,
           unnest(features.entries)::FLOAT AS feature_value, label
    FROM sparse_points
"""

_DENSE_ELEMENTS_SQL = _padded_sql("dense_points", "features")
_SPARSE_ELEMENTS_SQL = f"""
    SELECT *, coalesce(feature_value, 0)::DOUBLE + 0 AS v
    FROM (SELECT point_id, label,
                 unnest(range((SELECT max(features.width) FROM sparse_points)))::INT AS dimension
          FROM sparse_points WHERE features IS NOT NULL AND NOT isnan(label))
    LEFT JOIN (SELECT * EXCLUDE (label) FROM ({EXPLODE_SPARSE_SQL})) USING (point_id, dimension)
"""


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the sparse vectors in each class."""
    points = read_table(spark, sf_dir, "sparse_points")
    return vectors.class_distribution(points, "features", "label")


CLASS_DISTRIBUTION_SQL = """
    SELECT label, count(*) AS row_count FROM sparse_points
    WHERE features IS NOT NULL AND NOT isnan(label) GROUP BY label
"""


def multi_frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the dense vectors per dimension, stored value and class."""
    points = read_table(spark, sf_dir, "dense_points")
    counts = count_classes(vectors.stored_observations(points, "features", "label"))
    return counts.select("dimension", _feature_value(), "label", "row_count")


MULTI_FREQUENCY_TABLE_SQL = f"""
    SELECT dimension, feature_value + 0 AS feature_value, label, count(*) AS row_count
    FROM ({EXPLODE_DENSE_SQL}) WHERE NOT isnan(feature_value) AND NOT isnan(label) GROUP BY ALL
"""


def implicit_zero_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count implicit zeros in the sparse vectors per dimension and class."""
    points = read_table(spark, sf_dir, "sparse_points")
    return LabelledVectors.of(points, "features", "label").implicit_zero_counts()


IMPLICIT_ZERO_COUNTS_SQL = f"""
    SELECT dimension, label, count(*) AS zero_count FROM ({_SPARSE_ELEMENTS_SQL})
    WHERE feature_value IS NULL GROUP BY ALL
"""


def sorted_distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sorted distinct values per sparse dimension, including zeros, with class counts."""
    points = read_table(spark, sf_dir, "sparse_points")
    values = LabelledVectors.of(points, "features", "label").sorted_distinct_values()
    counts_str = array_join(F.col("counts").cast("array<string>"), ",")
    return values.select(
        "seq_no", "dimension", _feature_value(), counts_str.alias("class_counts")
    )


SORTED_DISTINCT_VALUES_SQL = f"""
    WITH elements AS ({_SPARSE_ELEMENTS_SQL})
    SELECT row_number() OVER (ORDER BY dimension, v) AS seq_no, dimension,
           v::FLOAT AS feature_value,
           array_to_string([coalesce(counts[one], 0) FOR one IN labels], ',') AS class_counts
    FROM (SELECT dimension, v, histogram(label) AS counts,
                 (SELECT list(DISTINCT label ORDER BY label) FROM elements) AS labels
          FROM elements WHERE NOT isnan(v) GROUP BY dimension, v)
"""


def approx_feature_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each dense dimension, to size a fit before running it."""
    return vectors.feature_cardinality(
        read_table(spark, sf_dir, "dense_points"), "features"
    )


def validate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the dense vectors that are incomplete, unlabelled or of the wrong length."""
    points = read_table(spark, sf_dir, "dense_points")
    quarantine_path = new_shared_path(spark, "quarantine")
    invalid_points = find_invalid_vectors(points, "features", "label", DENSE_LENGTH)
    invalid_points.write.parquet(quarantine_path)
    quarantined = spark.read.schema(invalid_points.schema).parquet(quarantine_path)
    return quarantined.select("point_id", "element_count", "reason")


VALIDATE_VECTORS_SQL = """
    SELECT point_id, len(features)::INT AS element_count,
           CASE WHEN features IS NULL THEN 'no_vector' WHEN len(features) <> 16 THEN 'wrong_length'
                WHEN len([x FOR x IN features IF isfinite(x)]) < 16 THEN 'bad_element'
                WHEN label IS NULL OR isnan(label) THEN 'no_label' END AS reason
    FROM dense_points WHERE reason IS NOT NULL
"""


def fit_many_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit intervals for every dimension of the dense vectors."""
    points = read_table(spark, sf_dir, "dense_points")
    return _float_intervals(fit_vectors(points, "features", "label"))


FIT_MANY_FEATURES_SQL = f"""
    {_vector_fit_sql(_DENSE_ELEMENTS_SQL)}
    SELECT g AS dimension, bin_id, lo::FLOAT AS lo, hi::FLOAT AS hi FROM bins
"""


def fit_sparse_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit intervals for every dimension of the sparse vectors, counting implicit zeros."""
    points = read_table(spark, sf_dir, "sparse_points")
    return _float_intervals(fit_vectors(points, "features", "label"))


FIT_SPARSE_FEATURES_SQL = f"""
    {_vector_fit_sql(_SPARSE_ELEMENTS_SQL)}
    SELECT g AS dimension, bin_id, lo::FLOAT AS lo, hi::FLOAT AS hi FROM bins
"""


def discretize_dense_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each dense vector as fitted bin IDs, e.g. '1,3,?,2', with '?' for missing values."""
    points = read_table(spark, sf_dir, "dense_points", spread=True)
    binned = discretize_dense(points, "features", "label", output="bins")
    bins_str = array_join(
        F.col("bins").cast("array<string>"), ",", null_replacement="?"
    )
    return binned.select("point_id", "label", bins_str.alias("bins"))


DISCRETIZE_DENSE_VECTORS_SQL = f"""
    {_vector_fit_sql(_DENSE_ELEMENTS_SQL)}
    SELECT point_id, label, listed AS bins FROM dense_points LEFT JOIN (
        SELECT point_id,
               string_agg(coalesce(({bin_sql("v")})::TEXT, '?'), ',' ORDER BY dimension) AS listed
        FROM (SELECT point_id, dimension, v, coalesce(cuts, []) AS cuts
              FROM ({_DENSE_ELEMENTS_SQL}) LEFT JOIN fitted ON g = dimension)
        GROUP BY point_id
    ) USING (point_id)
"""


def discretize_sparse_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin the sparse vectors, omitting entries in the same bin as zero to preserve sparsity."""
    points = read_table(spark, sf_dir, "sparse_points")
    binning = fit_vectors(points, "features", "label")
    return bin_sparse_entries(points, "features", binning, keep=["point_id"])


DISCRETIZE_SPARSE_VECTORS_SQL = f"""
    {_vector_fit_sql(_SPARSE_ELEMENTS_SQL)}
    SELECT point_id, dimension, {bin_sql("feature_value::DOUBLE")} AS bin_id,
           {bin_sql("0::DOUBLE")} AS zero_bin
    FROM ({EXPLODE_SPARSE_SQL}) JOIN fitted ON g = dimension WHERE bin_id <> zero_bin
"""


def top_embedding_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten embedding dimensions whose fitted bins best separate the classes."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return top_groups(fit_vectors(embeddings, "embedding", "label"), 10)


TOP_EMBEDDING_DIMENSIONS_SQL = f"""
    {_vector_fit_sql(_padded_sql("embeddings", "embedding"))}
    SELECT row_number() OVER (ORDER BY score DESC, g)::INT AS rank_no, g AS dimension,
           bin_count, score
    FROM fitted QUALIFY rank_no <= 10
"""
