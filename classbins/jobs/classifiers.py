"""Jobs that train and apply classifiers on binned features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from classbins.jobs.duckdb_sql import bin_sql, observations_sql, fit_sql, unpivot_sql
from classbins.jobs.fits import MEASURES_FIT_CTE
from classbins.jobs.tables import MEASURES, read_readings, read_table, taken_before
from classbins.ml.majority import MajorityClassifier, cross_validate
from classbins.ml.naive_bayes import BinnedNaiveBayes
from classbins.ml.tree import train_binned_tree
from classbins.plans.storage import new_shared_path


def bin_majority_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix for predicting each temperature bin's majority grade.

    The model is trained on readings before October 2025 and evaluated on those from then on.
    """
    readings_df = read_readings(spark, sf_dir)
    is_train = taken_before("2025-10-01")
    model = MajorityClassifier.train(
        readings_df.filter(is_train), "temperature", "grade"
    )
    return model.confusion(readings_df.filter(~is_train)).withColumnRenamed(
        "label", "grade"
    )


BIN_MAJORITY_CLASSIFIER_SQL = f"""
    {fit_sql(observations_sql("temperature", "grade", "taken_at < '2025-10-01'"))}
    SELECT grade, top_class AS predicted, count(*) AS row_count
    FROM (SELECT grade, {bin_sql("temperature")} AS bin_id FROM readings JOIN fitted ON g = 0
          WHERE taken_at >= '2025-10-01' AND grade IS NOT NULL)
    JOIN bins USING (bin_id) GROUP BY ALL
"""


def cross_validate_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate how well cycle count bins predict grade, using five-fold cross-validation."""
    return cross_validate(
        read_readings(spark, sf_dir), "cycles", "grade", "reading_id", folds=5
    )


_TRAINING_SETS_SQL = """
    SELECT fold, cycles, grade, 1 FROM (SELECT *, unnest(range(5))::INT AS fold FROM readings)
    WHERE (reading_id - fold) % 5 <> 0
"""
CROSS_VALIDATE_BINS_SQL = f"""
    {fit_sql(_TRAINING_SETS_SQL)}
    SELECT g AS fold, bin_count, score AS train_score, count(*) AS test_rows,
           count(*) FILTER (grade = top_class) / count(*) AS accuracy
    FROM (SELECT g, bin_count, score, grade, {bin_sql("cycles::DOUBLE")} AS bin_id
          FROM readings JOIN fitted ON (reading_id - g) % 5 = 0 WHERE grade IS NOT NULL)
    JOIN bins USING (g, bin_id) GROUP BY ALL
"""


def naive_bayes_on_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict missing grades with naive Bayes on all binned measures and deduplicate the results."""
    readings_df = read_readings(spark, sf_dir, spread=True)
    model = BinnedNaiveBayes.train(readings_df, MEASURES, "grade")
    predictions_df = model.predict(readings_df.filter(isnull("grade")))
    return predictions_df.select("reading_id", "predicted", "probability").distinct()


NAIVE_BAYES_ON_BINS_SQL = f"""
    {MEASURES_FIT_CTE},
    priors AS (SELECT grade AS y, count(*) AS prior FROM readings WHERE y IS NOT NULL GROUP BY y),
    evidence AS (
        SELECT DISTINCT reading_id, g, bin_count, {bin_sql("v")} AS bin_id,
               unnest((SELECT list(y) FROM priors)) AS y
        FROM ({unpivot_sql()}) JOIN fitted ON g = feature WHERE grade IS NULL),
    weights AS (
        SELECT reading_id, y, prior * product(
            if(bin_id IS NULL, 1, (coalesce(n, 0) + 1) / (coalesce(present, 0) + bin_count))
        ) AS weight
        FROM evidence JOIN priors USING (y) LEFT JOIN bin_tallies USING (g, bin_id, y)
        LEFT JOIN (SELECT g, y, sum(n) AS present FROM entries GROUP BY ALL) USING (g, y)
        GROUP BY reading_id, y, prior)
    SELECT reading_id, first(y ORDER BY weight DESC, y) AS predicted,
           max(weight) / sum(weight) AS probability
    FROM weights GROUP BY reading_id
"""


def tree_on_binned_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a binning and decision tree pipeline, then predict with the reloaded model.

    Dense points whose ID is a multiple of 5 are held out of training and used as the test set.
    """
    points_df = read_table(spark, sf_dir, "dense_points")
    model_path = new_shared_path(spark, "binned-tree")
    is_test = col("point_id") % 5 == 0
    train_binned_tree(points_df.filter(~is_test), "features", "label").save(model_path)
    test_df = points_df.filter(is_test & isnotnull("features"))
    predictions_df = PipelineModel.load(model_path).transform(test_df)
    return predictions_df.select("point_id", "label", col("predicted").cast("double"))
