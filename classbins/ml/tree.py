"""Vector binning and a decision tree combined in one pipeline model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from classbins.fitting.search import NothingToFit
from classbins.functions.values import Classes, class_label, named
from classbins.ml.estimators import VectorBinner
from classbins.operators.classes import class_array, class_sizes


def train_binned_tree(
    df: DataFrame, vector_col: str, label: str, max_depth: int = 6, seed: int = 0
) -> PipelineModel:
    """Fit bins for every dimension and train a decision tree on the bin numbers.

    Rows with a null vector or label are dropped. The model requires only the vector column and
    adds ``predicted``, one of the training labels as a string.
    """
    train_df = df.select(
        named(vector_col), class_label(df, label, Classes.EXACT).alias("label")
    )
    train_df = train_df.filter(named(vector_col).isNotNull() & col("label").isNotNull())
    labels = list(class_sizes(train_df))
    if not labels:
        raise NothingToFit(vector_col, label)
    # Set the number of classes in the column metadata to avoid an extra scan to infer it.
    class_idx = (
        array_position(class_array(train_df, labels), col("label")) - 1.0
    ).alias(
        "class_idx",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(2, len(labels))}},
    )
    stages = [
        VectorBinner(inputCol=vector_col, labelCol="class_idx", outputCol="bins"),
        DecisionTreeClassifier(
            featuresCol="bins",
            labelCol="class_idx",
            maxDepth=max_depth,
            maxBins=len(labels) + 2,
            seed=seed,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(map(str, labels))
        ),
    ]
    return Pipeline(stages=stages).fit(train_df.select(named(vector_col), class_idx))
