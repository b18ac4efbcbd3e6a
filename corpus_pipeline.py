"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Null and empty texts get no special handling
until the last stage, which samples only documents that contain tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from classbins.jobs.tables import read_table
from classbins.llm.decontamination import drop_contaminated
from classbins.llm.jaccard_join import drop_near_duplicates
from classbins.llm.jobs import (
    DOMAIN_WEIGHTS,
    MAX_RATE,
    TOXICITY_THRESHOLD,
    train_corpus_domain_classifier,
)
from classbins.llm.line_dedup import remove_repeated_lines
from classbins.llm.mixing import fit_mixture
from classbins.llm.toxicity import train_toxicity_classifier
from classbins.plans.storage import store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents."""
    training_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = train_toxicity_classifier(training_df, labels_df).score(
        _nest_original_row(docs)
    )
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select("whole.*")


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``.

    Documents left blank by deduplication are dropped.
    """
    deduplicated_df = remove_repeated_lines(_nest_original_row(docs))
    is_modified = col("n_removed_lines") > 0
    updated_row = col("whole").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("whole.n_chars"))
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduplicated_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(updated_row.alias("whole")).select("whole.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so expected token shares match the domain weights."""
    training_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classifier = train_corpus_domain_classifier(training_df, labels_df)
    return fit_mixture(docs, classifier, DOMAIN_WEIGHTS, max_rate=MAX_RATE).sample(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("mix_to_target_weights", mixed_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), columnar=True).table
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the original row in ``whole`` so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("whole"))
