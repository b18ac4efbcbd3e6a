"""Preconfigured jobs that run the corpus operators on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array, when

from classbins.jobs.tables import read_table
from classbins.llm.decontamination import find_contamination
from classbins.llm.domains import DomainClassifier, train_domain_classifier
from classbins.llm.html_extraction import extract_main_text
from classbins.llm.jaccard_join import jaccard_components
from classbins.llm.language_id import train_language_identifier
from classbins.llm.line_dedup import remove_repeated_lines
from classbins.llm.mixing import fit_mixture
from classbins.llm.quality import train_quality_classifier
from classbins.llm.sentence_spans import remove_repeated_spans
from classbins.llm.toxicity import train_toxicity_classifier

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7

LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.17, LOW_QUALITY: 0.03}
MAX_RATE = 4.0


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents using three-word shingles and a Jaccard threshold of 0.9."""
    documents = read_table(spark, sf_dir, "documents")
    return jaccard_components(documents, shingle_words=3, threshold=0.9)


NGRAM_JACCARD_JOIN_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sentence spans that already occur earlier in the corpus."""
    cleaned = remove_repeated_spans(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_chars", "removed")


def mix_to_target_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's domains and sampling rate so tokens follow `DOMAIN_WEIGHTS`."""
    documents = read_table(spark, sf_dir, "documents")
    classifier = train_corpus_domain_classifier(
        documents, read_table(spark, sf_dir, "labels")
    )
    plan = fit_mixture(documents, classifier, DOMAIN_WEIGHTS, max_rate=MAX_RATE).plan(
        documents
    )
    return plan.select(
        "doc_id", "source", "n_tokens", "domain", "posteriors", "rate", "copies"
    )


def train_corpus_domain_classifier(
    documents: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier for `DOMAIN_WEIGHTS`: high-quality text by language, plus low quality."""
    quality_labels = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    domain_labels = quality_labels.join(
        documents.select("doc_id", "lang"), "doc_id"
    ).withColumn(
        "domain", when(col("quality") == 1, col("lang")).otherwise(LOW_QUALITY)
    )
    return train_domain_classifier(documents, domain_labels, DOMAIN_WEIGHTS)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines, and long single lines, that already occur earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS number, unnest(lines) AS line FROM split
), filled AS (
    SELECT doc_id, number, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
    FROM lines WHERE content <> ''
), pairs AS (
    SELECT *, lead(content) OVER own AS next_content, lead(number) OVER own AS next_number
    FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), copies AS (
    SELECT *,
        row_number() OVER (PARTITION BY content ORDER BY doc_id, number) AS line_copy,
        row_number() OVER (PARTITION BY content, next_content ORDER BY doc_id, number) AS pair_copy
    FROM pairs
), deleted AS (
    SELECT doc_id, number FROM copies WHERE line_copy > 1 AND length(content) >= 20
    UNION
    SELECT doc_id, unnest(range(number, next_number + 1)) FROM copies WHERE pair_copy > 1
), rebuilt AS (
    SELECT doc_id, count(deleted.number) AS n_removed_lines, coalesce(
        string_agg(line, chr(10) ORDER BY number) FILTER (deleted.number IS NULL), '') AS text
    FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, matched on ten-word windows."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_DECONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM items
), phrased AS (
    SELECT doc_id, width, list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    ) AS phrases
    FROM worded, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL
), doc_windows AS (
    SELECT doc_id, width, generate_subscripts(phrases, 1) AS start, unnest(phrases) AS phrase
    FROM phrased
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM doc_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    classifier = train_quality_classifier(documents, labels.filter(~held_out))
    return _select_predictions(classifier.score(documents), held_out, QUALITY_THRESHOLD)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag poor fits, training on 75% of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = train_language_identifier(documents.filter(~held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    classifier = train_toxicity_classifier(documents, labels.filter(~held_out))
    return _select_predictions(
        classifier.score(documents), held_out, TOXICITY_THRESHOLD
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
