"""An interpretable quality classifier built from a few weighted rules over text statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from classbins.llm.frames import text_or_empty, with_derived_columns
from classbins.llm.rules import Rule, extract_tree_rules
from classbins.llm.text_statistics import TextStatistics, text_statistics
from classbins.llm.training import fit_logistic, sample_labelled_documents
from classbins.plans.storage import scratch

_L2_PENALTY = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of good quality as one expression over a statistics struct."""
        terms = [lit(self.intercept)]
        terms += [
            rule.holds(statistics).cast("int") * w for rule, w in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def score(
        self, docs: DataFrame, *, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the probability of good quality.

        Only the full text affects the score. Null text is scored as empty, with all statistics 0.
        """
        statistics = text_statistics(text_or_empty(text_col))
        return with_derived_columns(
            docs, statistics, lambda stats: {output_col: self.probability(stats)}
        )

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = [f"{weight:+.2f} if {rule}" for rule, weight in ranked_rules]
        return "\n".join([f"{self.intercept:+.2f}", *rule_lines])


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    trees: int = 60,
    depth: int = 3,
    lasso: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityClassifier:
    """Train a classifier to predict label 1 from at most ``max_training_rows`` labelled documents.

    Rules of up to ``depth`` conditions are extracted from ``trees`` trees, then selected by
    logistic regression with a ``lasso`` penalty. Null labels are ignored. The model has no rules
    unless both classes are present, and with no labels every score is 0.5.
    """
    with scratch(docs.sparkSession):
        sample_df = sample_labelled_documents(
            docs, labels, label_col, max_training_rows, id_col, text_col
        )
        features_df = sample_df.withColumn("statistics", text_statistics(col("text")))
        training_data = features_df.selectExpr(
            "id", "int(label) = 1 AS good", "statistics.*"
        ).toArrow()
    training_data = training_data.sort_by("id")
    statistics = {
        name: training_data[name].to_numpy() for name in TextStatistics._fields
    }
    is_positive = training_data["good"].to_numpy()

    rules = extract_tree_rules(statistics, is_positive, trees, depth)
    rule_matrix = np.array([rule.holds(statistics) for rule in rules], np.float32)
    intercept, weights = fit_logistic(
        rule_matrix.reshape(len(rules), len(is_positive)).T,
        is_positive,
        lasso,
        _L2_PENALTY,
    )
    nonzero_weights = {
        rule: weight for rule, weight in zip(rules, weights.tolist()) if weight
    }
    return QualityClassifier(intercept, nonzero_weights)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum terms as a balanced tree; hundreds of chained additions are too deep for the planner."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
