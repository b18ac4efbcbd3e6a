"""Suggest and add cuts for manually defined binning schemes."""

from pyspark.sql import DataFrame

from classbins.fitting.greedy import Rules
from classbins.fitting.search import fit
from classbins.fitting.start import PerGroupInitialState
from classbins.functions.bins import count_below
from classbins.operators.bins import count_by_bin_and_label
from classbins.operators.frequencies import ClassCounts
from classbins.operators.schemes import BinningSchemes, score_bin_counts

# Report the best cut even if it lowers the score or produces more bins than classes.
_SINGLE_CUT_RULES = Rules(max_cuts=1, limit_bins=False, explain=True, exact=True)
_FIRST_CUT_EXPRS = (
    "get(trace, 0).cut_point AS cut_point",
    "get(trace, 0).score AS score",
)

_MERGED_BOUNDARIES_EXPR = """
    sort_array(concat(
        transform(boundaries, point -> struct(point AS cut_point, 0 AS added_in_round)),
        transform(
            coalesce(added, array()),
            (point, index) -> struct(point AS cut_point, index + 1 AS added_in_round))))
"""


def best_split(df: DataFrame, label: str, schemes: BinningSchemes) -> DataFrame:
    """Find the best next cut for each ``scheme``, across all its bins.

    Returns the ``present_score``, the ``cut_point``, its ``bin_id`` and the resulting ``score``.
    The last three are null for a scheme without a candidate.
    """
    counts = _counts(schemes.entries(df, label).filter("value <= highest"))
    splits = fit(counts, _SINGLE_CUT_RULES, _get_initial_cuts(schemes)).view(
        "start_score", *_FIRST_CUT_EXPRS
    )
    return schemes.table.join(splits, "scheme_id", "left").selectExpr(
        "scheme",
        "coalesce(start_score, 0D) AS present_score",
        "cut_point",
        f"if(cut_point IS NULL, NULL, {count_below('cuts', 'cut_point')} + 1) AS bin_id",
        "score",
    )


def best_split_per_bin(df: DataFrame, label: str, schemes: BinningSchemes) -> DataFrame:
    """Find the best next ``cut_point`` for each ``scheme`` and ``bin_id`` that has a candidate.

    ``score`` is the score of the whole scheme after applying only that cut.
    """
    counts = _counts(
        schemes.in_bins(schemes.entries(df, label), "row_count"), "bin_count", "bin_id"
    )
    # Search each bin as a separate group, initialized with the score of its whole scheme.
    scores = score_bin_counts(
        count_by_bin_and_label(counts.table, counts.keys), ["scheme_id"]
    )
    scored = schemes.table.join(scores, "scheme_id")
    initial_state = PerGroupInitialState.of(
        scored.selectExpr("scheme_id", "cuts", "score AS given_score")
    )
    splits = fit(counts, _SINGLE_CUT_RULES, initial_state).view(*_FIRST_CUT_EXPRS)
    scheme_splits = schemes.table.join(
        splits.filter("cut_point IS NOT NULL"), "scheme_id"
    )
    return scheme_splits.select("scheme", "bin_id", "cut_point", "score")


def extend_schemes(df: DataFrame, label: str, schemes: BinningSchemes) -> DataFrame:
    """Keep each scheme's boundaries and add cuts while they improve its score on in-range rows.

    Returns one row per ``scheme`` and final boundary, with ``cut_id``, ``cut_point`` and
    ``added_in_round``, which is 0 for the original boundaries.
    """
    counts = _counts(
        schemes.entries(df, label).filter("value BETWEEN lowest AND highest")
    )
    new_cuts = fit(counts, Rules(exact=True), _get_initial_cuts(schemes)).view(
        "trace.cut_point AS added"
    )
    return (
        schemes.table.join(new_cuts, "scheme_id", "left")
        .selectExpr("scheme", f"posexplode({_MERGED_BOUNDARIES_EXPR}) AS (cut_id, cut)")
        .select("scheme", "cut_id", "cut.*")
    )


def _counts(entries: DataFrame, *keys: str) -> ClassCounts:
    return ClassCounts.of_entries(
        entries.select("scheme_id", *keys, "value", "label", "row_count")
    )


def _get_initial_cuts(schemes: BinningSchemes) -> PerGroupInitialState:
    cuts = schemes.table.selectExpr("scheme_id", "cuts", "double(NULL) AS given_score")
    return PerGroupInitialState(schemes.lookup.part(cuts))
