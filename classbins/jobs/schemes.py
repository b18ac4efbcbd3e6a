"""Jobs that score the manually defined binnings in ``schemes`` against grade and refine them."""

from pyspark.sql import DataFrame, SparkSession

from classbins.analysis.baselines import compare_schemes
from classbins.fitting import schemes as scheme_fitting
from classbins.jobs.duckdb_sql import bin_sql, fit_sql, term_sql, unpivot_sql
from classbins.jobs.fits import MEASURES_FIT_CTE
from classbins.jobs.tables import read_readings, read_table
from classbins.operators import schemes
from classbins.operators.schemes import BinningSchemes

_SORTED_BOUNDS_SQL = """
    SELECT *, list_sort(bounds) AS points, points[2:-2] AS cuts, len(bounds)::INT - 1 AS bin_count
"""


def read_schemes(spark: SparkSession, data_dir: str) -> BinningSchemes:
    """Read the manually defined binning schemes for the measures."""
    return BinningSchemes.of(read_table(spark, data_dir, "schemes"))


def scheme_bins_sql(schemes_table: str = "schemes") -> str:
    """Build a ``WITH`` clause: ``sorted`` (schemes), ``located`` (binned readings), ``tallied``
    (counts per bin and grade), ``scored`` (all bins) and ``offers`` (candidate cut scores).
    """
    return f"""
    WITH sorted AS ({_SORTED_BOUNDS_SQL} FROM {schemes_table}),
    located AS (
        SELECT scheme, bin_count, proposed, taken_at, grade, v + 0 AS v, {bin_sql("m.v")} AS bin_id
        FROM sorted JOIN ({unpivot_sql()}) m USING (feature)
        WHERE grade IS NOT NULL AND m.v <= points[-1]),
    tallied AS (SELECT scheme, bin_id, grade, count(*) AS n FROM located GROUP BY ALL),
    scored AS (
        SELECT scheme, bin_id, points[bin_id] AS lo, points[bin_id + 1] AS hi,
               coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(max(n), 0) AS top_count,
               {term_sql("n")} AS term
        FROM (SELECT scheme, points, unnest(range(1, bin_count + 1))::INT AS bin_id FROM sorted)
        LEFT JOIN tallied USING (scheme, bin_id) GROUP BY scheme, bin_id, points),
    totals AS (
        SELECT scheme, count(*)::INT AS bin_count, sum(row_count)::BIGINT AS row_count,
               list_reduce(list(term ORDER BY bin_id), lambda a, b: a + b) AS terms
        FROM scored GROUP BY scheme),
    sides AS (
        SELECT scheme, bin_id, v, n,
               sum(coalesce(here, 0)) OVER (PARTITION BY scheme, bin_id, grade ORDER BY v) AS below
        FROM (SELECT DISTINCT scheme, bin_id, v FROM located) JOIN tallied USING (scheme, bin_id)
        LEFT JOIN (SELECT scheme, v, grade, count(*) AS here FROM located GROUP BY ALL)
            USING (scheme, v, grade)),
    offers AS (
        SELECT scheme, bin_id, v AS cut_point, (pair + (terms - term)) / (bin_count + 1) AS score
        FROM (SELECT scheme, bin_id, v, {term_sql("below")} + {term_sql("n - below")} AS pair
              FROM sides GROUP BY ALL HAVING sum(n - below) > 0)
        JOIN scored USING (scheme, bin_id) JOIN totals USING (scheme))
    """


def bin_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings per scheme, bin and grade, including combinations with no rows."""
    readings = read_readings(spark, sf_dir)
    counts = schemes.bin_class_counts(readings, "grade", read_schemes(spark, sf_dir))
    return counts.withColumnRenamed("label", "grade")


BIN_CLASS_COUNTS_SQL = f"""
    {scheme_bins_sql()}
    SELECT scheme, bin_id, grade, coalesce(n, 0) AS row_count
    FROM (SELECT scheme, bin_id, unnest((SELECT list(DISTINCT grade) FROM readings)) AS grade
          FROM scored)
    LEFT JOIN tallied USING (scheme, bin_id, grade) WHERE grade IS NOT NULL
"""


def bin_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each bin of every scheme by how strongly one grade dominates it."""
    readings = read_readings(spark, sf_dir)
    return schemes.bin_scores(readings, "grade", read_schemes(spark, sf_dir))


BIN_SCORE_SQL = f"{scheme_bins_sql()} FROM scored"


def scheme_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one overall score per scheme so that schemes can be compared."""
    readings = read_readings(spark, sf_dir)
    return schemes.scheme_scores(readings, "grade", read_schemes(spark, sf_dir))


SCHEME_SCORE_SQL = f"""
    {scheme_bins_sql()}
    SELECT scheme, feature, bin_count, row_count, terms / bin_count AS score
    FROM totals JOIN schemes USING (scheme)
"""


def compare_schemes_with_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each scheme's score with its measure's fitted score to find schemes to replace."""
    return compare_schemes(
        read_readings(spark, sf_dir), "grade", read_schemes(spark, sf_dir)
    )


COMPARE_SCHEMES_WITH_FIT_SQL = f"""
    {MEASURES_FIT_CTE}
    SELECT scheme, feature, by_hand.bin_count, by_hand.score, fitted.bin_count AS fitted_bin_count,
           fitted.score AS fitted_score, by_hand.score / nullif(fitted.score, 0) AS share_of_fitted
    FROM ({SCHEME_SCORE_SQL}) by_hand LEFT JOIN fitted ON g = feature
"""


def out_of_range_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count out-of-range readings per scheme and flag whether strict binning would fail."""
    return schemes.out_of_range_audit(
        read_readings(spark, sf_dir), read_schemes(spark, sf_dir)
    )


OUT_OF_RANGE_AUDIT_SQL = f"""
    SELECT scheme, count(*) FILTER (v IS NULL) AS null_values,
           count(*) FILTER (isnan(v)) AS nan_values,
           count(*) FILTER (v < list_min(bounds)) AS below_rows,
           count(*) FILTER (v > list_max(bounds) AND NOT isnan(v)) AS above_rows,
           count(*) - null_values - nan_values - below_rows - above_rows AS inside_rows,
           nan_values + above_rows > 0 AS would_fail
    FROM schemes JOIN ({unpivot_sql()}) USING (feature) GROUP BY scheme
"""


def best_split_per_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best next cut within each bin of every scheme, with the resulting score."""
    readings = read_readings(spark, sf_dir, spread=True)
    return scheme_fitting.best_split_per_bin(
        readings, "grade", read_schemes(spark, sf_dir)
    )


BEST_SPLIT_PER_BIN_SQL = f"""
    {scheme_bins_sql()}
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY scheme, bin_id ORDER BY score DESC, cut_point) = 1
"""


def best_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best next cut for each scheme, with the score before and after the split."""
    readings = read_readings(spark, sf_dir, spread=True)
    return scheme_fitting.best_split(readings, "grade", read_schemes(spark, sf_dir))


BEST_SPLIT_SQL = f"""
    {scheme_bins_sql()}
    SELECT scheme, terms / bin_count AS present_score, cut_point, bin_id, score
    FROM totals LEFT JOIN offers USING (scheme)
    QUALIFY row_number() OVER (PARTITION BY scheme ORDER BY score DESC, cut_point) = 1
"""


def evaluate_cut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and score term on both sides of each scheme's proposed cut."""
    readings = read_readings(spark, sf_dir)
    return schemes.evaluate_cut(
        readings, "grade", read_schemes(spark, sf_dir), "proposed"
    )


EVALUATE_CUT_SQL = f"""
    {scheme_bins_sql()}
    SELECT scheme, proposed, bin_id,
           coalesce(sum(below), 0)::BIGINT AS left_rows,
           coalesce(sum(above), 0)::BIGINT AS right_rows,
           {term_sql("below")} AS left_term, {term_sql("above")} AS right_term
    FROM (SELECT scheme, proposed, {bin_sql("proposed")} AS bin_id FROM sorted
          WHERE proposed <= points[-1])
    LEFT JOIN (SELECT scheme, bin_id, grade, count(*) FILTER (v <= proposed) AS below,
                      count(*) FILTER (v > proposed) AS above
               FROM located GROUP BY ALL) USING (scheme, bin_id)
    GROUP BY ALL
"""


def refine_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert each scheme's proposed cut, then renumber and rescore its bins."""
    refined = BinningSchemes.of(
        schemes.insert_cut(read_table(spark, sf_dir, "schemes"), "proposed")
    )
    return schemes.bin_scores(read_readings(spark, sf_dir), "grade", refined).drop(
        "top_count"
    )


_REFINED_SCHEMES_SQL = """(
    SELECT * REPLACE (if(proposed >= list_min(bounds) AND proposed < list_max(bounds),
                         list_append(bounds, proposed), bounds) AS bounds)
    FROM schemes)"""
REFINE_BINS_SQL = (
    f"{scheme_bins_sql(_REFINED_SCHEMES_SQL)} SELECT * EXCLUDE (top_count) FROM scored"
)


def extend_schemes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add cuts to each scheme until its score stops improving and return the boundaries."""
    readings = read_readings(spark, sf_dir, spread=True)
    return scheme_fitting.extend_schemes(readings, "grade", read_schemes(spark, sf_dir))


_IN_RANGE_OBSERVATIONS_SQL = f"""
    SELECT scheme, v, grade, 1 FROM schemes JOIN ({unpivot_sql()}) USING (feature)
    WHERE v BETWEEN list_min(bounds) AND list_max(bounds)
"""
_INITIAL_STATE_SQL = f"""
    SELECT g, cuts, list_reduce(list(term ORDER BY bin_id), lambda a, b: a + b) / (len(cuts) + 1)
    FROM (SELECT g, cuts, bin_id, {term_sql("n")} AS term
          FROM (SELECT g, cuts, {bin_sql("v")} AS bin_id, y, sum(n) AS n
                FROM entries JOIN ({_SORTED_BOUNDS_SQL} FROM schemes) ON g = scheme GROUP BY ALL)
          GROUP BY ALL)
    GROUP BY g, cuts
"""
EXTEND_SCHEMES_SQL = f"""
    {fit_sql(_IN_RANGE_OBSERVATIONS_SQL, start=_INITIAL_STATE_SQL)}
    SELECT scheme,
           row_number() OVER (PARTITION BY scheme ORDER BY cut_point, round_no)::INT - 1 AS cut_id,
           cut_point, round_no AS added_in_round
    FROM (SELECT scheme, unnest(bounds) AS cut_point, 0 AS round_no FROM schemes
          UNION ALL SELECT g, cut_point, round_no FROM search WHERE accepted AND round_no > 0)
"""
