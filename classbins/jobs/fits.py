"""Jobs that fit bins on the readings' columns and return cut points or bins."""

from pyspark.sql import DataFrame, SparkSession

from classbins.fitting.approximate import fit_on_grid, fit_on_sample
from classbins.fitting.columns import fit_column, fit_columns
from classbins.fitting.greedy import Rules
from classbins.fitting.search import fit
from classbins.jobs.duckdb_sql import observations_sql, fit_sql, unpivot_sql
from classbins.jobs.tables import MEASURES, read_readings, read_table
from classbins.operators.observations import from_histograms

BIN_COLUMNS = ("bin_id", "lo", "hi", "row_count")
MEASURES_FIT_CTE = fit_sql(f"SELECT feature, v, grade, 1 FROM ({unpivot_sql()})")


def fit_cut_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit exact vibration boundaries by grade. Nearly all vibration values are distinct."""
    binning = fit_column(read_readings(spark, sf_dir), "vibration", "grade")
    return binning.cut_points().drop("feature")


FIT_CUT_POINTS_SQL = f"""
    {fit_sql(observations_sql("vibration", "grade"))}
    SELECT cut_id, cut_point FROM cut_points
"""


def fit_price_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit price bands for line items by return flag.

    This is the worst case for the search: nearly all prices are distinct and they are almost
    independent of the flag, so no range of candidates can be pruned in advance.
    """
    binning = fit_column(
        read_table(spark, sf_dir, "lineitem"), "l_extendedprice", "l_returnflag"
    )
    return binning.bins().select(*BIN_COLUMNS, "top_class", "term")


FIT_PRICE_BANDS_SQL = f"""
    {fit_sql("SELECT 0, l_extendedprice, l_returnflag, 1 FROM lineitem")}
    SELECT bin_id, lo, hi, row_count, top_class, term FROM bins
"""


def fit_text_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit temperature bins by the string label ``fault``, with each bin's most frequent fault."""
    bins = fit_column(read_readings(spark, sf_dir), "temperature", "fault").bins()
    return bins.select(*BIN_COLUMNS, "top_class", "top_count", "class_count")


FIT_TEXT_CLASSES_SQL = f"""
    {fit_sql(observations_sql("temperature", "fault"))}
    SELECT bin_id, lo, hi, row_count, top_class, top_count, class_count FROM bins
"""


def fit_fractional_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit wear boundaries by severity, truncated to an integer."""
    binning = fit_column(read_readings(spark, sf_dir), "wear", "severity")
    return binning.cut_points().drop("feature")


FIT_FRACTIONAL_CLASSES_SQL = f"""
    {fit_sql(observations_sql("wear", "try_cast(trunc(severity) AS INT)"))}
    SELECT cut_id, cut_point FROM cut_points
"""


def fit_extreme_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit bins for the faulty drift sensor. Infinities and extreme values are binned normally."""
    return (
        fit_column(read_readings(spark, sf_dir), "drift", "grade")
        .bins()
        .select(*BIN_COLUMNS)
    )


FIT_EXTREME_VALUES_SQL = f"""
    {fit_sql(observations_sql("drift", "grade"))}
    SELECT bin_id, lo, hi, row_count FROM bins
"""


def fit_many_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit pressure bins by recipe (dozens of classes), with each bin's score term."""
    bins = fit_column(read_readings(spark, sf_dir), "pressure", "recipe").bins()
    return bins.select(*BIN_COLUMNS, "term")


FIT_MANY_CLASSES_SQL = f"""
    {fit_sql(observations_sql("pressure", "recipe"))}
    SELECT bin_id, lo, hi, row_count, term FROM bins
"""


def fit_all_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit boundaries for all eight measures by grade in a single scan."""
    return fit_columns(
        read_readings(spark, sf_dir, spread=True), MEASURES, "grade"
    ).cut_points()


FIT_ALL_COLUMNS_SQL = (
    f"{MEASURES_FIT_CTE} SELECT g AS feature, cut_id, cut_point FROM cut_points"
)


def fit_round_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each measure's best cut and score per search round, including the rejected cut."""
    readings = read_readings(spark, sf_dir, spread=True)
    return fit_columns(readings, MEASURES, "grade", rules=Rules(explain=True)).trace()


FIT_ROUND_TRACE_SQL = f"""
    {MEASURES_FIT_CTE}
    SELECT g AS feature, round_no, cut_point, score, accepted FROM search WHERE round_no > 0
"""


def fit_per_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit vibration boundaries by grade separately for each site."""
    binning = fit_columns(
        read_readings(spark, sf_dir), ["vibration"], "grade", by=["site"]
    )
    return binning.cut_points().drop("feature")


FIT_PER_SITE_SQL = f"""
    {fit_sql(observations_sql("vibration", "grade", group="site"))}
    SELECT g AS site, cut_id, cut_point FROM cut_points
"""


def fit_from_tallies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit bins for each logger channel from the loggers' pre-aggregated class counts."""
    histograms = read_table(spark, sf_dir, "tallies")
    binning = fit(from_histograms(histograms, ["channel"], "measured", "counts"))
    return binning.bins().select("channel", *BIN_COLUMNS)


_TALLY_OBSERVATIONS_SQL = "SELECT channel, measured, generate_subscripts(counts, 1), unnest(counts) FROM tallies"
FIT_FROM_TALLIES_SQL = f"""
    {fit_sql(_TALLY_OBSERVATIONS_SQL)}
    SELECT g AS channel, bin_id, lo, hi, row_count FROM bins
"""


def approx_fit_cut_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit approximate vibration bins from at most 1,024 candidates without shuffling the values."""
    return fit_on_grid(
        read_readings(spark, sf_dir), "vibration", "grade", candidates=1_024
    )


def sampled_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit vibration bins on a random sample of about 10,000 rows and evaluate on all readings."""
    return fit_on_sample(
        read_readings(spark, sf_dir), "vibration", "grade", rows=10_000
    )
