"""DuckDB SQL fragments shared by the ``<JOB>_SQL`` constants."""

from collections.abc import Sequence

from classbins.jobs.tables import MEASURES


def term_sql(count_expr: str) -> str:
    """Build the score term aggregate over one row per class: max count² / total, or 0 if empty."""
    max_count = f"max({count_expr})::DOUBLE"
    return (
        f"coalesce({max_count} * {max_count} / nullif(sum({count_expr})::BIGINT, 0), 0)"
    )


def unpivot_sql(features: Sequence[str] = MEASURES) -> str:
    """Build a query that unpivots the readings into ``feature`` (name) and ``v`` (value)."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {name}::DOUBLE AS v FROM readings"
        for name in features
    )


def observations_sql(
    feature: str, label: str, where: str = "true", group: str = "0"
) -> str:
    """Build an input query for :func:`fit_sql` from the readings."""
    return f"SELECT {group}, {feature}, {label}, 1 FROM readings WHERE {where}"


def fit_sql(
    observations: str,
    *,
    min_is_candidate: bool = True,
    start: str = "SELECT g, []::DOUBLE[], 0::DOUBLE FROM ranges",
) -> str:
    """Build a ``WITH`` clause that fits ``observations``, a (group, value, class, weight) query.

    Defines these CTEs, each with the group key ``g``: ``search`` (one row per round), ``fitted``
    (``cuts``, ``score``, ``boundaries``), ``cut_points``, ``bin_tallies`` (counts per bin and
    class) and ``bins``.
    """
    return f"""
    WITH RECURSIVE
    observations(g, v, y, w) AS ({observations}),
    entries AS MATERIALIZED (
        SELECT g, v::DOUBLE + 0 AS v, y, sum(w)::BIGINT AS n FROM observations
        WHERE g IS NOT NULL AND y IS NOT NULL AND NOT isnan(v::DOUBLE) AND w > 0 GROUP BY ALL),
    ranges AS MATERIALIZED (
        SELECT g, min(v) AS minimum, max(v) AS maximum,
               least(count(DISTINCT y), count(DISTINCT v) - 1) AS bin_limit
        FROM entries GROUP BY g),
    search(g, cuts, score, round_no, cut_point, accepted) AS (
        SELECT *, 0, NULL::DOUBLE, true FROM ({start})
        UNION ALL (
            WITH binned AS (
                SELECT g, v, y, n, {bin_sql("v")} AS bin_id
                FROM search JOIN ranges USING (g) JOIN entries USING (g)
                WHERE accepted AND len(cuts) + 1 < bin_limit),
            per_class AS (
                SELECT *, sum(n) OVER (own ORDER BY v)::BIGINT AS up_to,
                       sum(n) OVER own::BIGINT - up_to + n AS from_here
                FROM binned WINDOW own AS (PARTITION BY g, bin_id, y)),
            sides AS (
                SELECT g, v, bin_id,
                       pow(max(max(up_to)) OVER rising, 2) / sum(sum(n)) OVER rising AS left_term,
                       pow(max(max(from_here)) OVER falling, 2) / sum(sum(n)) OVER falling AS rest
                FROM per_class GROUP BY g, bin_id, v
                WINDOW rising AS (PARTITION BY g, bin_id ORDER BY v),
                       falling AS (PARTITION BY g, bin_id ORDER BY v DESC)),
            terms AS (
                SELECT g, v, left_term + lead(rest) OVER rising AS pair,
                       first_value(rest) OVER rising AS unsplit
                FROM sides WINDOW rising AS (PARTITION BY g, bin_id ORDER BY v))
            SELECT g, list_sort(list_append(cuts, v)),
                   (pair + if(score = 0, 0, score * (len(cuts) + 1) - unsplit))
                   / (len(cuts) + 2) AS offer,
                   round_no + 1, v, offer > score
            FROM terms JOIN search USING (g) JOIN ranges USING (g)
            WHERE pair IS NOT NULL AND ({min_is_candidate} OR v > minimum)
            QUALIFY row_number() OVER (PARTITION BY g ORDER BY offer DESC, v) = 1)),
    fitted AS MATERIALIZED (
        SELECT g, cuts, score, minimum, maximum, len(cuts)::INT + 1 AS bin_count,
               [minimum] || cuts || [maximum] AS boundaries
        FROM search JOIN ranges USING (g) WHERE accepted
        QUALIFY round_no = max(round_no) OVER (PARTITION BY g)),
    cut_points AS (
        SELECT g, generate_subscripts(boundaries, 1)::INT - 1 AS cut_id,
               unnest(boundaries) AS cut_point
        FROM fitted),
    bin_tallies AS (
        SELECT g, boundaries, {bin_sql("v")} AS bin_id, y, sum(n)::BIGINT AS n
        FROM entries JOIN fitted USING (g) GROUP BY ALL),
    bins AS (
        SELECT g, bin_id, boundaries[bin_id] AS lo, boundaries[bin_id + 1] AS hi,
               sum(n)::BIGINT AS row_count, first(y ORDER BY n DESC, y) AS top_class,
               max(n) AS top_count, count(*)::INT AS class_count, {term_sql("n")} AS term
        FROM bin_tallies GROUP BY g, bin_id, boundaries)
    """


def bin_sql(value_expr: str) -> str:
    """Build the bin ID: 1 plus the number of ``cuts`` below the value, or null for null and NaN."""
    num_cuts_below = f"len(list_filter(cuts, lambda cut: cut < {value_expr}))"
    return f"CASE WHEN NOT isnan({value_expr}) THEN {num_cuts_below}::INT + 1 END"
