"""SQL expressions that score how well bins separate the classes.

The *term* of a set of rows is ``(largest class count)^2 / rows``, which is high when one class
dominates many rows. The *score* of a binning is the mean term of its bins.
"""

# Aggregate that sums ``term`` over the bins of one binning, in ``bin_id`` order. A plain sum would
# depend on task completion order, so floating-point rounding would break ties nondeterministically.
SUM_OF_TERMS_EXPR = """
    aggregate(sort_array(collect_list(struct(bin_id, term))), 0D, (sum, bin) -> sum + bin.term)
"""


def term(majority_count: str, row_count: str) -> str:
    """Return SQL for the term of a set of rows, or 0 if empty. Uses doubles to avoid overflow."""
    return f"(pow({majority_count}, 2) / greatest({row_count}, 1))"


def score_after_split(
    left_term: str, right_term: str, other_terms: str, bin_count: str
) -> str:
    """Return SQL for the score after splitting one bin.

    The order of the additions affects floating-point rounding and must be preserved.
    """
    return f"((({left_term} + {right_term}) + ({other_terms})) / ({bin_count} + 1))"
