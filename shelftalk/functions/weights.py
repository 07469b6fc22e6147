"""Term counts, TF-IDF weights and sparse vector arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.evaluation import let

# Scores are rounded to this many decimals so that floating-point summation order does not affect rankings.
RANKING_DECIMALS = 9


def run_end_offsets(sorted_array: Column) -> Column:
    """Return the exclusive end offset of each run of equal values in a sorted array."""

    def end_offset_or_zero(value: Column, i: Column) -> Column:
        return F.when(value == F.get(sorted_array, i + 1), 0).otherwise(i + 1)

    return F.array_remove(F.transform(sorted_array, end_offset_or_zero), 0)


def run_length(end_offsets: Column, i: Column) -> Column:
    """Return the length of run ``i``, given the output of ``run_end_offsets``."""
    return F.get(end_offsets, i) - F.coalesce(F.get(end_offsets, i - 1), F.lit(0))


def term_counts(tokens: Column | str) -> Column:
    """Return one ``(term, n)`` struct per distinct token, in ascending order. Sorting keeps large arrays fast."""

    def count_runs(sorted_tokens: Column) -> Column:
        def build_entries(end_offsets: Column) -> Column:
            return F.transform(
                end_offsets,
                lambda end, i: F.struct(
                    F.get(sorted_tokens, end - 1).alias("term"),
                    run_length(end_offsets, i).alias("n"),
                ),
            )

        return let(run_end_offsets(sorted_tokens), build_entries)

    return let(F.sort_array(tokens), count_runs)


def term_frequency_map(tokens: Column | str) -> Column:
    """Map each term to its relative frequency. The map is empty if there are no tokens."""

    def compute_frequencies(tokens: Column) -> Column:
        return F.transform_values(
            F.map_from_entries(term_counts(tokens)), lambda _, n: n / F.size(tokens)
        )

    return let(F.coalesce(tokens, F.array()), compute_frequencies)


def idf(n_documents: Column | int, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency ``ln((N + 1) / (df + 1))``; 0 for a term in every document."""
    return F.log((n_documents + 1.0) / (doc_freq + 1.0))


def array_sum(values: Column | str) -> Column:
    """Sum a numeric array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def l2_norm(values: Column | str) -> Column:
    """Compute the L2 norm of a numeric array."""
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def l2_normalize(values: Column | str) -> Column:
    """Scale a numeric array to unit L2 norm. A zero vector is left unchanged."""
    return let(
        l2_norm(values),
        lambda norm: F.transform(values, lambda value: safe_divide(value, norm)),
    )


def l2_norm_agg(component: Column) -> Column:
    """Aggregate a vector stored as one row per component into its L2 norm."""
    return F.sqrt(F.sum(component * component))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, RANKING_DECIMALS)
