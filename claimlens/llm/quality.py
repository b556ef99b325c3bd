"""Quality filtering with adaptive limits per language and source.

Each signal gets a quantile sketch per language and source. A document is rejected if a signal is
too far from its group's median, relative to the group's spread. Unlike a percentile cutoff, this
rejects nothing from a clean source and still works when nearly half of a source is low quality.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from claimlens.llm import quantile_sketch
from claimlens.llm.columns import sanitize_text
from claimlens.llm.text_statistics import COUNTS, text_statistics
from claimlens.llm.workers import make_chunked_udf
from claimlens.operators.joins import unique_column_name, lookup_join
from claimlens.sources.scratch import staged


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is a floor on the spread for low-variance groups."""

    numerator: str
    denominator: str
    least_spread: float
    has_lower_limit: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, has_lower_limit=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.015),
    "punctuation": QualitySignal("n_marks", "word_chars", 0.015),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.03),
    "digits": QualitySignal("n_digits", "word_chars", 0.04),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.05),
    "top_word": QualitySignal("n_top_word", "n_words", 0.03),
    "stutter": QualitySignal("n_stutters", "n_words", 0.03),
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rule that every document must pass, and for the adaptive limits.

    A source with fewer than ``least_documents`` passing the base rule falls back to the merged
    sketch of its language. If the language is also too small, the corpus-wide sketch is used.
    """

    least_words: int = 20
    most_repeat_percent: int = 30
    spreads: float = 8.0
    least_documents: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``broken_rules`` and ``kept``.

    A null or empty text fails the base rule. A null ``lang`` or ``source`` forms its own group.
    Limits are inclusive. Duplicate rows are counted and reported separately.
    """
    doc_stats = staged(
        docs.select(
            "doc_id",
            _group_key().alias("group"),
            _compute_text_counts(docs).alias("counts"),
        )
    )
    base_failed = _fails_base_rule(col("counts"), rules)
    violations = _find_violated_rules(col("counts"), col("limits"))
    return lookup_join(
        doc_stats, _compute_group_limits(doc_stats, rules), "group"
    ).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        violations.alias("broken_rules"),
        (~base_failed & (size(violations) == 0)).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged.

    Text statistics are recomputed while filtering, which is cheaper than shuffling the texts to
    join them with their assessments.
    """
    doc_stats = docs.select(
        _group_key().alias("group"), _compute_text_counts(docs).alias("counts")
    )
    group_col, limits_col, counts_col = (
        unique_column_name(docs, name) for name in ("group", "limits", "counts")
    )
    group_limits = _compute_group_limits(doc_stats, rules).toDF(group_col, limits_col)
    joined = lookup_join(
        docs.withColumn(group_col, _group_key()), group_limits, group_col
    ).withColumn(counts_col, _compute_text_counts(docs))
    violations = _find_violated_rules(col(counts_col), col(limits_col))
    is_valid = ~_fails_base_rule(col(counts_col), rules) & (size(violations) == 0)
    return joined.filter(is_valid).drop(group_col, limits_col, counts_col)


def _group_key() -> Column:
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )


def _compute_text_counts(docs: DataFrame) -> Column:
    schema = ", ".join(f"{name} long" for name in COUNTS)
    return make_chunked_udf(docs.sparkSession, text_statistics, schema)(sanitize_text())


def _fails_base_rule(counts: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.most_repeat_percent * counts["n_words"]
    )
    return (counts["n_words"] < rules.least_words) | is_repetitive


def _build_signal_map(value_fn: Callable[[QualitySignal], object]) -> Column:
    values = (lit(value_fn(signal)) for signal in SIGNALS.values())
    return map_from_arrays(lit(list(SIGNALS)), array(*values))


def _compute_signal_values(counts: Column) -> Column:
    return _build_signal_map(
        lambda signal: try_divide(counts[signal.numerator], counts[signal.denominator])
    )


def _find_violated_rules(counts: Column, limits: Column) -> Column:
    def is_out_of_range(name: Column, value: Column) -> Column:
        return ~value.between(limits[name]["low"], limits[name]["high"])

    return map_keys(map_filter(_compute_signal_values(counts), is_out_of_range))


def _compute_group_limits(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``group`` with its ``limits``: the allowed range of each signal."""
    values = explode(_compute_signal_values(col("counts"))).alias("signal", "value")
    signals = doc_stats.filter(~_fails_base_rule(col("counts"), rules)).select(
        "group", values
    )
    sketches = staged(quantile_sketch.sketch(signals, ["group", "signal"], "value"))

    # Roll each group's sketch up to its language (scope width 1) and the corpus (scope width 2).
    scopes = expr("""explode(transform(sequence(0, 2), width -> struct(
        width, IF(width < 2, group.lang, NULL) AS lang, IF(width < 1, group.source, NULL) AS source
    )))""").alias("scope")
    merged = quantile_sketch.merge(sketches.select("*", scopes), ["scope", "signal"])
    probabilities = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "signal"], probabilities
    )
    ranges = map_from_entries(
        collect_list(struct("signal", _compute_signal_range(rules)))
    )
    is_usable = (col("n") >= rules.least_documents) | (col("scope.width") == 2)
    scope_limits = (
        quartiles.filter(is_usable).groupBy("scope").agg(ranges.alias("limits"))
    )

    group_scopes = sketches.select("group").distinct().select("group", scopes)
    candidates = lookup_join(group_scopes, scope_limits, "scope", "inner")
    return candidates.groupBy("group").agg(
        min_by("limits", "scope.width").alias("limits")
    )


def _compute_signal_range(rules: QualityRules) -> Column:
    """Compute a signal's allowed range from its quartiles.

    Outliers skew one side of a distribution, so the spread is the smaller median-to-quartile gap.
    """
    median, name = col("median"), col("signal")
    spread = least(col("upper") - median, median - col("lower"))
    tolerance = rules.spreads * greatest(
        spread, _build_signal_map(lambda signal: signal.least_spread)[name]
    )
    low = when(
        _build_signal_map(lambda signal: signal.has_lower_limit)[name],
        median - tolerance,
    )
    return struct(
        coalesce(low, lit(0.0)).alias("low"), (median + tolerance).alias("high")
    )
