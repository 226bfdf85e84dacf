"""Document- and host-level quality filtering using only built-in Spark functions.

Quality signals are computed once per document. Rule failures are aggregated by host, and each host's failure rate is
shrunk towards a beta prior fitted to all hosts. This avoids rejecting a small host for a few bad pages, while a mostly
low-quality host is dropped entirely, including pages that pass the rules. The per-host counts are also used to salt the
join back to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ordermill.llm.columns import (
    WORD_PATTERN,
    let,
    pack_columns,
    shift_array,
    sanitize_text,
    split_words,
)
from ordermill.operators.frames import column
from ordermill.operators.joins import salted_lookup
from ordermill.sources.scratch import materialize

_REPEAT_WINDOW = 8
# Minimum and maximum prior weight, as document pseudo-counts. The maximum applies when the hosts do not differ.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document or a host."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_duplicate_line_percent: int = 50
    max_capital_percent: int = 50
    max_stutter_percent: int = 30
    max_host_failure_rate: float = 0.6

    def failures(self, signals: Column) -> Column:
        """Return the names of the rules that a document fails, given its `text_signals`."""
        failure_conditions = {
            "too_short": signals.n_words < self.min_words,
            "repeated_passages": 100 * signals.n_repeat_words
            > self.max_repeated_percent * signals.n_words,
            "symbols": 100 * signals.n_symbols
            > self.max_symbols_per_100_words * signals.n_words,
            "duplicate_lines": 100 * signals.n_dup_lines
            > self.max_duplicate_line_percent * signals.n_lines,
            "shouting": 100 * signals.n_capitals
            > self.max_capital_percent * signals.word_chars,
            "stutter": 100 * signals.n_stutters
            > self.max_stutter_percent * signals.n_words,
        }
        return array_compact(
            array(
                *[
                    when(condition, name)
                    for name, condition in failure_conditions.items()
                ]
            )
        )

    def rejects_host(self, failure_rate: Column) -> Column:
        """Return whether a host's smoothed failure rate is high enough to reject all its documents."""
        return failure_rate > self.max_host_failure_rate


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return `doc_id`, `host`, the `text_signals`, `failed_rules`, `host_failure_rate` and `kept` for each input row.

    A document is kept if it passes every rule and its host is not rejected. Null or empty texts fail as too short.
    Documents without a host get a null rate and are evaluated on the document rules only. Ids are passed through unchanged
    and may be null. Duplicate rows are counted separately. Values exactly at a threshold pass. Empty input returns no rows.
    """
    with_signals = _compute_quality_signals(docs, struct("doc_id"), rules, host_col)
    host_stats = host_failure_rates(with_signals)
    with_host_rates = _join_host_results(
        with_signals, host_stats.select("host", "host_failure_rate"), host_stats, "left"
    )
    is_kept = (
        ~col("failed")
        & ~coalesce(rules.rejects_host(col("host_failure_rate")), lit(False))
    ).alias("kept")
    return with_host_rates.select(
        "row.*", "host", "signals.*", "failed_rules", "host_failure_rate", is_kept
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all columns unchanged."""
    with_signals = _compute_quality_signals(docs, pack_columns(docs), rules, host_col)
    host_stats = host_failure_rates(with_signals)
    # Join only against rejected hosts. As long as there are few, Spark broadcasts them and avoids shuffling the texts.
    rejected_hosts = host_stats.filter(
        rules.rejects_host(col("host_failure_rate"))
    ).select("host")
    return _join_host_results(
        with_signals.filter(~col("failed")), rejected_hosts, host_stats, "left_anti"
    ).select("row.*")


def text_signals(text: Column) -> Column:
    """Compute a struct of quality signals for a non-null text. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: words, and their total length in code points
    - `n_symbols` and `n_capitals`: characters in `#*$%&|<>`, and uppercase letters
    - `n_lines` and `n_dup_lines`: lines containing a word, and those that duplicate an earlier line
    - `n_stutters`: words that repeat the previous word
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence
    """

    def count_chars(text: Column, char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def build_struct(text: Column, words: Column, lines: Column) -> Column:
        equals_next = zip_with(
            words, shift_array(words, 1), lambda word, next_word: word == next_word
        )
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(text, "[#*$%&|<>]"),
            "n_capitals": count_chars(text, r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutters": size(F.filter(equals_next, lambda is_equal: is_equal)),
            "n_repeat_words": let(_build_word_windows(words), _count_repeated_words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in signals.items()]
        )

    def compute_signals(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            split_words(text),
            lambda words: let(lines, lambda lines: build_struct(text, words, lines)),
        )

    return let(text, compute_signals)


def host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Aggregate the `failed` flag by non-null `host` into `n_docs`, `n_failed` and the smoothed `host_failure_rate`."""
    host_stats = materialize(
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    mean, weight = _fit_beta_prior(host_stats)
    return host_stats.withColumn(
        "host_failure_rate",
        (col("n_failed") + mean * weight) / (col("n_docs") + weight),
    )


def _compute_quality_signals(
    docs: DataFrame, row: Column, rules: QualityRules, host_col: str
) -> DataFrame:
    # Materialize each row with its signals to avoid recomputing them and shuffling the texts by id.
    signals = text_signals(sanitize_text()).alias("signals")
    row_id = monotonically_increasing_id().alias("number")
    return (
        materialize(
            docs.select(
                row.alias("row"), column(host_col).alias("host"), signals, row_id
            )
        )
        .withColumn("failed_rules", rules.failures(col("signals")))
        .withColumn("failed", size("failed_rules") > 0)
    )


def _join_host_results(
    with_signals: DataFrame, host_results: DataFrame, host_stats: DataFrame, how: str
) -> DataFrame:
    return salted_lookup(
        with_signals,
        host_results,
        "host",
        host_stats.select("host", "n_docs"),
        col("number"),
        how,
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in documents) by the beta-binomial method of moments (Kleinman, 1973)."""
    doc_count = col("n_docs").cast("double")
    fail_count = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_docs, weighted_sum_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(fail_count),
        F.sum(doc_count * doc_count),
        F.sum(fail_count * fail_count / doc_count),
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if n_hosts == 0:
        return 0.0, min_weight
    mean = n_failed / n_docs
    max_excess_variation = (
        mean * (1 - mean) * (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    )
    if max_excess_variation <= 0:
        return mean, min_weight
    # Variation in host rates beyond binomial sampling noise, as a fraction of the maximum possible.
    overdispersion = (
        weighted_sum_sq_rates - n_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    ) / max_excess_variation
    return mean, (
        max_weight
        if overdispersion <= 0
        else min(max(1 / overdispersion - 1, min_weight), max_weight)
    )


def _build_word_windows(words: Column) -> Column:
    """Build the text of each sliding word window by repeatedly doubling the n-gram size: 2-grams, 4-grams and so on."""

    def double_ngrams(ngrams: Column, n: int) -> Column:
        return let(
            ngrams,
            lambda ngrams: zip_with(
                ngrams, shift_array(ngrams, n), lambda a, b: concat(a, lit(" "), b)
            ),
        )

    ngrams, n = words, 1
    while n < _REPEAT_WINDOW:
        ngrams, n = double_ngrams(ngrams, n), 2 * n
    return F.slice(ngrams, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    def find_repeat_starts(ordered: Column) -> Column:
        duplicates = zip_with(
            ordered,
            shift_array(ordered, 1),
            lambda a, b: when(a.text == b.text, array(a.at, b.at)),
        )
        return sort_array(flatten(F.filter(duplicates, lambda pair: pair.isNotNull())))

    def count_covered_words(starts: Column) -> Column:
        # `least` ignores the null after the last start, so the last window is counted in full.
        counts = zip_with(
            starts,
            shift_array(starts, 1),
            lambda pos, next_pos: least(next_pos - pos, lit(_REPEAT_WINDOW)),
        )
        return aggregate(counts, lit(0), lambda acc, count: acc + count)

    ordered = sort_array(
        transform(
            windows, lambda text, pos: struct(text.alias("text"), pos.alias("at"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(ordered, find_repeat_starts), count_covered_words)
    )
