"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate.

Based on Angelopoulos et al., "Learn then test" (2021). Each rule scores a text from 0 to 1 and
rejects it above a cutoff. In every stratum, each cutoff on a fixed grid has the null hypothesis that
it rejects too many good documents. This is checked with an exact binomial test on labelled documents
that were not used to choose the rules or the grid. Cutoffs are tested from loose to strict, which
needs no multiple-testing correction, and a Bonferroni correction covers the rules and strata.

Only built-in Spark expressions are used, and no text is shuffled.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbcount.llm.expressions import WORD, let, text_or_empty, words
from kerbcount.llm.frames import alias_columns, materialize_and_clean_shuffle

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule's score, as a SQL expression over the output of `measure`. Null is treated as 0.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
}

_SYMBOL = "[#*$%&|<>]"
_GRID_STEPS = 200


def measure(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the quality metrics and `base_failed` for each input row.

    `word_chars` counts the code points in words. `n_dup_lines` counts the non-blank lines that
    duplicate an earlier line. `n_repeat_words` counts the words covered by an 8-gram that repeats in
    the text. A text fails the base rules if it has under 20 words or over 30% such repeated words.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    base_columns = {
        "stratum": F.col(stratum_col),
        "text": text,
        "words": words(text),
        "lines": lines,
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    metrics = docs.select("doc_id", *alias_columns(base_columns)).select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Choose a `cutoff` per `stratum` and `rule`, from labels whose `quality` is 1 (good) or 0.

    With the given confidence, the rules together reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously. Among the cutoffs that pass the
    test, the one that maximizes bad minus good rejections is chosen, using the middle one on a tie.
    A rule gets no row if there are too few labels to validate a cutoff, or if none has a net gain.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "Give a false rejection rate in (0, 1) and a confidence in (0.5, 1)"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good")
    )
    scored = metrics.filter("NOT base_failed").select(
        "doc_id", "stratum", _quantize_rule_scores(rules)
    )
    holdout = scored.distinct().join(doc_labels.dropna(), "doc_id")
    levels = holdout.select("stratum", "is_good", F.inline("levels"))
    histogram = levels.groupBy("stratum", "rule", "level").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )
    histogram = materialize_and_clean_shuffle(histogram)

    tests = histogram.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n_good"),
        F.collect_list(F.struct("level", "good", "bad")).alias("bins"),
    )
    significance = (1 - confidence) / max(1, tests.count())
    critical_value = binomial_critical_value(
        F.col("n_good"), max_false_rejection / len(rules), significance
    )

    def count_rejected(step: Column, label: str) -> Column:
        bins = F.filter("bins", lambda counts: counts["level"] > step)
        return F.aggregate(
            bins, F.lit(0).cast("long"), lambda acc, counts: acc + counts[label]
        )

    def evaluate_cutoff(step: Column) -> Column:
        rejected = [
            count_rejected(step, label).alias(f"{label}_rejected")
            for label in ("good", "bad")
        ]
        return F.struct(step.alias("step"), *rejected)

    grid = F.transform(F.sequence(F.lit(0), F.lit(_GRID_STEPS - 1)), evaluate_cutoff)
    valid_cutoffs = let(
        critical_value,
        lambda limit: F.filter(grid, lambda c: c["good_rejected"] <= limit),
    )
    candidates = tests.select("stratum", "rule", "n_good", F.inline(valid_cutoffs))
    gain = F.col("bad_rejected") - F.col("good_rejected")
    rule_window = Window.partitionBy("stratum", "rule")
    best = candidates.filter(gain > 0).withColumn("top", F.max(gain).over(rule_window))
    best = best.filter(gain == F.col("top"))
    row_index = F.row_number().over(rule_window.orderBy("step")) - 1
    ranked = best.withColumn(
        "is_middle", row_index == F.floor(F.count("*").over(rule_window) / 2)
    )
    cutoff = (F.col("step") / _GRID_STEPS).alias("cutoff")
    count_cols = ["n_good", "good_rejected", "bad_rejected"]
    return ranked.filter("is_middle").select("stratum", "rule", cutoff, *count_cols)


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add `failed_rules` (rules scoring strictly above the stratum's cutoff) and the `kept` flag."""
    rule_steps = F.collect_list(
        F.struct("rule", F.round(F.col("cutoff") * _GRID_STEPS))
    )
    cutoff_lookup = (
        cutoffs.groupBy("stratum")
        .agg(F.map_from_entries(rule_steps))
        .toDF("limited", "steps")
    )
    df = metrics.join(
        materialize_and_clean_shuffle(cutoff_lookup),
        F.col("stratum").eqNullSafe(F.col("limited")),
        "left",
    )
    failed = F.filter(
        _quantize_rule_scores(rules),
        lambda s: s["level"] > F.try_element_at("steps", s["rule"]),
    )
    df = df.withColumn("failed_rules", failed["rule"]).drop("limited", "steps")
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Compute quality metrics, calibrate cutoffs on the labelled documents, and apply them to all.

    Texts are not truncated. Null and empty texts have all counts 0 and fail the base rules. A score
    equal to its cutoff passes. A null stratum is treated as a regular stratum. Duplicate rows are
    preserved but count once in calibration. Null labels and IDs are excluded from calibration, and a
    document with conflicting labels counts as good. Without labels, only the base rules apply. Other
    columns are ignored. Empty input gives empty output.
    """
    metrics = materialize_and_clean_shuffle(measure(docs, stratum_col))
    return apply_cutoffs(
        metrics, calibrate(metrics, labels, RULES, max_false_rejection, confidence)
    )


def binomial_critical_value(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if none exists.

    The CDF is accumulated in log space because its first terms underflow. Since the significance is
    below 0.5, k lies below the mean.
    """

    def make_state(log_term: Column, log_sum: Column, max_k: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), log_sum.alias("log_sum"), max_k.alias("most")
        )

    def update_state(acc: Column, k: Column) -> Column:
        max_k = F.when(acc["log_sum"] <= math.log(significance), k).otherwise(
            acc["most"]
        )
        log_term = acc["log_term"] + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            log_term, acc["log_sum"] + F.log1p(F.exp(log_term - acc["log_sum"])), max_k
        )

    log_prob_zero = trials * math.log1p(-rate)
    initial_state = make_state(log_prob_zero, log_prob_zero, F.lit(-1).cast("long"))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)), initial_state, update_state
    )["most"]


def _quantize_rule_scores(rules: Mapping[str, str]) -> Column:
    """Return an array of (`rule`, `level`), where `level` is the score rounded up to a grid step."""

    def quantize(score_sql: str) -> Column:
        steps = F.ceil(F.coalesce(F.expr(score_sql), F.lit(0)) * _GRID_STEPS)
        return F.least(steps, F.lit(_GRID_STEPS))

    rule_fields = [
        alias_columns({"rule": F.lit(name), "level": quantize(score_sql)})
        for name, score_sql in rules.items()
    ]
    return F.array(*map(F.struct, rule_fields)).alias("levels")


def _words_in_repeated_windows(all_words: Column) -> Column:
    """Count the words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def get_ngram(start: Column) -> Column:
        return F.array_join(F.slice(all_words, start, REPEAT_WINDOW), " ")

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def count_repeated_words(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_words) - REPEAT_WINDOW + 1)
        candidates = _items_with_duplicate_keys(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )
        repeated_starts = let(
            candidates, lambda starts: _items_with_duplicate_keys(starts, get_ngram)
        )
        return let(F.sort_array(repeated_starts), count_covered_words)

    hashes = F.transform(all_words, lambda word: F.xxhash64(word))
    return F.when(
        F.size(all_words) > REPEAT_WINDOW, let(hashes, count_repeated_words)
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique, skipping the sort if there are no duplicates."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key = F.get(sorted_entries, i - 1)["key"]
            next_key = F.get(sorted_entries, i + 1)["key"]
            return (entry["key"] == prev_key) | (entry["key"] == next_key)

        return F.filter(sorted_entries, is_duplicate)["item"]

    def find_duplicates(keys: Column) -> Column:
        entries = F.zip_with(
            keys, items, lambda k, x: F.struct(k.alias("key"), x.alias("item"))
        )
        all_unique = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(all_unique, F.array()).otherwise(
            let(F.sort_array(entries), find_adjacent_duplicates)
        )

    return let(F.transform(items, lambda item: key_fn(item)), find_duplicates)
