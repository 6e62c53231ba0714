"""Detect licences in text by Dice similarity to templates, over sets of word bigrams.

A licence may be a whole document or one sentence in it, so the text, its paragraphs, its lines and
its sentences are all compared. Sets of sizes a and b that share at most s bigrams have a Dice
coefficient of at most 2 min(s, b) / (a + b). This upper bound prunes nearly every template before
any intersection is computed. It is applied to the whole text first: a passage's bigrams are a
subset of the text's, so a text with too little overlap with every template is never split.

The scan is one built-in Spark expression per row, with the templates as a literal, so it needs no
shuffle.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.expressions import let, text_or_empty
from kerbcount.llm.frames import alias_columns, with_struct_fields
from kerbcount.llm.license_templates import default_templates

MIN_DICE = 0.8
# The templates are serialised with every task, so their total size is capped.
MAX_TEMPLATE_BIGRAMS = 1_000_000

_PASSAGE_BREAKS = (r"\n[ \t\r]*\n", "\n", r"\n|[.!?]\s")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the best matching `license`, its `dice` coefficient, and all `licenses` found, sorted.

    `templates` are (licence name, template text) pairs. A passage matches its most similar
    template if the score is at least `min_dice`. Case, punctuation and whitespace are ignored.

    Texts are never truncated. Null, empty and unmatched texts get null, null and an empty array.
    Ties are broken by longest template, then by licence name. Rows are scored independently, so
    ids and duplicate rows have no effect. Other columns pass through, and empty input gives empty
    output.
    """
    raw_templates = default_templates() if templates is None else templates
    prepared = [(name, _template_bigrams(text)) for name, text in raw_templates]
    sizes = [len(bigrams) for _, bigrams in prepared]
    if not 0 < min_dice <= 1:
        raise ValueError("The Dice coefficient to reach must lie in (0, 1]")
    if not sizes or min(sizes) == 0 or sum(sizes) > MAX_TEMPLATE_BIGRAMS:
        raise ValueError(
            f"Give templates two words each, up to {MAX_TEMPLATE_BIGRAMS} in all"
        )
    vocabulary = sorted({bigram for _, bigrams in prepared for bigram in bigrams})
    records = [
        {"license": name, "size": len(bigrams), "bigrams": bigrams}
        for name, bigrams in prepared
    ]
    schema = "array<struct<license string, size int, bigrams array<string>>>"
    templates_col = F.from_json(F.lit(json.dumps(records)), schema)
    text = text_or_empty()

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        shared = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        within_size_bound = (
            min_dice * (F.size(bigrams) + max(sizes)) <= 2 * max(sizes) + 1
        )
        match = let(
            shared, lambda x: _best_template(x, F.size(bigrams), candidates, min_dice)
        )
        return F.when(within_size_bound, match)

    def match_passages(candidates: Column) -> Column:
        def match(passage: Column) -> Column:
            return let(
                _bigrams(passage), lambda bigrams: find_best_match(bigrams, candidates)
            )

        passages = F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in _PASSAGE_BREAKS)
        )
        matches = F.filter(F.transform(F.array_distinct(passages), match), F.isnotnull)
        return F.when(F.size(candidates) > 0, matches).otherwise(F.array())

    def build_summary(matches: Column) -> Column:
        best = F.array_min(matches)
        names = F.sort_array(F.array_distinct(matches["license"]))
        fields = {"license": best["license"], "dice": -best["cost"], "licenses": names}
        return F.struct(alias_columns(fields))

    candidates = let(
        _known_bigrams(text, vocabulary),
        lambda x: _candidate_templates(x, templates_col, min_dice),
    )
    return with_struct_fields(docs, let(let(candidates, match_passages), build_summary))


def _template_bigrams(text: str) -> list[str]:
    return sorted(set(map(" ".join, pairwise(re.findall(r"[^\W_]+", text.lower())))))


def _tokens(text: Column) -> Column:
    """Tokenise text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(passage: Column) -> Column:
    """Return the distinct word bigrams of a passage."""

    def to_bigrams(tokens: Column) -> Column:
        tail = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            tail, lambda token, i: F.concat(F.get(tokens, i), F.lit(" "), token)
        )

    return F.array_distinct(let(_tokens(passage), to_bigrams))


def _known_bigrams(text: Column, vocabulary: list[str]) -> Column:
    """Return the `vocabulary` bigrams found in a text, pairing only tokens that can start one."""
    first_tokens = sorted({bigram.partition(" ")[0] for bigram in vocabulary})

    def to_bigrams(tokens: Column) -> Column:
        def to_bigram(token: Column, i: Column) -> Column:
            return F.when(
                token.isin(first_tokens),
                F.concat(token, F.lit(" "), F.get(tokens, i + 1)),
            )

        return F.filter(
            F.transform(tokens, to_bigram), lambda bigram: bigram.isin(vocabulary)
        )

    return F.array_distinct(let(_tokens(text), to_bigrams))


def _candidate_templates(
    doc_bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Keep the templates for which some subset of `doc_bigrams` could reach `min_dice`."""

    def is_candidate(template: Column) -> Column:
        def meets_threshold(overlap: Column) -> Column:
            return 2 * overlap / (overlap + template["size"]) >= min_dice

        overlap = F.size(F.array_intersect(doc_bigrams, template["bigrams"]))
        return meets_threshold(F.size(doc_bigrams)) & let(overlap, meets_threshold)

    return F.filter(templates, is_candidate)


def _best_template(
    shared: Column, n_bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return the best template match for a passage, or null if none reaches `min_dice`.

    The passage has `n_bigrams` bigrams, and `shared` holds those that occur in any template.
    `cost` is the negated Dice coefficient, so that the best match sorts first.
    """

    def dice(overlap: Column, template_size: Column) -> Column:
        return F.try_divide(2 * overlap, n_bigrams + template_size)

    def is_candidate(template: Column) -> Column:
        return (
            dice(F.least(F.size(shared), template["size"]), template["size"])
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        cost = -dice(
            F.size(F.array_intersect(shared, template["bigrams"])), template["size"]
        )
        fields = {
            "cost": cost,
            "shortness": -template["size"],
            "license": template["license"],
        }
        return F.struct(alias_columns(fields))

    matches = F.transform(F.filter(templates, is_candidate), score_template)
    best = F.array_min(F.filter(matches, lambda match: -match["cost"] >= min_dice))
    return F.when(dice(F.size(shared), F.size(shared)) >= min_dice, best)
