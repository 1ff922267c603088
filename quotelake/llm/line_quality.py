"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from quotelake.llm.expressions import (
    index_range,
    let,
    split_lines,
    null_as_empty,
    total,
    words,
)
from quotelake.llm.rows import pack_rows, unpack_rows, with_struct_fields

# Lowercase phrases found in legal notices and site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

# Lowercase link and button labels.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATORS = ("|", "»", "›", "•", "·", ">", "::")
_PUNCTUATION_PATTERN = r"[\p{P}\p{S}]+"
_UP_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?…]["'”’»)\]]{0,3}(?=\s|$)|[。！？।])"""
_REPEAT_NGRAM_SIZE = 3
_START_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of a document's words covered by trigrams that repeat within it."""
    max_loss_percent: int = 30
    """Maximum percentage of a document's word characters that may be lost to line removal."""
    max_mark_percent: int = 22
    """Maximum percentage of a line's characters that may be punctuation or symbols, beyond ``free_marks``."""
    free_marks: int = 3
    max_menu_entry_words: int = 4
    max_notice_words: int = 25
    """Longer lines are not treated as boilerplate, even if they mention a boilerplate phrase."""
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply the quality rules to each line and then to each document, without a shuffle.

    A line containing words is removed under the first rule it violates:

    - navigation: it is a delimited list of short entries, or a common link label;
    - boilerplate: it is short and contains a phrase from a legal notice or site boilerplate;
    - punctuation: most of it is outside a complete sentence, or it has too many punctuation marks and symbols.

    Adds ``clean_text`` (the remaining lines, unchanged), ``n_<rule>_lines`` for each rule, and ``lost_chars``. Also adds
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, computed on the original text.
    ``base_failed`` flags documents that are too short or too repetitive. ``kept`` flags those that pass both checks
    and stay within ``max_loss_percent``.

    Null and empty texts have zero counts, fail as too short, and are unchanged in ``clean_text``. Each row is assessed
    independently on its full text, so ids and duplicate rows have no effect. Empty input produces empty output.
    """
    assessed_lines = transform(
        split_lines("text"),
        lambda line: let(words(line), lambda tokens: _assess_line(line, tokens, rules)),
    )
    metrics = let(assessed_lines, _compute_document_metrics)
    with_metrics = with_struct_fields(pack_rows(docs, text=col("text")), metrics)

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_loss_percent * col(
        "word_chars"
    )
    assessed = with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    ).drop("text")
    return unpack_rows(assessed, *assessed.drop("row").columns)


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their original columns and the cleaned ``text``."""
    assessed = assess_quality(pack_rows(docs, text=col("text")), rules)
    return unpack_rows(
        assessed.filter("kept").withColumn("text", col("clean_text")), "text"
    )


def _assess_line(line: Column, line_words: Column, rules: QualityRules) -> Column:
    """Return a struct of the ``line``, its ``words``, their ``chars`` count and any violated rule (``broken``)."""
    n_words = size(line_words)
    n_chars = length(array_join(line_words, ""))

    n_separators = size(F.filter(line_words, lambda word: word.isin(*_MENU_SEPARATORS)))
    is_menu = let(
        n_separators,
        lambda n: (n >= 2) & (n_words - n <= rules.max_menu_entry_words * (n + 1)),
    )
    is_short = n_words <= rules.max_notice_words
    normalized = lower(array_join(line_words, " "))
    is_label = is_short & trim(
        regexp_replace(normalized, _PUNCTUATION_PATTERN, "")
    ).isin(*rules.navigation_labels)
    is_boilerplate = is_short & normalized.rlike(
        "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    )

    is_fragment = (
        2 * length(regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0))
        < n_chars + n_words
    )
    n_punctuation = length(line) - length(
        regexp_replace(line, _PUNCTUATION_PATTERN, "")
    )
    is_noisy = 100 * (
        n_punctuation.cast("long") - rules.free_marks
    ) > rules.max_mark_percent * n_chars.cast("long")

    violated_rule = (
        when(n_words == 0, lit(None))
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_fragment | is_noisy, "punctuation")
    )
    return struct(
        line.alias("line"),
        line_words.alias("words"),
        n_chars.alias("chars"),
        violated_rule.alias("broken"),
    )


def _compute_document_metrics(judged: Column) -> Column:
    """Compute a document's counts and cleaned text from its array of ``_assess_line`` results."""
    non_blank_lines = F.filter(judged, lambda line: size(line["words"]) > 0)["line"]
    removed = F.filter(judged, lambda line: line["broken"].isNotNull())
    remaining = F.filter(judged, lambda line: line["broken"].isNull())["line"]

    def count_violations(rule: str) -> Column:
        return size(F.filter(judged, lambda line: line["broken"] == rule))

    counts = {
        "n_words": total(judged, lambda line: size(line["words"])),
        "word_chars": total(judged, lambda line: line["chars"]),
        "n_symbols": regexp_count(null_as_empty("text"), lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": let(flatten(judged["words"]), _count_repeated_words),
        **{f"n_{rule}_lines": count_violations(rule) for rule in RULES},
        "lost_chars": total(removed, lambda line: line["chars"]),
    }
    clean_text = when(col("text").isNotNull(), array_join(remaining, "\n"))
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return struct(*count_columns, clean_text.alias("clean_text"))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, sorting to make duplicates adjacent.

    N-grams are first sorted as longs, with the hash in the high bits and the start offset in the low bits. Only those
    that share a hash are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), _START_BITS) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("spelling"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return total(gaps, lambda gap: least(gap, lit(_REPEAT_NGRAM_SIZE)))

    codes = transform(
        index_range(size(all_words) - _REPEAT_NGRAM_SIZE + 1), encode_ngram
    )
    candidates = transform(
        _filter_duplicates_by_prefix(codes, lambda code: shiftright(code, _START_BITS)),
        decode_ngram,
    )
    return let(
        sort_array(
            _filter_duplicates_by_prefix(candidates, lambda ngram: ngram["spelling"])[
                "start"
            ]
        ),
        count_covered_words,
    )


def _filter_duplicates_by_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the values that share a prefix with another. ``get_prefix`` must return the leading part of the sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), keep_duplicates)
