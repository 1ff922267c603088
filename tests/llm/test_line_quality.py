"""Tests for line-level quality rules and document filtering. All spam and boilerplate examples are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, split

from quotelake.llm import queries
from quotelake.llm.line_quality import RULES, assess_quality, keep_quality
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_scalable_native_plan,
    collect_by_id,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_LINES = {
    "Home | News | Sport and leisure | Weather.": "navigation",
    "Start » Shop » Garden": "navigation",
    "Read more...": "navigation",
    "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "Yes. and then it trails off into nothing at all": "punctuation",
    "BUY!!! NOW!!! $$$ WIN!!!": "punctuation",
    'She said: "It is late."': None,
    "Write to the following address. a@example.org": None,
    "No.": None,
    "这是一个句子。": None,
    "The value of a > b is true whenever the first number is > than the second one of the two that were given.": None,
    f"The privacy policy came up as follows, {generate_text(0, 30)}": None,
    " \t": None,
}


def reference_quality_counts(text):
    words = split_words(text)
    nonblank_lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
        base_failed,
    )


def test_lines_violate_only_expected_rule(spark):
    for row in assess_quality(create_docs_df(spark, list(LABELLED_LINES))).collect():
        violated_rules = [rule for rule in RULES if row[f"n_{rule}_lines"]]
        assert violated_rules == [
            rule for rule in [LABELLED_LINES[row.text]] if rule
        ], row.text
        assert row.clean_text == ("" if violated_rules else row.text)


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é🙂",
        "#",
        "<|>",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = [
        None,
        "",
        "\n",
        "a a a",
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 100_000),
        "so on " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result = collect_sorted_rows(
        assess_quality(create_docs_df(spark, texts)).select("doc_id", *columns)
    )
    assert result == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    trigram_a = "w103925 b c"
    trigram_b = "w213573 b c"
    assert (
        create_docs_df(spark, [trigram_a, trigram_b])
        .select(F.hash(split("text", " ")))
        .distinct()
        .count()
        == 1
    )
    assessed = assess_quality(
        create_docs_df(
            spark, [f"{trigram_a} {trigram_b}", f"{trigram_a} {trigram_b} {trigram_a}"]
        )
    )
    assert collect_sorted_rows(assessed.select("doc_id", "n_repeat_words")) == [
        (0, 0),
        (1, 6),
    ]


def test_drops_documents_only_when_too_much_text_is_removed(spark):
    body = f"{generate_text(1, 35)}\r\n\n{generate_text(2, 35)}"
    rows = [
        (1, f"Home | News | Sport\n{body}\nAll rights reserved."),
        (2, f"{body}\n{generate_text(3, 30)[:-1]}"),
        (3, f"{body}\n{generate_text(3, 31)[:-1]}"),
        (None, body),
        (None, body),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "kept", "N_WORDS"
    )
    filtered = keep_quality(docs)
    assert collect_sorted_rows(filtered.select("doc_id", "text")) == [
        (None, body),
        (None, body),
        (1, body),
        (2, body),
    ]
    assert filtered.columns == docs.columns
    assert_conflicting_columns_preserved(assess_quality(docs))
    assert collect_by_id(assess_quality(docs))[4].clean_text is None
    assert_scalable_native_plan(filtered)


def test_empty_input_returns_no_rows(spark):
    assert keep_quality(create_docs_df(spark, [])).count() == 0


def test_verdicts_match_quality_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled = verdicts.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rate_by_label = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.05
