"""Tests for line template mining, checked against a pure-Python reference implementation. All lines are synthetic."""

import random
import re
from collections import Counter, defaultdict

from quotelake.llm.line_templates import (
    WILDCARD,
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_scalable_native_plan,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

NAMES = ["Ada", "Bo", "Cy", "Di", "Eli", "Flo"]


def reference_remove_template_lines(texts, config):
    def tokenize_and_mask(line):
        if all(re.search("[0-9]", token) for token in split_words(line)):
            return tuple(
                split_words(
                    re.sub("[0-9]+", WILDCARD, line)
                    if any(map(str.isalpha, line))
                    else line
                )
            )
        return tuple(
            WILDCARD if re.search("[0-9]", token) else token
            for token in split_words(line)
        )

    def get_field_keys(tokens):
        return [
            (len(tokens), tokens[: config.leading_tokens], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    def get_min_support(tokens):
        return 2 if len(tokens) > config.passage_tokens else config.min_texts

    texts_by_line = defaultdict(set)
    field_support = Counter()
    texts_by_template = defaultdict(set)
    templates = {}
    for text in texts:
        for line in text.split("\n"):
            texts_by_line[tokenize_and_mask(line)].add(text)
    for tokens, matching_texts in texts_by_line.items():
        field_support.update(dict.fromkeys(get_field_keys(tokens), len(matching_texts)))
    for tokens in filter(None, texts_by_line):
        supports = [field_support[key] for key in get_field_keys(tokens)]
        quantile_support = sorted(supports, reverse=True)[
            -(-len(tokens) * config.min_similarity_percent // 100) - 1
        ]
        is_constant = [
            2 * support > quantile_support and support >= config.min_texts
            for support in supports
        ]
        template = tuple(
            token if constant else WILDCARD
            for token, constant in zip(tokens, is_constant)
        )
        if (
            quantile_support >= config.min_texts
            and len(template) - template.count(WILDCARD) >= config.min_constants
        ):
            templates[tokens] = template
            texts_by_template[template] |= texts_by_line[tokens]
        elif len(texts_by_line[tokens]) >= get_min_support(tokens):
            templates[tokens] = tokens
            texts_by_template[tokens] |= texts_by_line[tokens]

    def is_recurring(line):
        return len(
            texts_by_template[templates.get(tokenize_and_mask(line))]
        ) >= get_min_support(tokenize_and_mask(line))

    return [
        "\n".join(line for line in text.split("\n") if not is_recurring(line))
        for text in texts
    ]


def test_replaces_variable_fields_with_wildcards(spark):
    texts = [
        f"Posted by {name} on 2024-01-0{n} in the garden forum\n{generate_text(n, 20)}\nShare  this page"
        for n, name in enumerate(NAMES)
    ]
    texts.append("Posted by mistake, this letter never reached its reader")
    expected = [("Posted by <*> on <*> in the garden forum", 6), ("Share this page", 6)]
    assert (
        collect_sorted_rows(find_recurring_templates(create_docs_df(spark, texts)))
        == expected
    )


def test_short_footers_are_dropped(spark):
    bodies = [generate_text(n, 20) + ("\nRare" if n else "") for n in range(5)]
    footers = "\nAdvertisement\nRead more\nPage {0} of 1{0}\n版权所有，禁止转载。\n第{0}页\n404"
    docs = create_docs_df(
        spark, [body + footers.format(n) for n, body in enumerate(bodies)]
    )
    assert collect_sorted_rows(
        drop_recurring_lines(docs).select("doc_id", "text")
    ) == list(enumerate(bodies))


def test_lines_with_too_few_constant_tokens_require_exact_match(spark):
    texts = [
        f"Thanks to {generate_text(n, 1)}\n{n} {n}.5 {n}%\n{generate_text(n, 6).replace(' ', str(n))}"
        for n in range(12)
    ]
    texts += [f"{generate_text(n, 20)}\nThanks to all" for n in range(5)]
    config = TemplateTreeConfig(min_similarity_percent=60)
    assert collect_sorted_rows(
        find_recurring_templates(create_docs_df(spark, texts), config)
    ) == [("Thanks to all", 5)]


def test_drops_long_passages_shared_by_two_distinct_texts(spark):
    passage = generate_text(10, 51)
    dated_passage = generate_text(11, 60)
    short_line = generate_text(12, 50)
    duplicate_passage = generate_text(13, 60)
    bodies = [f"{generate_text(n, 10)}\n{short_line}" for n in range(2)]
    duplicate_texts = [f"{duplicate_passage}\n{duplicate_passage}"] * 2
    texts = [
        f"{text}\n{passage}\n{dated_passage} 202{n}" for n, text in enumerate(bodies)
    ]
    result = drop_recurring_lines(create_docs_df(spark, texts + duplicate_texts))
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        enumerate(bodies + duplicate_texts)
    )


def test_dropped_lines_match_reference_implementation(spark):
    rng = random.Random(0)
    config = TemplateTreeConfig(min_texts=3)

    def generate_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "é", "x1"], [12, 3, 2, 1, 1], k=rng.randrange(11)
            )
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 6)))
        for _ in range(150)
    ]
    expected = reference_remove_template_lines(texts, config)
    assert 20 < sum(before != after for before, after in zip(texts, expected)) < 140
    result = drop_recurring_lines(create_docs_df(spark, texts), config)
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    footer = "Thanks for reading this."
    duplicate_text = generate_text(50, 30)
    long_text = generate_text(51, 30_000)
    rows = [(n, f"{generate_text(n, 10)}\n\n{footer}\n{long_text}") for n in range(5)]
    rows += [
        (None, footer),
        (None, None),
        (6, ""),
        (7, "my own refrain\n" * 20_000),
        *[(8, duplicate_text)] * 6,
    ]
    result = drop_recurring_lines(
        with_conflicting_columns(
            create_df(spark, DOCS_SCHEMA, rows), "n_lines", "masked"
        )
    )
    expected = [(n, f"{generate_text(n, 10)}\n", 4, [2, 3]) for n in range(5)]
    expected += [
        (None, "", 1, [0]),
        (None, None, 0, []),
        (6, "", 1, []),
        (*rows[8], 20_001, []),
    ]
    expected += [(8, duplicate_text, 1, [])] * 6
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines", "dropped_lines")
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result)
    assert_scalable_native_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(create_docs_df(spark, [])).count() == 0
