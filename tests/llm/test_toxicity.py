"""Tests for fuzzy matching, context weights and held-out accuracy. The insults are synthetic test data."""

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.fuzzy_lexicon import FuzzyLexicon, Match, max_edit_distance
from quotelake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel(
    frozenset({"nitwit", "blockhead", "oaf"}), ordinary_words=frozenset({"blockheads"})
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("aéx", max_size=12)),
)
def test_fuzzy_lexicon_matches_nearest_term(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "x" for term in terms)]:
        candidates = [
            Match(edit_distance(word, term), term)
            for term in terms
            if edit_distance(word, term) <= max_edit_distance(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_matches_misspellings_and_downweights_quotations(spark):
    expected_weights = {
        "What a NITWIT.": [1],
        "What a n1twit, what a blokhed, what a n*twit.": [0.5, 0.25, 0.5],
        "You are an oaf!": [2],
        'The sign read "you are an oaf" in red.': [0.25],
        "> you oaf\nThat was rude.": [0.25],
        "The word oaf is old.": [0.5],
        "They said: “oaf”.": [0.125],
        "An oak, a loaf and two blockheads.": [],
    }
    rows = collect_by_id(
        score_toxicity(create_docs_df(spark, list(expected_weights)), MODEL), "text"
    )
    assert {
        text: [hit.weight for hit in row.hits] for text, row in rows.items()
    } == expected_weights
    assert (
        rows["You are an oaf!"].score
        > 0.7
        > rows['The sign read "you are an oaf" in red.'].score
    )


def test_scores_full_text_of_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(0, 100_000) + " you oaf" * 5),
        (3, "fine"),
        (3, "fine"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows), "score"), MODEL
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert (
        scores[2] > 0.7
        and scores[:2] + scores[3:] == [scores[0]] * 4
        and 0 < scores[0] < 0.1
    )
    assert_conflicting_columns_preserved(scored_df)


def test_fit_learns_terms_but_not_from_near_duplicates(spark):
    toxic = [
        f"{generate_text(n, 3)} nitwit {generate_text(n + 100, 3)} blockhead"
        for n in range(20)
    ]
    toxic += [f"an unusual nitwit story {n}" for n in range(3)]
    non_toxic = [
        f"{generate_text(n + 200, 10)} an outwit or a titwit" for n in range(40)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + non_toxic))] + [
        (None, 1),
        (63, None),
        (99, 1),
    ]
    model = fit_toxicity(
        create_docs_df(spark, [*toxic, *non_toxic, None]),
        create_df(spark, LABELS_SCHEMA, labels),
        seed_terms=["Oaf"],
    )
    assert (model.terms, model.ordinary_words) == (
        {"nitwit", "blockhead", "oaf"},
        {"titwit"},
    )


def test_fit_on_empty_input_returns_prior(spark):
    docs_df = create_docs_df(spark, [])
    model = fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert model == ToxicityModel(frozenset())
    assert score_toxicity(docs_df, model).count() == 0


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    outcomes = scores_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).groupBy("toxic", "predicted")
    confusion_matrix = {
        (toxic, predicted): count
        for toxic, predicted, count in outcomes.count().collect()
    }
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0))
        > 0.9
    )
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0))
        > 0.95
    )
