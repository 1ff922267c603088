"""Score toxicity using fuzzy lexicon matching and the context around each hit.

Each hit has a base weight of 1. The weight is reduced for each edit, inside quotations and near reported-speech cues,
and increased near words that address the reader. A logistic regression maps a text's total weight and weight density to
a score.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    first,
    get,
    greatest,
    length,
    lit,
    log1p,
    lower,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.expressions import find_all_matches
from quotelake.llm.fuzzy_lexicon import FuzzyLexicon, Match
from quotelake.llm.rows import pack_rows, unpack_rows
from quotelake.llm.staging import short_lived_shuffles
from quotelake.operators.joins import lookup_join
from quotelake.scratch import materialize

# English, German, French and Spanish words that signal reported speech or a mention of a word rather than its use.
REPORTING_CUES = frozenset(
    "called insult quote quoted said says slur term word wrote "
    "nannte sagte schrieb wort zitat citation dit mot terme traité cita dijo escribió llamó palabra".split()
)

# Words in the same languages that address the reader.
ADDRESSING_CUES = frozenset(
    "you your yourself bist dich dir toi tu vous eres tú usted".split()
)

# Letters and digits, allowing inner symbols that substitute for letters. Behaves the same in Java and the regex module.
_WORD_PATTERN = r"[\p{L}\p{N}](?:[\p{L}\p{M}\p{N}*@$!]*[\p{L}\p{M}\p{N}])?"
_QUOTATION_PATTERN = r'(?m)"[^"\n]*+"|“[^“”\n]*+”|„[^„“\n]*+“|«[^«»\n]*+»|^>.*'

_WINDOW_WORDS = 4
_PER_EDIT = 0.5
_QUOTED = 0.25
_REPORTED = 0.5
_ADDRESSED = 2.0
_WORD_CACHE_SIZE = 1 << 18

# Priors for the intercept and the coefficients of log(1 + weight) and log(1 + weight per 100 words).
_PRIOR_COEFFICIENTS = (-5.0, 4.0, 2.0)

_HIT_TYPE = pa.struct(
    {
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "is_mention": pa.bool_(),
        "weight": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase lexicon ``terms``, an allowlist of similar but benign ``ordinary_words``, and score coefficients."""

    terms: frozenset[str]
    ordinary_words: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, which also bound the data collected to the driver or sent to tasks."""

    max_examples: int = 100_000
    """Maximum number of labelled documents to train on, sampled by a hash of their id."""
    max_terms: int = 2_000
    max_term_chars: int = 40
    max_ordinary_words: int = 100_000
    min_precision: float = 0.8
    """Minimum fraction of the examples containing a term that must be toxic."""
    terms_per_example: int = 5


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the lexicon ``hits`` in each full text and a ``score`` from 0 to 1, without a shuffle.

    Each hit contains the ``word``, the matched ``term``, the edit distance (``edits``), whether the word is mentioned
    rather than used (``is_mention``), and its ``weight``. Scores depend only on the text, so duplicates score the same.
    Null and empty texts score the same as any text with no hits. Empty input produces empty output.
    """
    scanned = pack_rows(docs, scan=_scan(col("text"), model))
    log_odds = sum(
        coef * feature
        for coef, feature in zip(model.coefficients, _feature_columns(col("scan")))
    )
    result_cols = {"hits": col("scan.hits"), "score": 1 / (1 + exp(-log_odds))}
    return unpack_rows(scanned.withColumns(result_cols), *result_cols)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on labelled documents: extend ``seed_terms``, then learn the allowlist and the coefficients.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored, and examples are deduplicated by
    text and label. If there are no usable labels, the model has only the seed terms and the prior coefficients.
    """
    with short_lived_shuffles(docs.sparkSession):
        examples = materialize(
            _build_training_examples(docs, labels, config), "examples"
        )
        distinct_words = array_distinct(find_all_matches(lower("text"), _WORD_PATTERN))
        example_words = examples.select(
            "example", "toxic", explode(distinct_words).alias("word")
        )
        counts = example_words.groupBy("word").agg(
            count("*").alias("texts"), count_if("toxic").alias("toxic_texts")
        )
        vocabulary = materialize(counts, "vocabulary")

    model = ToxicityModel(
        frozenset(term.lower() for term in seed_terms)
        | _select_predictive_terms(example_words, vocabulary, config)
    )
    model = replace(
        model, ordinary_words=_find_false_positive_words(vocabulary, model, config)
    )
    scanned = examples.select("toxic", _scan(col("text"), model).alias("scan"))
    train_data = scanned.select(
        "toxic", array(*_feature_columns(col("scan"))).alias("features")
    ).toArrow()
    features = (
        train_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_COEFFICIENTS))
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(features, train_data["toxic"].to_numpy()),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        config.max_examples
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    return texts.withColumn("example", xxhash64("text"))


def _select_predictive_terms(
    example_words: DataFrame, vocabulary: DataFrame, config: TrainingConfig
) -> frozenset[str]:
    """Select words that are rare outside toxic texts and rank near the top by support in at least one toxic text.

    Without the second condition, every rare word in a toxic text with a few near-duplicates would become a term.
    """
    support = col("toxic_texts")
    is_precise = (support > 1) & (support >= config.min_precision * col("texts"))
    candidates = vocabulary.where(
        is_precise & (length("word") <= config.max_term_chars)
    )
    support_window = Window.partitionBy("example").orderBy(support.desc(), "word")
    is_top_term = (row_number().over(support_window) <= config.terms_per_example) & (
        3 * support >= first(support).over(support_window)
    )
    top_terms = (
        lookup_join(example_words.where("toxic"), candidates, ["word"], "inner")
        .withColumn("named", is_top_term)
        .where("named")
    )
    return _most_frequent_words(
        top_terms.select("word", "texts").distinct(), config.max_terms
    )


def _find_false_positive_words(
    vocabulary: DataFrame, model: ToxicityModel, config: TrainingConfig
) -> frozenset[str]:
    """Find words that occur mostly in non-toxic texts but would fuzzy-match as misspelled terms."""
    benign_words = vocabulary.where(2 * col("toxic_texts") < col("texts"))
    scanned = benign_words.withColumn("scan", _scan(col("word"), model))
    return _most_frequent_words(
        scanned.where(get("scan.hits", 0)["edits"] > 0), config.max_ordinary_words
    )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> frozenset[str]:
    return frozenset(
        row.word
        for row in vocabulary.orderBy(desc("texts"), "word").select("word").take(limit)
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression coefficients using Newton's method.

    A unit Gaussian prior centred on ``_PRIOR_COEFFICIENTS`` keeps them finite on small or separable training sets.
    """
    coefficients = np.zeros(len(_PRIOR_COEFFICIENTS))
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (probabilities - labels) + coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(_PRIOR_COEFFICIENTS))
        coefficients -= np.linalg.solve(hessian, gradient)
    # Round off floating-point differences caused by the order of the examples.
    return tuple(coefficients.round(6).tolist())


def _feature_columns(scan: Column) -> list[Column]:
    total_weight = aggregate(
        scan["hits"], lit(0.0), lambda acc, hit: acc + hit["weight"]
    )
    return [
        lit(1.0),
        log1p(total_weight),
        log1p(100 * total_weight / greatest(scan["n_words"], lit(1))),
    ]


def _scan(text: Column, model: ToxicityModel) -> Column:
    """Scan ``text`` for lexicon matches and return a struct of ``n_words`` and ``hits``."""

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = FuzzyLexicon(model.terms)
        match_word = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: None if word in model.ordinary_words else lexicon.match(word)
        )
        for texts in batches:
            yield pa.array(
                [
                    _scan_text((value.as_py() or "").lower(), match_word)
                    for value in texts
                ],
                _SCAN_RESULT_TYPE,
            )

    # Mark the UDF nondeterministic so a downstream filter on its result does not make Spark evaluate it twice.
    return scan_texts.asNondeterministic()(text)


def _scan_text(text: str, match_word: Callable[[str], Match | None]) -> dict:
    words = regex.findall(_WORD_PATTERN, text)
    matches = {word: match_word(word) for word in filter(match_word, set(words))}
    if not matches:
        return {"n_words": len(words), "hits": []}

    in_quotes = np.zeros(len(text), dtype=bool)
    for quotation in regex.finditer(_QUOTATION_PATTERN, text):
        in_quotes[quotation.start() : quotation.end()] = True
    hits = []
    for index, token in enumerate(regex.finditer(_WORD_PATTERN, text)):
        if words[index] in matches:
            window = words[max(index - _WINDOW_WORDS, 0) : index + _WINDOW_WORDS + 1]
            hits.append(
                _build_weighted_hit(
                    words[index],
                    matches[words[index]],
                    window,
                    bool(in_quotes[token.start()]),
                )
            )
    return {"n_words": len(words), "hits": hits}


def _build_weighted_hit(
    word: str, match: Match, window: list[str], is_quoted: bool
) -> dict:
    is_reported = not REPORTING_CUES.isdisjoint(window)
    is_mention = is_quoted or is_reported
    is_addressed = not is_mention and not ADDRESSING_CUES.isdisjoint(window)
    weight = (
        _PER_EDIT**match.edits
        * _QUOTED**is_quoted
        * _REPORTED**is_reported
        * _ADDRESSED**is_addressed
    )
    return {
        "word": word,
        "term": match.term,
        "edits": match.edits,
        "is_mention": is_mention,
        "weight": weight,
    }
