"""Removal of lines that recur across documents, even when fields such as names and dates vary.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017): the first level is the token
count, the next levels are the leading tokens, and tokens containing a digit are masked up front. Within a leaf, Drain
merges lines incrementally. This implementation uses per-leaf token counts instead, so templates are independent of input
order and a leaf of any size can be distributed across tasks. A token is a variable field if its support at that position
is far below that of most tokens in its line. A line that would be left with too few constants is its own template,
regardless of length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from quotelake.functions.columns import integer_divide
from quotelake.llm.expressions import index_range, let, split_lines, words
from quotelake.llm.rows import document_key, pack_rows, unpack_rows, with_struct_fields
from quotelake.llm.staging import short_lived_shuffles
from quotelake.operators.joins import lookup_join
from quotelake.scratch import materialize

WILDCARD = "<*>"

_MIN_PASSAGE_TEXTS = 2
_TOKEN_WITH_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
_TOKEN_WITHOUT_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]++(?![^\x20\x09-\x0D])"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for recurring templates."""

    leading_tokens: int = 2
    min_similarity_percent: int = 70
    """Minimum percentage of a line's tokens retained in its template."""
    min_constants: int = 3
    """Minimum constants that must remain for words to become variable fields. Does not apply to lines recurring as is."""
    min_texts: int = 5
    """Minimum number of distinct texts for a template to count as recurring. Exact duplicate documents count once."""
    passage_tokens: int = 50
    """Lines with more tokens are passages. These do not match by chance, so two texts are enough to count as recurring."""

    def __post_init__(self):
        if (
            self.min_constants < 1
            or self.min_texts < 2
            or not 0 < self.min_similarity_percent <= 100
        ):
            raise ValueError(
                f"expected min_constants >= 1, min_texts >= 2 and a similarity from 1 to 100: {self}"
            )
        if self.passage_tokens < 0:
            raise ValueError(f"expected passage_tokens >= 0: {self}")


def find_recurring_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` removes, with its distinct text count as ``n_texts``."""
    recurring = _find_recurring_lines(docs, config)
    return recurring.groupBy("template").agg(
        count_distinct("text_hash").alias("n_texts")
    )


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, adding ``n_lines`` and the ``dropped_lines`` indices.

    Lines are split on line feeds and numbered from 0. Remaining lines keep their order and content, and blank lines are
    always kept. A document that loses every line is kept with empty text. Null text stays null and has no lines.
    Repeats within a document, duplicate rows and exact copies do not make a template recurring. Ids may be null, and
    empty input produces empty output.
    """
    lines_to_drop = (
        _find_recurring_lines(docs, config)
        .groupBy("doc_key")
        .agg(collect_set("line_no").alias("dropped_lines"))
    )
    joined = lookup_join(
        pack_rows(docs, doc_key=document_key()), lines_to_drop, ["doc_key"]
    )
    text = col("row.text")
    dropped = coalesce(sort_array("dropped_lines"), array())

    def rebuild_text(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(lines)), dropped), lambda i: lines[i]
            ),
            "\n",
        )

    output_columns = {
        "text": when(size(dropped) > 0, let(split_lines(text), rebuild_text)).otherwise(
            text
        ),
        "n_lines": when(text.isNull(), 0).otherwise(size(split_lines(text))),
        "dropped_lines": dropped,
    }
    return unpack_rows(joined.withColumns(output_columns), *output_columns)


def _find_recurring_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``doc_key``, ``text_hash``, ``line_no`` and ``template`` of every line with a recurring template."""
    with short_lived_shuffles(docs.sparkSession):
        candidates = materialize(_lines_in_frequent_leaves(docs, config), "busy-lines")
        templates = materialize(_extract_templates(candidates, config), "templates")
        parsed = materialize(
            lookup_join(candidates, templates, ["masked"], "inner").drop(
                "leaf", "masked"
            ),
            "parsed-lines",
        )
    return _filter_by_document_frequency(
        parsed, "template", _min_document_frequency("template", config)
    )


def _filter_by_document_frequency(
    df: DataFrame, key: str, min_texts: Column | int
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in at least ``min_texts`` distinct texts."""
    counts = df.groupBy(key).agg(count_distinct("text_hash").alias("texts"))
    return lookup_join(
        df, counts.filter(col("texts") >= min_texts).select(key), [key], "left_semi"
    )


def _min_document_frequency(template_col: str, config: TemplateTreeConfig) -> Column:
    """Return the number of distinct texts required for the template in ``template_col`` to count as recurring."""
    is_passage = size(split(template_col, " ")) > config.passage_tokens
    return when(is_passage, _MIN_PASSAGE_TEXTS).otherwise(config.min_texts)


def _mask_digit_tokens(line: Column) -> Column:
    """Replace each token containing a digit with a wildcard.

    Masking every token would make unrelated lines equal. So if every token has a digit, as in a script without spaces,
    only the digits are masked. If the line also has no letters, as in a row of numbers, it is left unchanged.
    """
    return (
        when(~line.rlike("[0-9]"), line)
        .when(
            line.rlike(_TOKEN_WITHOUT_DIGIT),
            regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD),
        )
        .when(line.rlike(r"\p{L}"), regexp_replace(line, "[0-9]+", WILDCARD))
        .otherwise(line)
    )


def _route_to_leaves(
    numbered_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return each non-blank ``line`` as whitespace-normalized ``masked`` text, with its tree path hashed as ``leaf``.

    For passages, ``passage`` holds a hash of all the tokens.
    """
    tokenized = with_struct_fields(
        numbered_lines, struct(words(_mask_digit_tokens(col("line"))).alias("tokens"))
    )
    return tokenized.filter(size("tokens") > 0).select(
        "doc_key",
        "text_hash",
        "line_no",
        xxhash64(size("tokens"), F.slice("tokens", 1, config.leading_tokens)).alias(
            "leaf"
        ),
        when(size("tokens") > config.passage_tokens, xxhash64("tokens")).alias(
            "passage"
        ),
        array_join("tokens", " ").alias("masked"),
    )


def _lines_in_frequent_leaves(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the lines in frequent leaves, plus passages shared between texts regardless of their leaf.

    A template belongs to one leaf, so it can recur only if its leaf does. Most leaves are pruned by hash alone, without
    shuffling their text.
    """
    texts = docs.select(
        document_key().alias("doc_key"), xxhash64("text").alias("text_hash"), "text"
    )
    all_lines = texts.select(
        "doc_key", "text_hash", posexplode(split_lines("text")).alias("line_no", "line")
    )
    leaves = materialize(_route_to_leaves(all_lines, config).drop("masked"), "leaves")
    shared_passages = _filter_by_document_frequency(
        leaves.filter(col("passage").isNotNull()), "passage", _MIN_PASSAGE_TEXTS
    )
    candidates = _filter_by_document_frequency(
        leaves, "leaf", config.min_texts
    ).unionByName(shared_passages)

    candidate_docs = lookup_join(
        texts,
        candidates.groupBy("doc_key").agg(collect_set("line_no").alias("wanted")),
        ["doc_key"],
        "inner",
    )
    line_structs = let(
        split_lines("text"),
        lambda lines: transform("wanted", lambda i: struct(i, lines[i])),
    )
    candidate_lines = candidate_docs.select(
        "doc_key", "text_hash", inline(line_structs).alias("line_no", "line")
    )
    return _route_to_leaves(candidate_lines, config).drop("passage")


def _extract_templates(
    routed_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the ``template`` of each distinct ``masked`` line that recurs as is or shares enough tokens with others."""
    variants = routed_lines.groupBy("leaf", "masked").agg(
        count_distinct("text_hash").alias("texts")
    )
    variants = materialize(
        variants.withColumn("variant", monotonically_increasing_id()), "variants"
    )
    tokens = split("masked", " ")

    exploded = variants.select(
        "variant", "texts", "leaf", posexplode(tokens).alias("place", "token")
    )
    fields = exploded.select(
        "variant", "texts", "place", xxhash64("leaf", "place", "token").alias("field")
    )
    frequent = (
        fields.groupBy("field")
        .agg(F.sum("texts").alias("support"))
        .filter(col("support") >= config.min_texts)
    )
    by_support = sort_array(collect_list(struct("support", "place")), asc=False)
    token_support = (
        lookup_join(fields, frequent, ["field"], "inner")
        .groupBy("variant")
        .agg(by_support.alias("common"))
    )

    # The top k tokens by support are constants, as is any other with over half the support of the k-th.
    top_k = integer_divide(
        size(tokens).cast("long") * config.min_similarity_percent + 99, 100
    ).cast("int")
    constant_positions = let(
        try_element_at("common", top_k)["support"],
        lambda kth_support: F.filter(
            "common", lambda token: 2 * token["support"] > kth_support
        )["place"],
    )
    template = let(
        tokens,
        lambda line_tokens: _mask_variable_tokens(line_tokens, constant_positions),
    )
    templated = with_struct_fields(
        variants.join(token_support, "variant", "left"),
        struct(template.alias("tokens")),
    )
    has_enough_constants = (
        size(array_remove("tokens", WILDCARD)) >= config.min_constants
    )
    is_frequent_variant = col("texts") >= _min_document_frequency("masked", config)
    template_text = when(has_enough_constants, array_join("tokens", " ")).otherwise(
        col("masked")
    )
    return templated.filter(has_enough_constants | is_frequent_variant).select(
        "masked", template_text.alias("template")
    )


def _mask_variable_tokens(tokens: Column, constant_positions: Column) -> Column:
    """Replace every token outside ``constant_positions`` with a wildcard."""
    variable_positions = array_except(index_range(size(tokens)), constant_positions)
    constants = transform(
        constant_positions, lambda i: struct(i.alias("at"), tokens[i].alias("token"))
    )
    variables = transform(
        variable_positions,
        lambda i: struct(i.alias("at"), lit(WILDCARD).alias("token")),
    )
    return sort_array(concat(constants, variables))["token"]
