"""Convert chat transcripts to training examples: one per assistant turn, with all preceding turns as context.

A turn is formatted as ``<|start|>role<|message|>text<|end|>``. Control strings in a role or text are escaped by
inserting a backslash after their first character, in addition to any backslashes already there. Message content
therefore cannot be mistaken for a template marker, other text is unchanged, and ``unescape_control_strings`` restores
the original.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from quotelake.functions.columns import ColumnOrName
from quotelake.llm.expressions import let, null_as_empty
from quotelake.operators.layout import repartition_by_keys

TURN_START = "<|start|>"
TEXT_START = "<|message|>"
TURN_END = "<|end|>"

# Chat template markers, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

_EXAMPLES_PER_TASK = 32


def escape_control_strings(text: ColumnOrName) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_string_regex(""), r"\\")


def unescape_control_strings(text: ColumnOrName) -> Column:
    """Reverse ``escape_control_strings``."""
    return regexp_replace(text, _control_string_regex(r"\\"), "")


def expand_prefixes(
    turns_df: DataFrame, target_role: str = "assistant", keep_unanswered: bool = True
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, ``n_turns`` and the formatted ``text`` of the first ``n_turns`` turns. Its loss mask is
    the zero-based code point range ``[loss_start, loss_end)``, which covers only the last reply, excluding its markers.
    With ``keep_unanswered``, a conversation that does not end in a reply also produces an example of all its turns with
    an empty mask, so that no turn is lost. ``is_last`` flags the example that contains the full conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces empty output. The last example contains the full conversation, so each conversation must
    fit in a single row.
    """
    transcripts_df = _build_transcripts(turns_df, target_role, keep_unanswered)

    # Output size is quadratic in conversation length, so split long conversations across tasks to avoid skew.
    is_long = size("targets") > _EXAMPLES_PER_TASK
    chunk_starts = sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_TASK))
    chunks_df = transcripts_df.filter(is_long).withColumn(
        "first", explode(chunk_starts)
    )
    chunks_df = chunks_df.withColumn(
        "targets", F.slice("targets", "first", _EXAMPLES_PER_TASK)
    )
    balanced_df = transcripts_df.filter(~is_long).unionByName(
        repartition_by_keys(chunks_df, "conv_id", "first").drop("first")
    )

    examples_df = balanced_df.select("conv_id", "transcript", inline("targets"))
    prefix = substring("transcript", 1, col("end"))
    return examples_df.select(
        "conv_id", "n_turns", prefix.alias("text"), "loss_start", "loss_end", "is_last"
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a formatted transcript into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape_control_strings(role).alias("role"),
            unescape_control_strings(substring_index(turn, TEXT_START, -1)).alias(
                "text"
            ),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_control_strings(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def digest_conversations(examples_df: DataFrame) -> DataFrame:
    """Aggregate examples into one row of counts and checksums per conversation, for validation against the source.

    ``n_turns`` and ``turns_sha256`` come from parsing the last example; the hash covers each role and text followed by
    a line feed. ``loss_chars`` and ``loss_sha256`` cover the text in the loss masks of all examples, in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """

    def digest_turns(turns: Column) -> Column:
        serialized_turns = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        sha256 = sha2(array_join(serialized_turns, ""), 256)
        return struct(
            size(turns).cast("long").alias("n_turns"), sha256.alias("turns_sha256")
        )

    parsed_df = examples_df.select(
        "conv_id",
        struct("n_turns", extract_trained_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
        when(col("is_last"), let(parse_turns("text"), digest_turns)).alias("whole"),
    )
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return aggregated_df.select(
        "conv_id",
        "whole.*",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _control_string_regex(pattern: str) -> str:
    """Build a regex matching ``pattern`` after a control string's first character, allowing backslashes to follow."""
    control_parts = [
        (re.escape(control[0]), re.escape(control[1:])) for control in CONTROL_STRINGS
    ]
    alternatives = "|".join(
        rf"(?<={first}){pattern}(?=\\*+{rest})" for first, rest in control_parts
    )
    # A single lookbehind rejects most positions before the alternatives are tried.
    first_chars = "".join(sorted({first for first, _rest in control_parts}))
    return f"(?<=[{first_chars}])(?:{alternatives})"


def _build_transcripts(
    turns_df: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's formatted ``transcript`` and ``targets``, its examples' end offsets and loss masks."""
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    with_offsets_df = (
        normalized_df.withColumn("body", escape_control_strings("text"))
        .withColumn(
            "head",
            concat(lit(TURN_START), escape_control_strings("role"), lit(TEXT_START)),
        )
        .withColumn("chars", length("head") + length("body") + len(TURN_END))
        .withColumns(
            {
                "n_turns": row_number().over(turn_window),
                "end": F.sum("chars")
                .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
                .cast("int"),
                "is_last": lead("chars").over(turn_window).isNull(),
            }
        )
    )
    is_reply = col("role") == target_role
    loss_end = col("end") - len(TURN_END)
    loss_start = loss_end - when(is_reply, length("body")).otherwise(0)
    target = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )
    formatted_turn = struct(
        "n_turns", concat("head", "body", lit(TURN_END)).alias("text")
    )
    return with_offsets_df.groupBy("conv_id").agg(
        array_join(sort_array(collect_list(formatted_turn))["text"], "").alias(
            "transcript"
        ),
        sort_array(
            collect_list(when(is_reply | col("is_last") & keep_unanswered, target))
        ).alias("targets"),
    )
