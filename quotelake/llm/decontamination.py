"""Detect and remove benchmark contamination using an FM-index over each shard of the training documents.

The documents are not shuffled. Each task indexes its texts one shard at a time and searches each index for the
benchmark's word n-grams. The n-grams are broadcast in blocks sized by bytes, with one pass over the documents per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from quotelake.llm.expressions import ascii_lower, index_range, let, find_all_matches
from quotelake.llm.fm_index import NO_SYMBOL, FmIndex
from quotelake.llm.rows import document_key, pack_rows, unpack_rows
from quotelake.llm.word_arrays import TokenizedBatch, chunk_by_bytes, split_words
from quotelake.operators.joins import lookup_join
from quotelake.scratch import materialize, materialize_with_metrics

# A word is a run of ASCII letters, digits and non-ASCII characters, defined both as a regex and by its separators.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_END_OF_DOCUMENT, _FIRST_WORD_SYMBOL = 1, 2
_SPANS_SCHEMA = (
    "array<struct<start_word: long, end_word: long, start_byte: long, end_byte: long>>"
)


@dataclass(frozen=True)
class SearchSettings:
    """The n-gram length and the byte sizes that bound task memory. The byte sizes do not affect results."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    """Bytes of text per index."""
    block_bytes: int = 32 << 20
    """Bytes of benchmark n-grams per broadcast."""


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the spans in each document that match a word n-gram from ``benchmark_df`` (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. An item shorter than ``window_words`` yields a single n-gram, and one
    with no words yields none. Adds ``n_words``; ``spans``, the matches as half-open word and UTF-8 byte ranges, merged
    where overlapping or adjacent; ``n_hit``, the number of words in those spans; ``item_ids``, the sorted, distinct IDs
    of the matched items; and ``contaminated``.

    Null and empty texts have no words and are clean. Matches never cross document boundaries, and a text larger than a
    shard gets an index sized to fit it. Items with a null ID still match but are omitted from ``item_ids``. Duplicate
    items count once, while duplicate documents each keep their row. An empty benchmark leaves all documents clean, and
    an empty ``docs_df`` produces empty output.
    """
    blocks = _BenchmarkBlocks(benchmark_df, settings)
    flagged_df = blocks.search(pack_rows(docs_df, text=col("text"))).withColumn(
        "contaminated", col("n_hit") > 0
    )
    return unpack_rows(
        flagged_df, "n_words", "spans", "n_hit", "item_ids", "contaminated"
    )


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, leaving clean documents unchanged.

    Each modified document is searched again and dropped if it has no words left or if the removal created a new match.
    This guarantees that no benchmark n-gram occurs in the result.
    """
    blocks = _BenchmarkBlocks(benchmark_df, settings)
    keyed_df = pack_rows(docs_df, doc_key=document_key(), text=col("text"))
    contaminated_df = blocks.search(keyed_df).filter("n_hit > 0")
    stripped_df = materialize(
        contaminated_df.select(
            "row", "doc_key", _remove_spans(col("text"), col("spans")).alias("text")
        ),
        "cut",
    )
    decontaminated_df = blocks.search(stripped_df).filter("n_words > 0 AND n_hit = 0")
    clean_df = lookup_join(
        keyed_df, stripped_df.select("doc_key"), ["doc_key"], "left_anti"
    )
    return unpack_rows(clean_df).union(unpack_rows(decontaminated_df, "text"))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
    ends = array_append(spans["start_byte"], octet_length(text).cast("long"))

    def extract_clean_segments(utf8: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(utf8, start + 1, end - start).cast("string"),
        )

    return array_join(let(text.cast("binary"), extract_clean_segments), "")


class _BenchmarkBlocks:
    """Benchmark n-grams, materialized and hash-partitioned into blocks small enough to broadcast."""

    def __init__(self, benchmark_df: DataFrame, settings: SearchSettings):
        def build_ngrams(words: Column) -> Column:
            ngram_size = settings.window_words
            count = greatest(size(words) - ngram_size + 1, least(size(words), lit(1)))
            return transform(
                index_range(count),
                lambda i: array_join(F.slice(words, i + 1, ngram_size), " "),
            )

        phrases = array_distinct(
            let(find_all_matches(ascii_lower("text"), _WORD_PATTERN), build_ngrams)
        )
        phrases_df = benchmark_df.select(
            "item_id", explode(phrases).alias("phrase")
        ).distinct()
        total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "phrase")))
        self._windows, metrics = materialize_with_metrics(
            phrases_df, "windows", size=total_bytes
        )
        self._count = math.ceil((metrics["size"] or 1) / settings.block_bytes)
        self._settings = settings

    def search(self, df: DataFrame) -> DataFrame:
        """Search the ``text`` column and add ``n_words``, ``spans``, ``n_hit`` and ``item_ids``."""
        item_ids_type = (
            f"array<{self._windows.schema['item_id'].dataType.simpleString()}>"
        )
        df = df.withColumns(
            {
                "spans": array().cast(_SPANS_SCHEMA),
                "item_ids": array().cast(item_ids_type),
            }
        )
        for block_id in range(self._count):
            block_df = self._windows.filter(
                pmod(xxhash64("item_id", "phrase"), self._count) == block_id
            )
            searched_df = (materialize(df, "searched") if block_id else df).withColumn(
                "found", self._hits(block_df, item_ids_type)
            )
            df = searched_df.withColumns(
                {
                    "n_words": col("found.n_words"),
                    "spans": col("found.spans"),
                    "n_hit": col("found.n_hit"),
                    "item_ids": sort_array(array_union("item_ids", "found.item_ids")),
                }
            ).drop("found")
        return df

    def _hits(self, block_df: DataFrame, item_ids_type: str) -> Column:
        by_phrase_df = block_df.groupBy("phrase").agg(
            collect_list("item_id").alias("item_ids")
        )
        phrases = _Phrases.of(by_phrase_df.toArrow(), self._settings.window_words)
        # Broadcast only the fields, since broadcasting the object would require this package on the executors.
        broadcast_fields = block_df.sparkSession.sparkContext.broadcast(vars(phrases))
        shard_bytes = self._settings.shard_bytes

        @arrow_udf(
            f"struct<n_words: long, spans: {_SPANS_SCHEMA}, n_hit: long, item_ids: {item_ids_type}>"
        )
        def search_shards(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            block_phrases = _Phrases(**broadcast_fields.value)
            for texts, spans in batches:
                shards = chunk_by_bytes(texts, shard_bytes)
                yield pa.concat_arrays(
                    [
                        _search_shard(texts[shard], spans[shard], block_phrases)
                        for shard in shards
                    ]
                )

        # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
        return search_shards.asNondeterministic()("text", "spans")


@dataclass(frozen=True)
class _Phrases:
    """A block's distinct n-grams, each stored as a row of ``vocabulary`` indices and a list of item IDs."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, block: pa.Table, ngram_size: int) -> "_Phrases":
        words = split_words(block["phrase"].combine_chunks(), _SEPARATORS)
        word_ids = np.full((block.num_rows, ngram_size), NO_SYMBOL, dtype=np.int32)
        word_ids[np.arange(ngram_size) < np.diff(words.bounds)[:, None]] = words.ids
        return cls(words.vocabulary, word_ids, block["item_ids"].combine_chunks())

    def spelled_in(self, shard_vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode phrases for a shard's index as ``(phrase_ids, symbols)``, skipping any with out-of-vocabulary words."""
        shard_word_ids = pc.index_in(self.vocabulary, value_set=shard_vocabulary)
        word_to_symbol = np.append(
            pc.add(shard_word_ids, _FIRST_WORD_SYMBOL).fill_null(0).to_numpy(),
            NO_SYMBOL,
        )
        symbols = word_to_symbol.astype(np.int32)[self.word_ids]
        phrase_ids = np.flatnonzero(symbols.all(axis=1))
        return phrase_ids, symbols[phrase_ids]


def _search_shard(
    texts: pa.Array, previous_spans: pa.ListArray, phrases: _Phrases
) -> pa.StructArray:
    """Index one shard, search it for a block's phrases, and merge the matches with the spans from previous blocks."""
    words = split_words(texts, _SEPARATORS)
    index = FmIndex(
        np.insert(words.ids + _FIRST_WORD_SYMBOL, words.bounds[1:], _END_OF_DOCUMENT)
    )
    phrase_ids, symbols = phrases.spelled_in(words.vocabulary)
    matched_rows, starts = index.find(symbols)
    ends = starts + (symbols != NO_SYMBOL).sum(axis=1)[matched_rows]

    doc_offsets = words.bounds + np.arange(len(words.bounds))
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    doc_indices, matched_phrase_ids = np.unique(
        np.stack([doc_indices, phrase_ids[matched_rows]]), axis=1
    )
    item_lists = phrases.item_ids.take(matched_phrase_ids)
    item_ids = _group_by_document(
        doc_indices[item_lists.value_parent_indices().to_numpy()],
        item_lists.flatten(),
        len(texts),
    )

    flat_spans = previous_spans.flatten()
    span_offsets = np.repeat(
        doc_offsets[:-1], previous_spans.value_lengths().to_numpy()
    )
    starts = np.concatenate(
        [starts, span_offsets + flat_spans.field("start_word").to_numpy()]
    )
    ends = np.concatenate(
        [ends, span_offsets + flat_spans.field("end_word").to_numpy()]
    )
    spans, n_hit = _merge(starts, ends, doc_offsets, words)
    columns = {
        "n_words": np.diff(words.bounds),
        "spans": spans,
        "n_hit": n_hit,
        "item_ids": item_ids,
    }
    return pa.record_batch(columns).to_struct_array()


def _merge(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray, words: TokenizedBatch
) -> tuple[pa.Array, np.ndarray]:
    """Merge overlapping or adjacent ranges and return each document's spans and matched word count.

    ``starts`` and ``ends`` are positions in the indexed text, where documents begin at ``doc_offsets``.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.concatenate([[-1], ends])[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    # Each preceding document adds one end-of-document symbol to the indexed text, so subtract these for byte lookups.
    spans = {
        "start_word": starts - doc_offsets[doc_indices],
        "end_word": ends - doc_offsets[doc_indices],
        "start_byte": words.extents[starts - doc_indices, 0],
        "end_byte": words.extents[ends - doc_indices - 1, 1],
    }
    n_docs = len(doc_offsets) - 1
    n_hit = np.bincount(doc_indices, weights=ends - starts, minlength=n_docs).astype(
        np.int64
    )
    return (
        _group_by_document(
            doc_indices, pa.record_batch(spans).to_struct_array(), n_docs
        ),
        n_hit,
    )


def _group_by_document(
    doc_indices: np.ndarray, values: pa.Array, n_docs: int
) -> pa.ListArray:
    """Group values into one list per document. The values must already be sorted by document index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(n_docs + 1)).astype(np.int32), values
    )
