"""Compute a text's set of word shingles as a sorted array of 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quotelake.functions.columns import ColumnOrName
from quotelake.llm.word_arrays import chunk_by_bytes, split_words

_WHITE_SPACE = b" \t\n\v\f\r"
_MAX_CHUNK_BYTES = 2 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: ColumnOrName, shingle_size: int) -> Column:
    """Return a struct of ``shingles``, the sorted distinct hashes of the text's word n-grams, and their ``digest``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_size`` words produces
    one shingle; a null text or one with no words produces none. Equal sets have the same 128-bit digest.
    """

    @arrow_udf("struct<shingles: array<long>, digest: binary>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_bytes(texts, _MAX_CHUNK_BYTES):
                shingle_sets = list(_iter_shingle_sets(texts[chunk], shingle_size))
                columns = {
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                        pa.binary(),
                    ),
                }
                yield pa.record_batch(columns).to_struct_array()

    # Mark the UDF nondeterministic so a downstream filter on its result does not make Spark evaluate it twice.
    return hash_shingles.asNondeterministic()(text)


def _iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    words = split_words(texts, _WHITE_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]

    # Zero-pad each text so that a short text still forms one complete shingle.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_size), 0)
    hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 32

    start = 0
    for n_words in np.diff(words.bounds).tolist():
        doc_hashes = np.sort(
            hashes[
                start : start + max(n_words - shingle_size + 1, min(n_words, 1))
            ].view(np.int64)
        )
        yield np.concatenate(
            [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
        )
        start += n_words + shingle_size
