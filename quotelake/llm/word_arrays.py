"""Vectorized word tokenization for a task's batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts, flattened in input order."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    ids: np.ndarray
    """The vocabulary index of each word."""
    bounds: np.ndarray
    """Word offsets per text: text ``n`` spans words ``bounds[n]`` to ``bounds[n + 1]`` (exclusive)."""
    extents: np.ndarray
    """The start and exclusive end byte offsets of each word, relative to its text."""


def split_words(texts: pa.Array, separators: bytes) -> TokenizedBatch:
    """Lowercase ASCII letters and split on the ASCII characters in ``separators``. Null texts produce no words."""
    text_bytes = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = separators[:1].join([b"", *text_bytes, b""]).lower()
    word_mask = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))),
        dtype=bool,
    )
    extents = np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2)

    offsets = np.concatenate([[0], np.cumsum(extents[:, 1] - extents[:, 0])])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    encoded_words = pa.Array.from_buffers(
        pa.large_binary(), len(extents), buffers
    ).dictionary_encode()

    text_starts = np.cumsum([0, *(len(text) + 1 for text in text_bytes)])
    bounds = np.searchsorted(extents[:, 0], text_starts)
    extents -= np.repeat(text_starts[:-1], np.diff(bounds))[:, None]
    return TokenizedBatch(
        encoded_words.dictionary, encoded_words.indices.to_numpy(), bounds, extents
    )


def chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``max_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // max_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into the parallel arrays ``(range_indices, values)``."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )
