"""Vectorized tokenization into flat arrays of word hashes, avoiding a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelloom.llm.arrays import mix64, run_indices, ranges

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte <= 32 else _LETTER if byte > 127 or chr(byte).isalnum() else _MARK
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """Flattened words of a batch of texts. The words of text `i` start at `bounds[i]`."""

    hashes: np.ndarray
    heads: np.ndarray  # the first eight bytes of each word, as a little-endian integer
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return run_indices(self.counts)

    def ngrams(self, max_n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram of 1 to `max_n` words."""
        text_indices, hashes = [self.texts], [self.hashes]
        for n in range(2, max_n + 1):
            end_text_indices = self.texts[n - 1 :]
            within_text = self.texts[: len(end_text_indices)] == end_text_indices
            text_indices.append(end_text_indices[within_text])
            hashes.append(shingle_hashes(self.hashes, n)[within_text])
        return np.concatenate(text_indices), np.concatenate(hashes)

    def per_text(self, values: pa.Array | np.ndarray) -> pa.Array:
        """Group per-word values into one list per text."""
        return pa.ListArray.from_arrays(self.bounds, values)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of each shingle of `size` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    shingles = hashes[:count]
    for offset in range(1, size):
        shingles = mix64(shingles) + hashes[offset : offset + count]
    return shingles


def utf8_bytes(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Append `terminator` to each text and return the concatenated bytes and start offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", terminator)
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    # Treat U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F as non-ASCII punctuation.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data | 1 == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    byte_classes[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = _MARK
    return byte_classes


def split_words(texts: pa.Array, *, punctuation: bool = False) -> Words:
    """Tokenize one or more texts into lowercase alphanumeric words.

    If `punctuation` is set, each run of other visible characters also counts as a word.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts), b" " * 8)
    byte_classes = _classify_bytes(data)
    run_starts = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(_SPACE)) != 0)
    run_classes = byte_classes[run_starts]
    word_runs = np.flatnonzero(
        run_classes != _SPACE if punctuation else run_classes == _LETTER
    )
    starts = run_starts[word_runs]
    lengths = run_starts[word_runs + 1] - starts

    # Hash words in eight-byte chunks. The padding after each text keeps all reads in bounds.
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    heads = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    tail_offsets = 8 * ranges(1, tail_counts)
    tails = (
        chunks[starts[word_idx] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(tails) + tail_offsets.astype(np.uint64)))
    return Words(hashes, heads, np.searchsorted(starts, offsets))
