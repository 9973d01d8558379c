"""Compute token counts and token IDs using a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from parcelloom.llm.workers import map_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CHUNK_CHARS = 50_000


def _resolve_vocabulary_path(path: str | None) -> Path:
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a .tiktoken file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of one"
        )
    resolved = Path(path or os.environ[TOKENIZER_DIR_ENV_VAR])
    return resolved / DEFAULT_VOCABULARY if resolved.is_dir() else resolved


@lru_cache(maxsize=1)
def _load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _chunk_text(text: str) -> Iterator[str]:
    """Split long text into chunks at safe token boundaries: before a space that follows a word.

    A run of `_MAX_CHUNK_CHARS` characters with no such boundary is split at the limit, because very
    long runs overflow the encoder's stack. The tokens still decode to the full text.
    """
    start = 0
    while len(text) - start > _MAX_CHUNK_CHARS:
        limit = start + _MAX_CHUNK_CHARS
        split_pos = text.rfind(" ", start + 1, limit)
        while split_pos > 0 and text[split_pos - 1].isspace():
            split_pos = text.rfind(" ", start + 1, split_pos)
        end = split_pos if split_pos > 0 else limit
        yield text[start:end]
        start = end
    yield text[start:]


def _map_tokens(
    to_arrow: Callable[[list[np.ndarray]], pa.Array],
    result_type: str,
    text: str,
    path: str | None,
) -> Column:
    vocabulary = SparkSession.active().sparkContext.broadcast(
        _resolve_vocabulary_path(path).read_bytes()
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoding = _load_encoding(vocabulary.value)
        end_of_text = np.array([encoding.n_vocab], np.uint32)
        return to_arrow(
            [
                np.concatenate(
                    [*map(encoding.encode_to_numpy, _chunk_text(doc)), end_of_text]
                )
                for doc in texts.to_pylist()
            ]
        )

    return map_texts(encode, result_type, text)


def token_ids(text: str = "text", tokenizer: str | None = None) -> Column:
    """Return the token IDs of the full text, followed by an end-of-text token.

    The end-of-text token is the first ID after the vocabulary. `tokenizer` is a `.tiktoken` file on
    the driver, or a directory containing `DEFAULT_VOCABULARY`; it defaults to the `TOKENIZER_DIR`
    environment variable. Null text is treated as empty.
    """

    def to_list_array(ids: list[np.ndarray]) -> pa.Array:
        return pa.array(ids).cast(pa.list_(pa.int32()))

    return _map_tokens(to_list_array, "array<int>", text, tokenizer)


def token_count(text: str = "text", tokenizer: str | None = None) -> Column:
    """Return the number of `token_ids`, which is at least 1 because of the end-of-text token."""
    return _map_tokens(
        lambda ids: pa.array(map(len, ids), pa.int64()), "bigint", text, tokenizer
    )
