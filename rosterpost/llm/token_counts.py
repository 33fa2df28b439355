"""Count tokens with a ``tokenizers`` or ``sentencepiece`` vocabulary.

Texts are split at boundaries that no token crosses, so a text's token count is the sum over its segments.
Each distinct segment in a chunk is encoded once, in batches of similar byte size, and the Arrow UDF returns
only the counts. Memory usage scales with the batch size rather than the longest text. No shuffle is needed.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterpost.llm.arrays import (
    VALID_TEXT,
    balanced_chunk_ranges,
    reduce_rows,
    text_chunks,
)
from rosterpost.llm.token_boundaries import (
    BoundaryFinder,
    CharClassBoundaries,
    lone_spaces,
    nowhere,
)
from rosterpost.llm.words import text_bytes

CHUNK_BYTES = 16 << 20
BATCH_BYTES = 64 << 10
MAX_VOCABULARY_BYTES = 256 << 20

_PROBE_TEXT = "It's one of the 1 234 (or so) ways, in the end.\nNo é 中 文 ! a - b 's"


class Encoder(NamedTuple):
    """A function that counts tokens per text segment, and the finder of safe split ``boundaries``."""

    lengths: Callable[[list[str]], list[int]]
    boundaries: BoundaryFinder
    adds_own_space: bool = False


def _select_boundary_finder(tokenizer: Tokenizer) -> BoundaryFinder:
    """Return the most granular boundary finder that is safe for this tokenizer's preprocessing."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = isinstance(pre_tokenizer, ByteLevel)
    if pre_tokenizer is None or (is_byte_level and not pre_tokenizer.use_regex):
        return nowhere
    if any(token.rstrip or " " in token.content.lstrip() for token in added_tokens):
        return nowhere
    is_context_sensitive = tokenizer.normalizer is not None or any(
        token.single_word for token in added_tokens
    )
    if is_byte_level and not (pre_tokenizer.add_prefix_space or is_context_sensitive):
        return CharClassBoundaries(
            pre_tokenizer.pre_tokenize_str, (token.content for token in added_tokens)
        )
    return lone_spaces


def _load_huggingface_encoder(vocabulary: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return Encoder(
        lambda segments: list(map(len, encode(segments))),
        _select_boundary_finder(tokenizer),
    )


def _load_sentencepiece_encoder(vocabulary: bytes) -> Encoder:
    encode = partial(
        SentencePieceProcessor(model_proto=vocabulary).encode, num_threads=1
    )
    return Encoder(
        lambda segments: list(map(len, encode(segments))),
        lone_spaces,
        adds_own_space=True,
    )


_LOADERS = {".json": _load_huggingface_encoder, ".model": _load_sentencepiece_encoder}


def load_encoder(vocabulary: bytes, suffix: str) -> Encoder:
    """Load an encoder from vocabulary bytes, disabling splitting if it changes the probe text's token count."""
    encoder = _LOADERS[suffix](vocabulary)
    is_safe = count_chunk_tokens(
        pa.array([_PROBE_TEXT]), encoder
    ).tolist() == encoder.lengths([_PROBE_TEXT])
    return encoder if is_safe else encoder._replace(boundaries=nowhere)


def count_chunk_tokens(
    texts: pa.Array, encoder: Encoder, batch_bytes: int = BATCH_BYTES
) -> np.ndarray:
    """Return the token count of each non-null text."""
    data, bounds = text_bytes(texts)
    splits = encoder.boundaries(data, bounds)
    if encoder.adds_own_space:
        data = np.delete(data, splits)
        bounds = bounds - np.searchsorted(splits, bounds)
        splits = splits - np.arange(len(splits))
    offsets = np.insert(splits, np.searchsorted(splits, bounds), bounds)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    segments = segments.dictionary_encode()

    lengths = np.zeros(len(segments.dictionary), np.int32)
    for start, end in balanced_chunk_ranges(
        np.asarray(pc.binary_length(segments.dictionary)) + 1, batch_bytes
    ):
        lengths[start:end] = encoder.lengths(segments.dictionary[start:end].to_pylist())
    return reduce_rows(
        np.add,
        lengths[np.asarray(segments.indices)],
        np.searchsorted(offsets, bounds),
        np.int64,
    )


def count_tokens(
    documents: DataFrame, vocabulary_path: str | Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of each untruncated ``text`` as encoded by the vocabulary's library.

    No BOS, EOS or padding tokens are added; special tokens within a text get the library's default
    handling. The ``.json`` or ``.model`` file only needs to exist on the driver. Null and empty texts
    have 0 tokens, and a segment with no safe boundary is encoded whole. Returns one row per input row,
    including duplicates; empty input gives empty output. An existing ``n_tokens`` column is replaced.
    """
    path = Path(vocabulary_path)
    if path.suffix not in _LOADERS or path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is not a .json or .model file of at most {MAX_VOCABULARY_BYTES} bytes"
        )
    vocabulary = documents.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(vocabulary.value, path.suffix)
        for texts in batches:
            counts = [
                count_chunk_tokens(chunk, encoder, batch_bytes)
                for _, chunk in text_chunks(texts, CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return documents.withColumn(
        "n_tokens", F.arrow_udf(count_batch_tokens, "bigint")(F.expr(VALID_TEXT))
    )
