"""Tests for token counting, using unchunked encoding of each text as the reference."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from rosterpost.llm.token_counts import count_chunk_tokens, count_tokens, load_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2003",
    "\u3000",
    "\ufeff",
    "▁",
    "\u0301",
    "the",
    "A",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "Σ",
    "中",
    "𐐨",
    "\0",
    "<|endoftext|>",
    "<s>",
    "s",
    "re",
    "ll",
    "<|",
    "|>",
    "。",
    "の",
    "²",
    "Ⅷ",
    "٣",
    "😀",
    "\u180e",
    "\u200b",
    "\u2028",
    "\U0002ebf0",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_length(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def encoder_of(name: str):
    return load_encoder(
        get_tokenizer_path(name).read_bytes(), get_tokenizer_path(name).suffix
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_chunking_preserves_token_counts(name, texts):
    assert count_chunk_tokens(
        pa.array(texts), encoder_of(name), batch_bytes=20
    ).tolist() == list(map(whole_length(name), texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_long_text_in_small_batches(name):
    encoder, batches = encoder_of(name), []
    spy_encoder = encoder._replace(
        lengths=lambda chunks: batches.append("".join(chunks))
        or encoder.lengths(chunks)
    )
    text = generate_text(random.Random(1), 20_000)
    assert count_chunk_tokens(
        pa.array([text]), spy_encoder, batch_bytes=1000
    ).tolist() == [whole_length(name)(text)]
    assert max(map(len, batches)) < 1100


@pytest.mark.parametrize(
    "line",
    [
        "これは第%d文です。",
        "第%d句，还有。",
        "row%d\r\n",
        "cell\t%d\t",
        '{"id":[%d,true]},',
    ],
)
def test_encodes_long_text_without_spaces_in_small_batches(line):
    encoder = encoder_of(TOKENIZER_FILES[0])
    batches = []
    spy_encoder = encoder._replace(
        lengths=lambda chunks: batches.append("".join(chunks))
        or encoder.lengths(chunks)
    )
    text = "".join(line % i for i in range(5000))
    assert count_chunk_tokens(
        pa.array([text]), spy_encoder, batch_bytes=1000
    ).tolist() == [whole_length(TOKENIZER_FILES[0])(text)]
    assert max(map(len, batches)) < 1100


@pytest.mark.parametrize(
    ("token", "options"),
    [
        ("<x1>", {}),
        ("<x>", {"lstrip": True}),
        ("<x>", {"rstrip": True}),
        ("xq", {"single_word": True}),
        ("xq zv", {}),
    ],
)
def test_counts_with_added_tokens_match_unchunked_encoding(token, options):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILES[0])))
    tokenizer.add_tokens([AddedToken(token, **options)])
    affixes = ["", "a", "a ", " a", "1", "_", ".", "\n", "  "]
    texts = [prefix + token + suffix for prefix in affixes for suffix in affixes]
    counts = count_chunk_tokens(
        pa.array(texts), load_encoder(tokenizer.to_str().encode(), ".json")
    )
    assert counts.tolist() == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES[::2])
def test_counts_tokens_for_every_row(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a <|endoftext|> b"), (3, "x")]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows), "n_tokens"),
        get_tokenizer_path(name),
    )
    assert bag(drop_conflicting_columns(counts_df)) == bag(
        (*row, whole_length(name)(row[1] or "")) for row in rows
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match=".json or .model"):
        count_tokens(table(spark, []), "ranks.txt")
