"""Token encoding, decoding and counting match the `tokenizers` library."""

import json
import os
import pickle
import sys
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import bpe, inputs, pretokens, token_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    make_documents_df,
    random_text,
)

TOKENIZER_FILES = [inputs.BYTE_LEVEL_TOKENIZER, inputs.WORD_TOKENIZER]
FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| 's 'LL Σ".split(),
    "  ",
    "\n",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *INVALID_KEY_ROWS,
    (1, " It's" + " a ".join(FRAGMENTS) + "".join(FRAGMENTS)),
]

get_tokenizer = cache(inputs.tokenizer)


def get_tokenizer_path(name):
    return Path(os.environ[inputs.TOKENIZER_DIR_ENV_VAR], name)


@cache
def library(name):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def reference_encode(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_decode(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(max_size=8) | st.text("ab ") | st.sampled_from(FRAGMENTS)).map(
        "".join
    )
)
def test_encode_matches_reference(name, text):
    assert get_tokenizer(name).encode(text).tolist() == reference_encode(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(49_000, 51_000)))
def test_decode_matches_reference(name, ids):
    assert get_tokenizer(name).decode(ids) == reference_decode(name, ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_matches_reference_excluding_known_unicode_mismatches(name):
    all_chars = (chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000)
    stable_chars = pretokens._unicode_mismatch_pattern().sub("", "".join(all_chars))
    text = "".join(
        f"a{character}́ {character}1 !{character} " for character in stable_chars
    )
    assert get_tokenizer(name).encode(text).tolist() == reference_encode(name, text)


def test_full_cache_stays_bounded_and_preserves_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED_BYTES", 5_000)
    codec = pickle.loads(pickle.dumps(inputs.tokenizer(TOKENIZER_FILES[0])))
    text = random_text(1, 2_000)
    assert codec.encode(text).tolist() == reference_encode(TOKENIZER_FILES[0], text)
    assert len(codec._packed_ids) < 50


@pytest.mark.parametrize("step, kind", [("normalizer", "NFKC"), ("decoder", "Fuse")])
def test_rejects_unsupported_tokenizer_steps(step, kind):
    with pytest.raises(ValueError, match="not supported"):
        bpe.BytePairCodec(
            json.loads(get_tokenizer_path(TOKENIZER_FILES[0]).read_bytes())
            | {step: {"type": kind}}
        )


def test_document_round_trip_matches_reference(spark):
    name = inputs.WORD_TOKENIZER
    docs = make_documents_df(spark, ROWS)
    expected = [(doc_id, reference_encode(name, text)) for doc_id, text in ROWS]
    assert_rows(
        bpe.encode_documents(docs, inputs.tokenizer(name), round_trip=True),
        [
            (doc_id, len(ids), ids, reference_decode(name, ids))
            for doc_id, ids in expected
        ],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_round_trip_is_lossless(spark, packed):
    codec = get_tokenizer(inputs.BYTE_LEVEL_TOKENIZER)
    encoded = bpe.encode_documents(make_documents_df(spark, ROWS), codec, packed=packed)
    assert_rows(
        bpe.decode_documents(encoded, codec), [(n, text or "") for n, text in ROWS]
    )


@pytest.mark.parametrize(
    "name, n_common",
    [(TOKENIZER_FILES[0], 1), (TOKENIZER_FILES[0], 500), (TOKENIZER_FILES[1], 10**6)],
)
def test_token_counts_are_independent_of_broadcast_size(
    spark, as_if_large, monkeypatch, name, n_common
):
    monkeypatch.setattr(token_counts, "MAX_COMMON_PRE_TOKENS", n_common)
    rows = ROWS + [(n, f"{'-' * 80} {random_text(n, 5)}") for n in range(300)]
    assert_rows(
        token_counts.count_tokens(make_documents_df(spark, rows), get_tokenizer(name)),
        [
            (n, len((text or "").encode()), len(reference_encode(name, text)))
            for n, text in rows
        ],
    )
