import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldspot.llm.bpe import Codec, decode_documents, encode_documents
from coldspot.llm.vocabulary import build_vocabulary
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, random_text
from tests.support import collect_rows, sorted_rows

FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\xa0", " ", "\x85", "\x1c", "\0"]
FRAGMENTS += ["'", "s", "'ll", "a", "é", "7", "٣", "!", "▁", "😀"]
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


def packed_ids(encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def assert_matches_reference(codec, encoding, texts: list[str | None]) -> None:
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, ids in zip(texts, encoded.to_pylist(), strict=True)
        if ids != packed_ids(encoding, text)
    ] == []
    assert codec.decode(encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | ANY_TEXT | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, encoding, texts):
    assert_matches_reference(codec, encoding, texts)


def test_splitting_matches_tiktoken_for_all_assigned_characters(codec, encoding):
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    assert_matches_reference(
        codec, encoding, [f"a{character}'s  {character}" for character in assigned]
    )


def test_encoding_matches_tiktoken_for_all_text_tokens(codec, encoding):
    assert_matches_reference(
        codec,
        encoding,
        [token.decode(errors="ignore") for token in encoding.token_byte_values()],
    )


def test_invalid_utf8_round_trips(codec):
    # Synthetic, deliberately malformed UTF-8.
    invalid_utf8 = [b"caf\xe9 \xff\xfe", b"\xe2\x82"]
    assert (
        codec.decode(codec.encode(pa.array(invalid_utf8))).to_pylist() == invalid_utf8
    )


def test_merges_prefer_lowest_rank_then_leftmost_pair():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    encoded = Codec(build_vocabulary(ranks)).encode(pa.array(["abc", "aaa"]))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()] == [
        [97, 256],
        [258, 97],
    ]
    with pytest.raises(ValueError, match="every single byte"):
        build_vocabulary({b"a": 0})


def test_documents_round_trip(spark, vocabulary, encoding):
    rows = [
        (None, None),
        (1, ""),
        (2, "<|endoftext|> <unk>"),
        (3, "Grüße"),
        (3, "Grüße"),
    ]
    rows += [(4, random_text(4, 200_000)), (5, "x" * 20_000)]
    encoded_df = encode_documents(
        documents(spark, rows, "token_ids", "n_tokens"), vocabulary
    )
    assert encoded_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
    expected = [(doc_id, packed_ids(encoding, text)) for doc_id, text in rows]
    assert collect_rows(encoded_df, "doc_id", "token_ids", "n_tokens") == [
        (*row, len(row[1]) // 4) for row in expected
    ]
    decoded = collect_rows(
        decode_documents(encoded_df, vocabulary), "doc_id", "decoded"
    )
    assert decoded == sorted_rows(
        [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_empty_input(spark, vocabulary):
    assert (
        collect_rows(encode_documents(documents(spark, []), vocabulary, decode=True))
        == []
    )
