"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkhouse.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from chalkhouse.llm.perfect_hash import PerfectHash
from chalkhouse.llm.pieces import CachedPieceEncoder
from tests.helpers import column, create_df, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, get_tokenizer_file_or_skip

edge_case_texts = st.lists(
    st.text("aeth 'sl\n\t\r1.é\xa0\x85\x1c 　字😀", max_size=30), min_size=1, max_size=9
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request) -> Vocabulary:
    return Vocabulary.read(get_tokenizer_file_or_skip(request.param))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("size", [1, 2, 3, 50, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = pa.array([b"%d" % index for index in range(size)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(size))
    assert set(table.find(pa.array([b"", b"00", b"x", b"%d" % size]))) == {-1}


@settings(max_examples=200, deadline=None, database=None)
@given(texts=edge_case_texts)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 300}
    [ids] = Vocabulary(ranks).encode(pa.array(["abc,abcaaa"])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [256, *b",abc", 300, *b"a"]


def test_full_cache_evicts_infrequent_pieces():
    cache_misses = []

    def encode_as_bytes(pieces: pa.Array) -> pa.Array:
        cache_misses.extend(pieces.to_pylist())
        return pieces.cast(pa.binary())

    encoder = CachedPieceEncoder(encode_as_bytes, memory_bytes=200)
    for index in range(50):
        assert encoder(pa.array([f"often {index}"])).to_pylist() == [
            f"often {index}".encode()
        ]
    encoder(pa.array(["often 0"]))
    assert (cache_misses.count("often"), cache_misses.count(" 0")) == (1, 2)


def test_encode_decode_round_trips_edge_cases(spark, vocabulary, expected_ids):
    docs = documents(spark, make_edge_case_rows())
    texts = [text or "" for _, text, *_ in make_edge_case_rows()]
    expected = [
        (ids := expected_ids(text), len(ids) // 4, text.encode(), "extra")
        for text in texts
    ]
    for result in (
        decode(encode(docs, vocabulary), vocabulary),
        encode(docs, vocabulary, also_decode=True),
    ):
        assert collect_tuples(result, "token_ids n_tokens decoded score") == expected
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).isEmpty()
    invalid_ids_df = create_df(
        spark, "token_ids binary", [None, expected_ids("a") + b"\xff" * 4]
    )
    assert column(decode(invalid_ids_df, vocabulary), "decoded") == [
        b"",
        "a\N{REPLACEMENT CHARACTER}".encode(),
    ]
