"""Tests for the wavelet matrix against NumPy arrays, and round-trip tests for token shards."""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from chalkhouse.llm.token_shards import TokenShards
from chalkhouse.llm.wavelet import WaveletMatrix
from chalkhouse.session import session_setting
from tests.helpers import list_data_files, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, get_tokenizer_file_or_skip

EOS_TOKEN_ID = 2


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(0, 1), (1, 1), (511, 2), (512, 256), (513, 7), (70_000, 70_000)],
)
def test_wavelet_matrix_access_rank_and_select(size, alphabet):
    tokens = np.random.default_rng(size).zipf(1.3, size) % alphabet
    matrix = WaveletMatrix.of(tokens)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(size)).tolist()
        == tokens.tolist()
    )
    for token in {0, 1, alphabet - 1, *tokens[:5].tolist()}:
        positions = np.flatnonzero(tokens == token)
        assert [matrix.rank(token, end) for end in (0, size // 3, size)] == [
            0,
            sum(positions < size // 3),
            len(positions),
        ]
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )
    assert matrix.rank(-1, size) == matrix.rank(4 * alphabet, size) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_shards_round_trip_token_ids_in_order(spark, tmp_path, name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_file_or_skip(name)))
    tokenizer.encode_special_tokens = True
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0]))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text, *_ in rows
    ]
    token_stream = list(chain(*encoded))
    start_offsets = [0, *accumulate(map(len, encoded))]

    docs = documents(spark, make_edge_case_rows())
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        TokenShards.write(
            docs,
            f"{tmp_path}/shards",
            get_tokenizer_file_or_skip(name),
            EOS_TOKEN_ID,
            shard_tokens=40,
        )
    shards = TokenShards(spark, f"{tmp_path}/shards")
    assert len(list_data_files(tmp_path)) > 8
    assert sorted(
        collect_tuples(shards.documents(), "start doc_id n_tokens token_ids")
    ) == [
        (start, row[0], len(ids), np.array(ids, "<u4").tobytes())
        for start, row, ids in zip(start_offsets, rows, encoded)
    ]
    assert (
        sorted(collect_tuples(shards.window(5, 300)))
        == list(enumerate(token_stream))[5:300]
    )
    counts = {
        token: token_stream.count(token) for token in (EOS_TOKEN_ID, token_stream[400])
    }
    assert dict(collect_tuples(shards.counts(list(counts)))) == counts
    assert sorted(collect_tuples(shards.occurrences(EOS_TOKEN_ID))) == [
        (start + len(ids) - 1, row[0], len(ids) - 1)
        for start, row, ids in zip(start_offsets, rows, encoded)
    ]


def test_handles_empty_input(spark, tmp_path):
    shards = TokenShards.write(
        documents(spark, []),
        f"{tmp_path}/shards",
        get_tokenizer_file_or_skip("byte_bpe_50k.json"),
        EOS_TOKEN_ID,
    )
    assert shards.documents().isEmpty()
