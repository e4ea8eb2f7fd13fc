import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import evaluate_expression, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, load_sample_rows
from wattweave.llm import queries
from wattweave.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    RankQueue,
    decode,
    encode,
    encode_and_decode,
)
from wattweave.llm.vocabularies import read_vocabulary, vocabulary_path


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_ranks(path):
    lines = map(str.split, read_vocabulary(path).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.BYTE_RANKS_FILE)


@given(st.lists(st.integers(0, 300_000), min_size=1))
def test_rank_queue_pops_buckets_in_rank_order(ranks):
    queue = RankQueue(300_001)
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    for expected in sorted(set(ranks)):
        rank, positions = queue.pop()
        assert (rank, positions.tolist()) == (
            expected,
            [i for i, r in enumerate(ranks) if r == expected],
        )
    assert not queue


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("aab ", max_size=60), min_size=1),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    assert BpeCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_on_edge_case_duplicate_and_random_texts(name):
    rng = random.Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS[:-2]))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=40)) for _ in range(2000)),
    ]
    ref_encode = make_reference_encoder(load_ranks(vocabulary_path(name)))
    assert evaluate_expression(
        "text string", texts, encode("text", vocabulary_path(name))
    ) == [ref_encode(t or "") for t in texts]


def test_very_long_pre_tokens_round_trip(path):
    texts = [
        generate_text(4000, 1).replace(" ", ""),
        "=" * 20_001,
        generate_text(200_000, 2).replace(" ", ""),
        "a" * 1_000_001,
    ]
    results = evaluate_expression("text string", texts, encode_and_decode("text", path))
    assert [result["decoded"].decode() for result in results] == texts
    assert [result["ids"] for result in results[:2]] == list(
        map(make_reference_encoder(load_ranks(path)), texts[:2])
    )


def test_unknown_ids_decode_to_replacement_character(path):
    decoded = evaluate_expression(
        "ids array<int>",
        [None, [], [64, 65], [64, None, -1, 10**6]],
        decode("ids", path),
    )
    assert decoded == [b"", b"", b"ab", "a\ufffd\ufffd\ufffd".encode()]


def test_empty_input_returns_no_rows(path):
    assert evaluate_expression("ids string", [], encode_and_decode("ids", path)) == []


def test_encoding_matches_tiktoken_on_sample_data(spark, sample_dir, path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ref_encode = make_reference_encoder(load_ranks(path))
    assert collect_sorted(queries.token_round_trips(spark, sample_dir)) == [
        (
            row["doc_id"],
            len(ids := ref_encode(row["text"])),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row in load_sample_rows(sample_dir)
    ]
