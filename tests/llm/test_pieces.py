"""Test the lattice, trie and chunked scan against the SentencePiece library."""

import random
from itertools import pairwise, product, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gustline.llm import piece_chunks, token_counts
from gustline.llm.piece_coding import PieceCodec
from gustline.llm.piece_trie import ScoredTrie, count_tokens_per_pre_token, terminal_ids
from gustline.llm.pieces import PieceModel
from tests.llm.corpora import make_docs_df, make_text
from tests.support.comparison import assert_rows_equal
from tests.support.tables import create_df, physical_plan

FRAGMENTS = [
    *"abce.=- \n\r▁é漢😀\x00",
    "  ",
    " " * 17,
    "the",
    "ing",
    "tion",
    "aaaa",
    "====",
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join)


@pytest.fixture(scope="module", params=["bpe_path", "unigram_path"])
def models(request):
    path = request.getfixturevalue(request.param)
    return (
        PieceModel(path),
        SentencePieceProcessor(model_file=path),
        request.param == "bpe_path",
    )


def encode_with_trie(model, normalized):
    pre_tokens = model.pre_tokens([normalized])[0].to_pylist()
    ids = np.frombuffer(b"".join(terminal_ids(model, pre_tokens)), np.int32)
    assert len(ids) == sum(count_tokens_per_pre_token(model, pre_tokens))
    return ids.tolist()


def encode_with_scan(model, normalized, size):
    chunks = list(piece_chunks.split(model, normalized, size))
    matrices = [
        np.array(piece_chunks.compute_transfer_matrix(model, chunk)) for chunk in chunks
    ]
    ids = []
    for chunk, states in zip(
        chunks, pairwise(piece_chunks.find_best_states(matrices)), strict=True
    ):
        prefix, middle, suffix = piece_chunks.backtrace_chunk(model, chunk, *states)
        ids += [
            *model.ids_of(prefix),
            *encode_with_trie(model, middle),
            *model.ids_of(suffix),
        ]
    return ids


@settings(max_examples=300)
@given(TEXTS)
def test_trie_encoding_matches_sentencepiece(models, text):
    model, reference, _ = models
    assert encode_with_trie(model, model.normalize(text)) == reference.encode(text)


@settings(max_examples=300)
@given(TEXTS, st.integers(0, 60))
def test_scan_finds_optimal_segmentation_for_any_chunk_size(models, text, extra_chars):
    model, reference, has_unique_segmentation = models
    ids = encode_with_scan(model, model.normalize(text), model.longest + extra_chars)
    expected_ids = reference.encode(text)
    assert ids == expected_ids or not has_unique_segmentation
    assert reference.decode(ids) == reference.decode(expected_ids)
    assert sum(map(reference.get_score, ids)) == sum(
        map(reference.get_score, expected_ids)
    )


@pytest.mark.parametrize("n_chunks", range(1, 8))
def test_find_best_states_matches_exhaustive_search(n_chunks):
    rng = np.random.default_rng(n_chunks)
    sizes = [1, *rng.integers(1, 4, n_chunks)]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
    paths = product(*map(range, sizes))
    best_path = max(
        paths, key=lambda path: sum(map(np.ndarray.item, matrices, pairwise(path)))
    )
    assert piece_chunks.find_best_states(matrices) == list(best_path)


def test_shared_prefix_is_scored_once(bpe_path, bpe):
    model = PieceModel(bpe_path)
    words = ["wea", "weather", "weathering", "weaver"]
    trie = ScoredTrie(model, [f" {word}".encode() for word in words])
    assert trie.counts().tolist() == list(map(len, bpe.encode(words)))
    assert trie.n_nodes == 1 + len(" weathering") + len("ver")


def test_long_pre_tokens_are_counted_with_low_memory_usage(bpe_path, bpe):
    model = PieceModel(bpe_path)
    words = ["there" * 9 + suffix * 3_000 for suffix in ("ing", "漢", "")]
    pre_tokens = [f" {word}".encode() for word in words]
    assert count_tokens_per_pre_token(model, pre_tokens) == list(
        map(len, bpe.encode(words))
    )
    assert sum(map(bool, model.forward(words[0], for_backtrace=False))) == model.longest


def test_oversized_documents_round_trip_with_and_without_spaces(
    as_if_large, bpe_path, bpe
):
    unspaced_text = "".join(
        random.Random(1).choices(["the", "re", "漢", "==", "😀"], k=400)
    )
    docs = [
        (1, make_text(1, 300)),
        (1, make_text(1, 300)),
        (1, unspaced_text),
        (None, " " * 500),
        (2, "small"),
    ]
    codec = PieceCodec(as_if_large, bpe_path, giant_bytes=100, chunk_chars=64)
    decoded_df = codec.decode(codec.encode(make_docs_df(as_if_large, docs))).drop(
        "text_hash"
    )
    assert_rows_equal(
        decoded_df, [(doc_id, bpe.encode(text), text) for doc_id, text in docs]
    )


def test_small_documents_are_encoded_and_verified_in_one_udf_pass(spark, bpe_path, bpe):
    docs = [
        (1, "plain"),
        (2, "a ▁ mark"),
        (3, None),
        (4, make_text(4, 40)),
        (5, f"▁{make_text(5, 40)}"),
    ]
    codec = PieceCodec(spark, bpe_path, giant_bytes=100, chunk_chars=64)
    verified_df = codec.encode_and_verify(make_docs_df(spark, docs))
    union_plan = physical_plan(verified_df).partition("Union\n")[2]
    first_branch = takewhile(
        lambda line: line.lstrip().startswith(":"), union_plan.splitlines()
    )
    assert sum("ArrowEvalPython" in line for line in first_branch) == 1
    assert_rows_equal(
        verified_df.drop("n_tokens"),
        [
            (doc_id, bpe.encode(text or ""), doc_id not in (2, 5))
            for doc_id, text in docs
        ],
    )


def test_decode_handles_edge_case_ids(spark, bpe_path, bpe):
    invalid_utf8_id = bpe.piece_to_id("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *bpe.encode("a b"), 2], "a b"),
        ([invalid_utf8_id], "�"),
    ]
    ids_df = create_df(spark, "ids array<int>", [(ids,) for ids, _ in cases])
    assert_rows_equal(PieceCodec(spark, bpe_path).decode(ids_df), cases)


def test_aggregates_token_counts_by_source(spark, unigram_path):
    reference = SentencePieceProcessor(model_file=unigram_path)
    rows = [("web", "abc cab", "own"), ("web", "a ✓", "own"), (None, None, "own")]
    docs_df = create_df(spark, "source string, text string, n_tokens string", rows)
    counts = [len(reference.encode(text)) for _, text, _ in rows[:2]]
    assert_rows_equal(
        token_counts.aggregate_token_counts(
            token_counts.count_tokens(docs_df, unigram_path), "source"
        ),
        [("web", 2, sum(counts), max(counts)), (None, 1, 0, 0)],
    )


def test_rejects_chunk_size_smaller_than_longest_piece(spark, bpe_path):
    with pytest.raises(ValueError, match="16 characters"):
        PieceCodec(spark, bpe_path, chunk_chars=15)
