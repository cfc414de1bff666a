"""Test each query against brute force or reference tokenizers on sample, edge-case and empty data."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gustline.llm import queries, sql
from tests.llm import brute_force, corpora
from tests.support.comparison import assert_matches_sql, assert_rows_equal
from tests.support.parallel import run_selected
from tests.support.plans import recorded_plans


def _expected_piece_ids(docs):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    return [(doc_id, tokenizer.encode(text or "")) for doc_id, text in docs]


def _expected_token_shards(docs, items):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    encodings = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in docs
    ]
    return [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), token_ids, start in zip(
            docs, encodings, accumulate(map(len, encodings), initial=0)
        )
    ]


def _expected_passage_removals(docs, items):
    word_counts = [(doc_id, len(brute_force.words(text))) for doc_id, text in docs]
    return [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            brute_force.sha256(" ".join(remaining_words)),
        )
        for (doc_id, n_words), remaining_words in zip(
            word_counts, brute_force.deduplicated_words(docs)
        )
    ]


def _expected_benchmark_overlap(docs, items):
    return [
        (
            *row,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for *row, n_hit, item_ids in brute_force.contamination(docs, items)
    ]


def _per_document(function):
    return lambda docs, items: [(doc_id, *function(text)) for doc_id, text in docs]


# Query name -> (columns to compare after `doc_id`, function that computes the expected rows).
EXPECTED = {
    "line_removals": (
        "n_removed_lines text",
        lambda docs, _: brute_force.deduplicated_lines(docs),
    ),
    "simhash_groups": (
        "fingerprint component_id",
        lambda docs, _: brute_force.simhash_groups(docs),
    ),
    "quality_verdicts": (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
        _per_document(brute_force.quality_counts),
    ),
    "secret_findings": (
        "n_assign n_access n_hex base_sha256",
        _per_document(brute_force.base_secrets),
    ),
    "passage_removals": ("n_words n_removed kept_sha256", _expected_passage_removals),
    "document_token_counts": (
        "n_tokens",
        lambda docs, _: [
            (doc_id, len(ids)) for doc_id, ids in _expected_piece_ids(docs)
        ],
    ),
    "token_shards": ("start n_tokens ids_crc32", _expected_token_shards),
    "benchmark_overlap": (
        "n_words n_hit n_items items_sha256 contaminated",
        _expected_benchmark_overlap,
    ),
    "predicted_languages": ("", _per_document(lambda text: ())),
    "piece_encodings": (
        "n_tokens ids round_trip",
        lambda docs, _: [
            (doc_id, len(ids), ids, True) for doc_id, ids in _expected_piece_ids(docs)
        ],
    ),
}
STATEMENTS = {
    "passage_removals": sql.PASSAGE_REMOVALS_SQL,
    "benchmark_overlap": sql.BENCHMARK_OVERLAP_SQL,
    "line_removals": sql.LINE_REMOVALS_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    return corpora.write_corpus(
        data_dir,
        corpora.EDGE_CASE_DOCS,
        corpora.EDGE_CASE_ITEMS,
        *corpora.COLLIDING_COLUMNS,
    )


def _run_futures(request, spark, data_dir):
    with recorded_plans(spark) as run_query:
        return run_selected(
            request, lambda name: run_query(getattr(queries, name), data_dir)
        )


@pytest.fixture(scope="module")
def on_sample_corpus(request, spark, sample_dir):
    return _run_futures(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_corpus(request, as_if_large, odd_dir):
    return _run_futures(request, as_if_large, odd_dir)


@pytest.fixture(scope="module")
def on_empty_corpus(request, spark, tmp_path_factory):
    return _run_futures(
        request, spark, corpora.write_corpus(tmp_path_factory.mktemp("none"), [], [])
    )


def assert_matches_expected(name, result_table, data_dir):
    columns, compute_expected = EXPECTED[name]
    docs = corpora.sort_by_precedence(
        corpora.read_pairs(data_dir, "documents", "doc_id")
    )
    items = corpora.read_pairs(data_dir, "benchmark", "item_id")
    assert_rows_equal(
        result_table.select(["doc_id", *columns.split()]), compute_expected(docs, items)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_reference_on_sample_corpus(name, on_sample_corpus, sample_dir):
    assert_matches_expected(name, on_sample_corpus[name].result().rows, sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_corpus(name, on_sample_corpus, sample_dir):
    assert_matches_sql(
        on_sample_corpus[name].result().rows, STATEMENTS[name], sample_dir
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(
    name, on_odd_corpus, odd_dir
):
    assert_matches_expected(name, on_odd_corpus[name].result().rows, odd_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_empty_input_returns_no_rows(name, on_empty_corpus):
    assert on_empty_corpus[name].result().rows.num_rows == 0


@pytest.mark.parametrize("name", EXPECTED)
def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(name, on_odd_corpus):
    plans = on_odd_corpus[name].result().plans
    assert not any(
        node in plans for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", ["line_removals"])
def test_line_dedup_plans_have_no_python_operators(name, on_odd_corpus):
    plans = on_odd_corpus[name].result().plans
    assert not any(
        node in plans for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


@pytest.mark.parametrize("name", ["predicted_languages"])
def test_language_prediction_accuracy_on_held_out_documents(
    name, on_sample_corpus, sample_dir
):
    labels = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    result_pdf = on_sample_corpus[name].result().rows.join(labels, "doc_id").to_pandas()
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.98
    assert result_pdf.score.between(0, 1).all()


@pytest.mark.parametrize("name", ["quality_verdicts"])
def test_quality_verdicts_match_labels(name, on_sample_corpus, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    result_pdf = on_sample_corpus[name].result().rows.join(labels, "doc_id").to_pandas()
    assert not result_pdf.kept[result_pdf.base_failed].any()
    assert (
        result_pdf.kept[(result_pdf.quality == 1) & ~result_pdf.base_failed].mean()
        >= 0.99
    )
    assert result_pdf.kept[result_pdf.quality == 0].mean() <= 0.01
