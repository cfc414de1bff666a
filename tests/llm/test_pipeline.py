"""Test the pipeline stages on synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from gustline.llm.queries import read_documents
from tests.llm import corpora
from tests.llm.corpora import make_page, make_text
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.crashes import stopping_after_each_write
from tests.support.parallel import run_selected

STAGES = dict(corpus_pipeline.STAGES)

# Ids of the rows each stage drops when run on the full edge-case corpus.
DROPPED_EDGE_CASE_IDS = {
    "quality_rules": [1, 2, 3, 4, 5, 9, 11, None],
    "line_dedup": [1, 2, 3, 2**63 - 1, None],
    "simhash_near_dedup": [2, 3, 6, 2**63 - 1, None],
    "benchmark_decontamination": [8, 10, 12],
    "sentencepiece_encoding": [],
}


def test_pipeline_applies_every_stage_and_resumes_after_crash(spark, tmp_path, bpe):
    texts = {
        1: make_page("a", "b", "c"),
        2: make_text("junk", 40).replace(" ", " ### "),
        3: make_page("d", "b", "c", "e"),
        4: make_page("a", "b", "c"),
        5: make_text("long", 3_000),
        6: make_text("long", 3_001),
        7: f"{make_page('f')} {make_text('quiz', 10)}",
    }
    data_dir = corpora.write_corpus(
        tmp_path, list(texts.items()), [(1, make_text("quiz", 20))]
    )
    output_dir = f"{tmp_path}/out"
    with stopping_after_each_write(lambda path: True), pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    result_df = corpus_pipeline.run(spark, data_dir, output_dir)

    expected_texts = {1: texts[1], 3: make_page("d", "e"), 5: texts[5]}
    expected_ids_per_stage = [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 7],
        list(expected_texts),
    ]
    for name, ids in zip(STAGES, expected_ids_per_stage):
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert_rows_equal(
            stage_df.filter("n_chars = length(text)").select("doc_id"), zip(ids)
        )
    expected_rows = [
        (doc_id, bpe.encode(text), True) for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(result_df.drop("n_tokens"), expected_rows)
    assert len(list((tmp_path / "out").iterdir())) == len(STAGES)


def test_keeps_only_first_occurrence_of_duplicate_lines_and_paragraphs(
    spark, tmp_path, bpe
):
    footer = make_text("footer", 6)
    paragraph = make_text("paragraph", 60)
    texts = {
        1: [make_page("a"), paragraph, make_page("b"), footer],
        2: [make_page("c"), footer, make_page("d")],
        3: [paragraph, make_page("e", "f"), footer],
    }
    docs = [(doc_id, "\n".join(parts)) for doc_id, parts in texts.items()]
    data_dir = corpora.write_corpus(tmp_path, docs, [(1, make_text("quiz", 20))])
    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    expected_docs = [docs[0], (2, make_page("c", "d")), (3, make_page("e", "f"))]
    expected_rows = [(doc_id, bpe.encode(text), True) for doc_id, text in expected_docs]
    assert_rows_equal(result_df.drop("n_tokens"), expected_rows)


def _stage_runs(request, spark, data_dir):
    docs_df = read_documents(spark, data_dir)
    return docs_df, run_selected(
        request, lambda name: STAGES[name](spark, docs_df, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def stages_on_odd(request, spark, tmp_path_factory):
    corpus_args = (
        corpora.EDGE_CASE_DOCS,
        corpora.EDGE_CASE_ITEMS,
        *corpora.COLLIDING_COLUMNS,
    )
    return _stage_runs(
        request,
        spark,
        corpora.write_corpus(tmp_path_factory.mktemp("in"), *corpus_args),
    )


@pytest.fixture(scope="module")
def stages_on_empty(request, spark, tmp_path_factory):
    return _stage_runs(
        request, spark, corpora.write_corpus(tmp_path_factory.mktemp("in"), [], [])
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(name, stages_on_odd):
    docs_df, futures = stages_on_odd
    result_table = futures[name].result()
    dropped_ids = zip(DROPPED_EDGE_CASE_IDS[name])
    assert_rows_equal(
        docs_df.select("doc_id"),
        [*collect_rows(result_table.select(["doc_id"])), *dropped_ids],
    )
    if name != list(STAGES)[-1]:
        assert result_table.column_names == docs_df.columns
        assert set(collect_rows(result_table.select(corpora.COLLIDING_COLUMNS))) == {
            ("own",) * len(corpora.COLLIDING_COLUMNS)
        }


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(name, stages_on_empty):
    _, futures = stages_on_empty
    assert futures[name].result().num_rows == 0
