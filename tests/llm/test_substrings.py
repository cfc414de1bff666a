import random

import pyarrow as pa
import pytest

from gustline.llm import kmers, substrings
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_text
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.tables import create_df, physical_plan


@pytest.mark.parametrize(
    ("width", "alphabet"), [(1, "abcdefghijkl"), (7, "ab"), (12, "aaab")]
)
def test_overlapping_repeats_match_brute_force(as_if_large, width, alphabet):
    rng = random.Random(width)
    docs = [
        (n // 2, " ".join(rng.choices(alphabet, k=rng.randint(0, 70))))
        for n in range(80)
    ]
    deduplicated_df = substrings.remove_repeated_passages(
        make_docs_df(as_if_large, docs), width
    )
    actual = [
        (doc_id, text.split())
        for doc_id, text in collect_rows(deduplicated_df.select("doc_id", "text"))
    ]
    expected_words = brute_force.deduplicated_words(docs, width)
    assert sorted(actual) == sorted(zip((doc_id for doc_id, _ in docs), expected_words))


def test_shared_passage_compacts_into_one_unitig_and_splits_at_branch(spark):
    words = [f"w{n}" for n in range(300)]
    docs = [(1, " ".join(["x", *words])), (2, " ".join(["y", *words, "z"]))]

    def build_unitig_spans(rows):
        occurrences = substrings.find_edge_occurrences(make_docs_df(spark, rows), 10)
        return substrings.build_unitigs(occurrences, 10).select(
            "doc_id", "start", "n_words"
        )

    assert_rows_equal(build_unitig_spans(docs), [(1, 1, 300)])
    assert_rows_equal(
        build_unitig_spans([*docs, (3, " ".join(words[:100]))]),
        [(1, 1, 100), (1, 92, 209)],
    )


def test_passage_removal_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "a b c", "own"),
        (2, " x\t\ty a\nb  c\n\nz ", "own"),
        (0, "b c. b c. b c.", None),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, anchor string", rows)
    assert_rows_equal(
        substrings.remove_repeated_passages(docs_df, min_words=3),
        [
            (*rows[0], 0, []),
            (2, " x\t\ty z ", "own", 3, [{"start": 2, "end": 5}]),
            (*rows[2], 0, []),
        ],
    )


def test_span_with_mismatched_digest_is_not_removed():
    span = {"start": 1, "n_words": 2}
    ((digest,),) = kmers.span_digests(
        pa.array(["x a b"]), pa.array([[span]])
    ).to_pylist()
    candidate_spans = pa.array([[span | {"digest": digest}]] * 2)
    result = kmers.cut_verified(pa.array(["y a\tb z", "y a c z"]), candidate_spans)
    assert result.field("text").to_pylist() == ["y z", "y a c z"]


def test_texts_are_shuffled_once(as_if_large, tmp_path):
    docs = [(1, make_text(1, 90)), (2, f"{make_text(1, 70)} {make_text(2, 20)}")]
    make_docs_df(as_if_large, docs).write.parquet(f"{tmp_path}/docs")
    deduplicated_df = substrings.remove_repeated_passages(
        as_if_large.read.parquet(f"{tmp_path}/docs")
    )
    assert sorted(row.n_removed for row in deduplicated_df.collect()) == [0, 70]
    final_plan, _ = physical_plan(deduplicated_df).split("Initial Plan")
    assert final_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_duplicate_rows_do_not_fan_out(spark):
    docs = [(1, make_text(1, 60)), (2, f"{make_text(1, 55)} end")] * 3_000
    deduplicated_df = substrings.remove_repeated_passages(make_docs_df(spark, docs))
    assert_rows_equal(
        deduplicated_df.groupBy("doc_id", "n_removed").count(),
        [(1, 0, 3_000), (2, 55, 3_000)],
    )
