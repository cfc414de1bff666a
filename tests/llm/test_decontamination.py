import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import wu_manber
from gustline.llm.arrays import TextBatch, WordBatch
from gustline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import ITEMS_SCHEMA, make_docs_df, make_text
from tests.support.comparison import assert_rows_equal
from tests.support.tables import create_df, physical_plan

# The last two words share a length, prefix and suffix, so their hashes collide.
WORDS = st.sampled_from(["a", "é", "aaaaaaaa1aaaaaaaa", "aaaaaaaa2aaaaaaaa"])


@settings(max_examples=150)
@given(st.data(), st.integers(1, 5), st.lists(st.lists(WORDS, max_size=20), min_size=1))
def test_search_matches_brute_force(data, width, parts):
    texts = [part * 12 for part in parts]
    patterns = data.draw(st.lists(st.tuples(*[WORDS] * width), min_size=1, unique=True))
    words = WordBatch(TextBatch(pa.array(map(" ".join, texts))))
    matches = wu_manber.WuManber(pa.array(map(" ".join, patterns)), width).search(words)
    assert sorted(zip(*matches)) == [
        (doc_start + offset, patterns.index(ngram))
        for doc_start, text in zip(words.bounds, texts)
        for offset, ngram in enumerate(brute_force.windows(text, width))
        if ngram in patterns
    ]


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    matcher = wu_manber.WuManber(pa.array(make_text(n, 10) for n in range(50)), 10)
    visited, original_slots = [], matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda hashes, positions: visited.extend(positions)
        or original_slots(hashes, positions),
    )
    starts, _ = matcher.search(
        WordBatch(TextBatch(pa.array([make_text("clean", 20_000)])))
    )
    assert len(starts) == 0 and len(visited) < 20_000 / 6


@pytest.mark.parametrize("pass_bytes", [2**20, 100])
def test_hits_merge_into_spans_regardless_of_pass_count(spark, pass_bytes):
    items = [
        (10, "one two three four"),
        (9, "THREE, four; five"),
        (None, "six"),
        (7, "Étude"),
    ]
    docs = [
        (1, "Zero one_two-three four five. And six"),
        (2, "one two three"),
        (3, "étude two"),
    ]
    result_df = find_contamination(
        make_docs_df(spark, docs), create_df(spark, ITEMS_SCHEMA, items), 3, pass_bytes
    )
    assert_rows_equal(
        result_df,
        [
            (1, 8, 6, [{"start": 1, "end": 6}, {"start": 7, "end": 8}], [9, 10]),
            (2, 3, 3, [{"start": 0, "end": 3}], [10]),
            (3, 2, 0, [], []),
        ],
    )


def test_drop_contaminated_avoids_shuffle_and_is_noop_for_empty_benchmark(spark):
    rows = [(1, "a quiz", "own"), (None, "clean", "own"), (2, None, None)]
    docs_df = create_df(spark, "doc_id bigint, text string, found string", rows)
    clean_df = drop_contaminated(docs_df, create_df(spark, ITEMS_SCHEMA, [(1, "Quiz")]))
    assert "Exchange" not in physical_plan(clean_df)
    assert_rows_equal(clean_df, rows[1:])
    assert_rows_equal(
        drop_contaminated(docs_df, create_df(spark, ITEMS_SCHEMA, [])), rows
    )
