import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from gustline.llm import lines, queries, sql
from gustline.llm.suffix_array import build_suffix_array, with_interval, with_lcp
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, sort_by_precedence, write_corpus
from tests.support.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.tables import create_df


def test_suffix_array_is_sorted_with_correct_lcps_and_intervals(as_if_large):
    rng = random.Random(1)
    sequences = [rng.choices([0, 0, 5], k=rng.randint(1, 14)) for _ in range(30)]
    sequences += [*sequences[:5], [0] * 15]
    elements = [
        (sequence_id, position, symbol, len(sequence) - position)
        for sequence_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    elements_df = create_df(
        as_if_large, "sequence int, position int, symbol bigint, n_left int", elements
    )
    suffix_array_df = with_interval(with_lcp(build_suffix_array(elements_df)), 2)
    ranks, sequence_ids, positions, lcps, intervals = zip(
        *collect_rows(
            suffix_array_df.select("rank", "sequence", "position", "lcp", "interval")
        )
    )
    suffixes = [
        sequences[sequence_id][position:]
        for sequence_id, position in zip(sequence_ids, positions)
    ]
    assert len(set(ranks)) == len(elements) and suffixes == sorted(suffixes)
    assert list(lcps) == [0, *(len(commonprefix(pair)) for pair in pairwise(suffixes))]
    interval_starts = [rank for rank, lcp in zip(ranks, lcps) if lcp < 2]
    assert list(intervals) == [
        max(start for start in interval_starts if start <= rank) for rank in ranks
    ]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_dedup_matches_brute_force_on_overlapping_repeats(as_if_large, min_lines):
    rng = random.Random(min_lines)

    def generate_text():
        choices = [*"aabcd", "a\r", "", " ", str(rng.random())]
        return "\n".join(rng.choices(choices, k=rng.randint(0, 14)))

    docs = sort_by_precedence((i // 2, generate_text()) for i in range(80))
    deduplicated_df = lines.remove_repeated_lines(
        make_docs_df(as_if_large, docs), min_lines
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_removed_lines", "text"),
        brute_force.deduplicated_lines(docs, min_lines),
    )


def test_repeated_runs_report_full_length_and_source(spark):
    docs_df = make_docs_df(spark, [(1, "x\na\nb\nc\ny"), (2, "a\n\nb\nc\nz\nx")])
    multi_line_runs = [(2, 0, 4, 3, 1, 1), (2, 2, 4, 2, 1, 2)]
    single_line_runs = [(2, 3, 4, 1, 1, 3), (2, 5, 6, 1, 1, 0)]
    assert_rows_equal(
        lines.find_repeated_runs(docs_df).drop("text_hash"),
        [*multi_line_runs, *single_line_runs],
    )
    assert_rows_equal(
        lines.find_repeated_runs(docs_df, min_lines=2).drop("text_hash"),
        multi_line_runs,
    )


def test_removes_single_duplicate_lines_and_keeps_blank_lines_outside_runs(
    spark, tmp_path
):
    cases = [
        ("a\n\nb\nc", 0, "a\n\nb\nc"),
        ("x\na\ny", 1, "x\ny"),
        ("b", 1, ""),
        ("z\nw\nz", 1, "z\nw"),
        ("a\n\nb", 3, ""),
        ("c\n \na", 2, " "),
    ]
    data_dir = write_corpus(
        tmp_path, [(n, case[0]) for n, case in enumerate(cases)], []
    )
    result_table = queries.line_removals(spark, data_dir).toArrow()
    assert_rows_equal(result_table, [(n, *case[1:]) for n, case in enumerate(cases)])
    assert_matches_sql(result_table, sql.LINE_REMOVALS_SQL, data_dir)
