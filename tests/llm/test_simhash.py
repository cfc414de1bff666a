import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from gustline.llm import golay, simhash
from gustline.operators.components import label_components
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_text
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.tables import apply_column_function, create_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value, bits):
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def test_words_map_to_one_or_six_codewords_and_nearest_codewords_cover_codebook():
    near_codewords = golay.find_near_codewords(np.arange(0, 2**23, 5))
    assert set((near_codewords >= 0).sum(axis=1)) == {1, 6}
    assert len(set(near_codewords[:, 0])) == 2**12


@pytest.mark.parametrize("centre", [0, -1, to_signed_int64(0x9E3779B97F4A7C15)])
def test_fingerprints_within_hamming_distance_three_share_bucket_keys(centre):
    neighbors = [
        flip_bits(centre, bits) for n in range(4) for bits in combinations(range(64), n)
    ]
    key_families = zip(
        golay.compute_key_families(np.array([centre])),
        golay.compute_key_families(np.array(neighbors)),
    )
    matches = [
        np.isin(neighbor_keys[:, 0], centre_keys)
        & (neighbor_keys == centre_keys[0, 0]).any(axis=1)
        for centre_keys, neighbor_keys in key_families
    ]
    assert np.any(matches, axis=0).all()


@pytest.mark.parametrize("max_distance", [1, 3])
def test_link_fingerprints_matches_all_pairs_components_with_fewer_edges(
    as_if_large, max_distance
):
    rng = random.Random(1)
    dense_cluster = {
        flip_bits(-7, rng.sample(range(0, 64, 4), rng.randint(0, 5)))
        for _ in range(1_500)
    }
    chain = [to_signed_int64(rng.getrandbits(64))]
    for _ in range(300):
        chain.append(flip_bits(chain[-1], rng.sample(range(64), rng.randint(1, 4))))
    fingerprints = sorted({*dense_cluster, *chain})
    fingerprints_df = create_df(as_if_large, "fingerprint bigint", zip(fingerprints))
    edges = collect_rows(simhash.link_fingerprints(fingerprints_df, max_distance))
    components = label_components(
        np.array([*edges, *zip(fingerprints, fingerprints)]), seed=0
    )
    groups = {frozenset(members) for _, members in components.groupby("label").node}
    assert groups == brute_force.hamming_groups(fingerprints, max_distance)
    assert len(edges) < as_if_large.sparkContext.defaultParallelism * len(fingerprints)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_chunking_preserves_fingerprint(spark, width):
    texts = [None, " ", "One", "Ä  B\vc", "a" + " " * 30 + "b", make_text(1, 200)]
    with patch.object(simhash, "_TEXT_STEP", 9):
        fingerprints = apply_column_function(
            spark, lambda text: simhash.fingerprint(text, width), "string", texts
        )
    assert fingerprints == [
        to_signed_int64(brute_force.simhash(text, width)) for text in texts
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = make_text(1, 3_000)
    short_text = make_text(2, 50)
    null_id_text = make_text(3, 50)
    expected_rows = [
        (2, long_text + " more", "x"),
        (4, short_text, "a"),
        (None, null_id_text, None),
        (8, None, "x"),
    ]
    duplicate_rows = [
        (3, long_text.upper(), "x"),
        (None, long_text, "x"),
        (4, short_text, "b"),
        (9, "", "x"),
        *expected_rows,
    ]
    docs_df = create_df(
        spark,
        "doc_id bigint, text string, fingerprint string",
        [*duplicate_rows, *expected_rows],
    )
    assert_rows_equal(simhash.drop_near_duplicates(docs_df), expected_rows)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        simhash.find_near_duplicate_groups(make_docs_df(spark, []), max_distance=4)
