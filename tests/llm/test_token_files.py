import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm import vbyte
from gustline.llm.memo import WordCache
from gustline.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from gustline.llm.token_files import read_token_files, write_token_files
from gustline.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import make_docs_df, make_text
from tests.support.comparison import assert_rows_equal

FRAGMENTS = [*" \t\n\v\f\r\x1c\x85 ́'sAΣİ1!😀", "<|endoftext|>", "word"]


@settings(max_examples=100)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([0, 255, 256, 2**16, 2**24 - 1])
    )
)
def test_vbyte_round_trips_with_minimal_data_bytes(values):
    control, data = vbyte.pack(np.array(values, np.uint32))
    assert vbyte.unpack(control, data, len(values)).tolist() == values
    assert len(data) == sum(max((value.bit_length() + 7) // 8, 1) for value in values)


def test_vbyte_control_and_data_layout():
    control, data = vbyte.pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == list(range(1, 12))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return DocumentTokenizer(path, end_id=1), Tokenizer.from_file(path)


@settings(max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_batch_encoding_matches_reference_tokenizer(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    ids, lengths = tokenizer.encode(pa.array(texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_computes_each_word_once_until_full():
    cache = WordCache(n_slots=1_000, n_bytes=20)
    computed_words = []

    def cached_upper(*words):
        array = pa.array(words, pa.large_binary())
        return cache.map(
            array,
            lambda misses: computed_words.extend(misses)
            or list(map(bytes.upper, misses)),
        )

    for words in ([b"a", b"bb", b"a"], [b"bb", b""], [b"a", b"too long"], [b"a"]):
        assert cached_upper(*words).to_pylist() == list(map(bytes.upper, words))
    assert computed_words == [b"a", b"bb", b"", b"too long", b"a"]


@settings(max_examples=50)
@given(st.lists(st.lists(st.text("ab", max_size=20).map(str.encode))))
def test_word_cache_handles_slot_collisions(batches):
    cache = WordCache(n_slots=16)
    for words in batches:
        actual = cache.map(
            pa.array(words, pa.large_binary()), lambda misses: [w * 2 for w in misses]
        )
        assert actual.to_pylist() == [word * 2 for word in words]


def test_shards_round_trip_in_order_and_corruption_is_detected(as_if_large, tmp_path):
    output_dir = tmp_path / "with space"
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    docs = [(doc_id, make_text(doc_id, 40)) for doc_id in range(120)]
    write_token_files(
        make_docs_df(as_if_large, docs), str(output_dir), path, end_id=70_000
    )
    reference = Tokenizer.from_file(path)
    ids = [[*reference.encode(text).ids, 70_000] for _, text in docs]

    token_counts = Counter(token for tokens in ids for token in tokens)
    ids_by_rank = json.loads((output_dir / "manifest.json").read_text())["ids_by_rank"]
    assert ids_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    shards = sorted(output_dir.glob("shards/*.bin"))
    assert (
        len(shards) > 1
        and sum(shard.stat().st_size for shard in shards) < 1.5 * token_counts.total()
    )

    # Simulate an orphan file left by a lost task.
    (output_dir / "shards" / "000000-lost.bin").write_bytes(shards[0].read_bytes()[:99])
    offsets = accumulate(map(len, ids), initial=0)
    assert_rows_equal(
        read_token_files(as_if_large, str(output_dir)),
        [
            (n, next(offsets), len(tokens), np.array(tokens, "<u4").tobytes())
            for n, tokens in enumerate(ids)
        ],
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            make_docs_df(as_if_large, docs), str(output_dir), path, end_id=1
        )
    shards[0].write_bytes(shards[0].read_bytes()[::-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(as_if_large, str(output_dir)).count()


def test_heavily_duplicated_row_spans_multiple_shards(as_if_large, tmp_path):
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    text = make_text("same", 5)
    n_copies = 90
    write_token_files(
        make_docs_df(as_if_large, [(7, text)] * n_copies), str(tmp_path), path, 1
    )
    ids = np.array([*Tokenizer.from_file(path).encode(text).ids, 1], "<u4")
    assert len(list(tmp_path.glob("shards/*.bin"))) > 1
    assert_rows_equal(
        read_token_files(as_if_large, str(tmp_path)),
        [(7, n * len(ids), len(ids), ids.tobytes()) for n in range(n_copies)],
    )
