import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions.flatten import flatten_to_json, flat_members
from tests.support.tables import apply_column_function

CASES = {
    '{"a": {"b": {"c": 1}}}': {"a_b_c": 1},
    '{"w": [{"x": 1, "y": 2}, {"x": 3}]}': {"w_x": 3, "w_y": 2},
    '{"w": [{"x": 1}, {"x": null}]}': {"w_x": None},
    '{"d": [{"w": [{"id": 1}, {"id": 2}]}]}': {"d_w_id": 2},
    '{"t": [1, 2, 3]}': {"t_": 3},
    '{"m": [[1], [2, {"k": []}]]}': {"m_": [2, {"k": []}]},
    '{"t": [{"a": 1}, false]}': {"t_a": 1, "t_": False},
    '{"a": {"b": 1}, "a_b": 2}': {"a_b": 2},
    '{"a_b": 2, "a": {"b": 1}}': {"a_b": 1},
    '{"t": [], "o": {}, "k": 1}': {"k": 1},
    '{"A": 1, "a": 2}': {"A": 1, "a": 2},
    '{"lone": "\\ud800"}': {"lone": "�"},
    "{}": {},
}

NAMES = st.text("ab_", min_size=1, max_size=3)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(NAMES, children, max_size=3),
    max_leaves=8,
)


def flatten_documents(spark, documents, tag="here"):
    def flatten_with_tag(body):
        return flatten_to_json(body, "tag", F.lit(tag).cast("string"))

    return [
        text and json.loads(text)
        for text in apply_column_function(spark, flatten_with_tag, "string", documents)
    ]


def test_flattens_arrays_and_resolves_key_collisions(spark):
    assert flatten_documents(spark, CASES) == [
        expected | {"tag": "here"} for expected in CASES.values()
    ]


def test_tag_overwrites_existing_field_even_when_null(spark):
    assert flatten_documents(spark, ['{"tag": {"inner": 1}}'], tag=None) == [
        {"tag": None}
    ]


def test_malformed_or_non_object_json_returns_null(spark):
    # Synthetic invalid inputs.
    invalid_docs = [
        None,
        "",
        "[{}]",
        "7",
        "null",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": NaN}',
        "{'a': 1}",
    ]
    assert apply_column_function(spark, flat_members, "string", invalid_docs) == [
        None
    ] * len(invalid_docs)


def test_preserves_number_formatting(spark):
    (members,) = apply_column_function(
        spark, flat_members, "string", ['{"a": 1.0, "b": 1, "c": [[1e2, "é"]]}']
    )
    assert [tuple(member.values()) for member in members] == [
        ("a", "number", "1.0"),
        ("b", "number", "1"),
        ("c_", "list", '[1e2,"é"]'),
    ]


def test_handles_deeply_nested_arrays(spark):
    nested_array = "[" * 2_000 + "]" * 2_000
    (members,) = apply_column_function(
        spark, flat_members, "string", [f'{{"a": [{nested_array}]}}']
    )
    assert members == [{"flat_key": "a_", "kind": "list", "text": nested_array}]


@given(st.lists(st.dictionaries(NAMES, VALUES, max_size=4), min_size=20, max_size=40))
def test_wrapping_a_document_only_prefixes_its_keys(spark, documents):
    unwrapped = flatten_documents(spark, map(json.dumps, documents))
    wrapped = flatten_documents(
        spark, (json.dumps({"top": [document]}) for document in documents)
    )
    for inner, outer in zip(unwrapped, wrapped, strict=True):
        assert inner.pop("tag") == outer.pop("tag")
        assert outer == {f"top_{key}": value for key, value in inner.items()}
        assert not any(isinstance(value, dict) for value in outer.values())
