"""Flatten nested JSON whose schema is not known in advance.

Nested keys are joined with `_`. Objects in a list are flattened under the list's key, and any other
element uses that key plus a trailing `_`. Empty lists and objects produce no key. When keys
collide, the last value in document order is kept, even if it is null.

Spark's schemaless `variant` type does not preserve document order, so each document is traversed in
Python, on Arrow batches. Data with a known schema can be flattened in the JVM: see
`gustline.operators.nested`.
"""

import json
from collections.abc import Iterator
from itertools import repeat
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SEPARATOR = "_"

_MEMBERS_TYPE = pa.list_(
    pa.struct({"flat_key": pa.string(), "kind": pa.string(), "text": pa.string()})
)


def flat_members(document: Column | str) -> Column:
    """Flatten a JSON object into an array of (`flat_key`, `kind`, `text`); null for other input.

    `kind` is string, number, boolean, null or list. `text` is the unescaped value for strings,
    null for nulls, and compact JSON for the other kinds.
    """

    @F.arrow_udf(from_arrow_type(_MEMBERS_TYPE))
    def extract_members(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(_to_typed_members, _parse_objects(documents)), _MEMBERS_TYPE
        )

    return extract_members(document)


def flatten_to_json(document: Column | str, tag_key: str, tag: Column | str) -> Column:
    """Flatten a JSON object into a JSON string, setting the top-level member `tag_key` to `tag`."""

    @F.arrow_udf("string")
    def flatten_and_tag(documents: pa.Array, tags: pa.Array) -> pa.Array:
        pairs = zip(_parse_objects(documents), tags.to_pylist())
        return pa.array(
            [_serialize_flat_json(members, tag_key, value) for members, value in pairs],
            pa.string(),
        )

    return flatten_and_tag(document, tag)


# Objects are parsed as tuples of pairs to preserve duplicate keys. Numbers are kept as their
# original bytes to distinguish 1.0 from 1.
_JSON_TYPE_NAMES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    list: "list",
}


def _parse_objects(documents: pa.Array) -> Iterator[tuple | None]:
    """Yield each document's members, or None if it is not a complete JSON object."""
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )
    for text in documents.to_pylist():
        try:
            value = decoder.decode(text or "")
        except (ValueError, RecursionError):
            value = None
        yield value if type(value) is tuple else None


def _reject_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


def _flatten_members(members: tuple) -> dict:
    """Map each flattened key to its last value, using a stack to avoid the recursion limit."""
    leaves = {}
    stack = [("", iter(members), False)]
    while stack:
        prefix, remaining, in_list = stack[-1]
        for name, value in remaining:
            key = prefix + name
            if type(value) is tuple:
                stack.append((key and key + SEPARATOR, iter(value), False))
                break
            if in_list:
                leaves[key + SEPARATOR] = value
            elif type(value) is list:
                stack.append((key, zip(repeat(""), value), True))
                break
            else:
                leaves[key] = value
        else:
            stack.pop()
    return leaves


def _to_compact_json(value: object) -> str:
    if type(value) is bytes:
        return value.decode()
    if type(value) is str:
        return encode_basestring(value)
    if type(value) in (list, tuple):
        return "".join(map(_to_compact_json, _iter_json_tokens(value)))
    return json.dumps(value)


def _iter_json_tokens(container: list | tuple) -> Iterator[object]:
    """Yield the scalars and punctuation (as bytes) of an arbitrarily nested list or object."""
    stack = [container]
    while stack:
        value = stack.pop()
        if type(value) is list:
            tokens = [token for element in value for token in (b",", element)]
            stack += reversed([b"[", *tokens[1:], b"]"])
        elif type(value) is tuple:
            tokens = [
                token for name, item in value for token in (b",", name, b":", item)
            ]
            stack += reversed([b"{", *tokens[1:], b"}"])
        else:
            yield value


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_text(value: object) -> str | bytes | None:
    if value is None or type(value) is bytes:
        return value
    return _replace_lone_surrogates(
        value if type(value) is str else _to_compact_json(value)
    )


def _to_typed_members(members: tuple | None) -> list[tuple] | None:
    if members is None:
        return None
    leaves = _flatten_members(members).items()
    return [
        (_replace_lone_surrogates(key), _JSON_TYPE_NAMES[type(value)], _as_text(value))
        for key, value in leaves
    ]


def _serialize_flat_json(
    members: tuple | None, tag_key: str, tag: str | None
) -> str | None:
    if members is None:
        return None
    tagged = (*(member for member in members if member[0] != tag_key), (tag_key, tag))
    entries = [
        f"{encode_basestring(key)}:{_to_compact_json(value)}"
        for key, value in _flatten_members(tagged).items()
    ]
    return _replace_lone_surrogates("{" + ",".join(entries) + "}")
