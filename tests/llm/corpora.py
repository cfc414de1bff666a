"""Synthetic test documents as (id, text) pairs. The embedded credential is fake."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_digest

from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
ITEMS_SCHEMA = "item_id bigint, text string"

_SYLLABLES = {
    "xx": "ka to mi ru sen da lo ne vi ba".split(),
    "yy": "sch ö eu gr üp fy zw éq".split(),
}


def make_text(seed: object, n_words: int, lang: str = "xx") -> str:
    """Generate seeded random text. In practice, different seeds share no word 5-grams."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=3)) for _ in range(n_words))


def make_page(*seeds: object, lang: str = "xx") -> str:
    """Generate one 30-word line per seed."""
    return "\n".join(make_text(seed, 30, lang) for seed in seeds)


def make_docs_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, docs).repartition(3)


def sort_by_precedence(docs: Iterable[tuple]) -> list[tuple]:
    """Sort documents by id (nulls last), then by Spark's xxhash64 of the text."""

    def sort_key(doc: tuple) -> tuple:
        digest = xxh64_digest((doc[1] or "").encode(), 42)
        return doc[0] is None, doc[0], int.from_bytes(digest, signed=True)

    return sorted(docs, key=sort_key)


def write_corpus(
    data_dir: Path, docs: Sequence[tuple], items: Sequence[tuple], *extra_columns: str
) -> str:
    """Write the documents and benchmark tables, filling `extra_columns` with the string "own"."""

    def to_array(values: Iterable, data_type: pa.DataType = pa.string()) -> pa.Array:
        return pa.array(list(values), data_type)

    def build_columns(id_column: str, rows: Sequence[tuple]) -> dict[str, pa.Array]:
        ids = to_array((row[0] for row in rows), pa.int64())
        texts = to_array(row[1] for row in rows)
        return {id_column: ids, "text": texts} | {
            name: to_array(["own"] * len(rows)) for name in extra_columns
        }

    doc_columns = build_columns("doc_id", docs) | {
        "lang": to_array(
            text and ("yy" if "sch" in text else "xx") or None for _, text in docs
        ),
        "source": to_array(
            f"site {n % 3}" if n % 4 else None for n in range(len(docs))
        ),
        "n_chars": to_array(
            (len(text) if text else None for _, text in docs), pa.int64()
        ),
    }
    pq.write_table(
        pa.table(doc_columns), data_dir / "documents.parquet", row_group_size=7
    )
    pq.write_table(
        pa.table(build_columns("item_id", items)), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def read_pairs(data_dir: str, table: str, id_column: str) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[id_column, "text"]
    ).to_pydict()
    return list(zip(*columns.values()))


EDGE_CASE_ITEMS = [
    (2, make_text("quiz", 14)),
    (2, make_text("quiz", 14)),
    (10, make_text("quiz", 10)),
    (3, "Ünïcode, RULES!"),
    (None, make_text("unnamed", 12)),
    (4, None),
    (5, " ?! "),
]
EDGE_CASE_DOCS = [
    (-(2**63), make_page("a", "b", "c")),
    (2**63 - 1, make_page("a", "b", "c")),
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f\n"),
    (4, "One"),
    (5, "12 345 ?!"),
    (6, make_page("d", "a", "b", "e")),
    (6, make_page("d", "a", "b", "e")),
    (6, make_page("f", "g", "h")),
    (None, make_page("f", "g", "i")),
    (None, make_page("j", "k")),
    (None, None),
    (7, make_page("g", "h", "j", "k").replace("\n", "\n\n")),
    (8, make_page("l", "m", lang="yy") + " ünïcode rules, Ünïcode rules"),
    (9, "漢字" * 20_000 + "  \x00\x1c\U0001f600é ́ <|endoftext|> ΟΔΟΣ"),
    (10, make_page(*range(1_500), "b", "c") + " " + make_text("quiz", 12).upper()),
    (11, "la " * 3_000),
    (12, f'{make_text("unnamed", 11)} é Token = "{"0123456789abcdef" * 2}"'),
    (13, make_page("n", "o", lang="yy")),
]

# Output and intermediate column names that could collide with existing input columns.
COLLIDING_COLUMNS = """
    text_hash fingerprint component_id node kept rejected_by n_words findings row start end ids
    n_removed removed_spans n_tokens hits found window words width lang_pred score label part count
    n_removed_lines removed_runs line rank values _0_values _1_joined_doc_id dotted.name""".split()
