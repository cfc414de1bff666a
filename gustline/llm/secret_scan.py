"""Detect credentials and distinguish leaks from examples by how widely they occur.

Regex patterns find candidates, then distinct repositories and owners are counted per value hash
across the corpus. A value shared by many owners is assumed to come from documentation, while a
random-looking value with only one or two owners is probably real. Raw values are never emitted.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gustline.llm.documents import sliced_udf, sanitize_text
from gustline.operators.skew import lookup_join
from gustline.session import materialize_as_parquet


class Detector(NamedTuple):
    """A credential pattern valid in both RE2 and Python. Its last group, if any, is the value.

    Matches are leftmost and non-overlapping; values shorter than `min_length` are dropped.
    All detectors' findings are reported. Summaries also count the `certain` ones by kind.
    """

    kind: str
    pattern: str
    min_length: int = 1
    certain: bool = False


# Documented formats of common credentials.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector(
        "vendor", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}"
    ),
    Detector("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    Detector("bearer", r"\bBearer +([\w.~+/-]{20,}=*)"),
    Detector("url", r"://[^\s/:@]+:([^\s/:@]{6,})@"),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([\w+/][\w+/=\s]*[\w+/=])"
    ),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|your[_-]|x{6}|123456|password", re.I
)
_MIN_ENTROPY_BITS = 2.5

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "detector": pa.int32(),
            "end": pa.int32(),
            "value_hash": pa.string(),
            "random": pa.bool_(),
            "match_start": pa.int32(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    max_owners: int = 2,
    max_repositories: int = 100,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return `doc_id` and `findings` for every row, with findings sorted by start, then detector.

    Each finding has `kind`, the value's `start` and exclusive `end` in code points, its SHA-256
    as `value_hash`, its `n_repositories` and `n_owners` counts, and a `verdict`:

    - `example`: has more than `max_owners` owners, or has multiple owners and appears in more than
      `max_repositories` repositories. A value with a single owner is never an example.
    - `placeholder`: not an example, but too predictable to be a generated credential.
    - `live`: not an example, and looks random.

    `match_start` is the offset of the full match, such as the variable name in an assignment.

    Repositories are scoped by owner. A null owner or repository counts as one additional distinct
    value, and duplicate rows don't affect the counts. Null or empty text has no findings.
    """
    scan_udf = sliced_udf(
        partial(_find_candidates, detectors),
        from_arrow_type(_CANDIDATES_TYPE).simpleString(),
    )
    scanned_df = materialize_as_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            repository.alias("repository"),
            owner.alias("owner"),
            scan_udf(sanitize_text()).alias("candidates"),
        )
    )
    candidates_df = scanned_df.select(
        "row", "doc_id", "repository", "owner", F.inline("candidates")
    )
    is_common = (F.col("n_owners") > max_owners) | (
        F.col("n_repositories") > max_repositories
    )
    is_example = is_common & (F.col("n_owners") > 1)
    classified_df = lookup_join(
        candidates_df, count_repositories_and_owners(candidates_df), ["value_hash"]
    ).withColumns(
        {
            "kind": F.lit([detector.kind for detector in detectors])[F.col("detector")],
            "verdict": F.when(is_example, "example")
            .when(F.col("random"), "live")
            .otherwise("placeholder"),
        }
    )
    fields = (
        "end",
        "kind",
        "value_hash",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    collected = F.collect_list(F.struct("start", "detector", *fields))
    findings = F.transform(
        F.sort_array(collected), lambda finding: finding.dropFields("detector")
    )
    findings_df = (
        classified_df.groupBy("row", "doc_id")
        .agg(findings.alias("findings"))
        .drop("row")
    )
    clean_df = scanned_df.where(F.size("candidates") == 0).select(
        "doc_id", F.array().alias("findings")
    )
    return findings_df.unionByName(clean_df)


def count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Return `n_repositories` and `n_owners` for each `value_hash`.

    Each step partially aggregates before its shuffle, so very common values don't cause skew.
    """
    distinct_df = candidates_df.select("value_hash", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("value_hash", "owner").count()
    return per_owner_df.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _find_candidates(detectors: Sequence[Detector], texts: pa.Array) -> pa.Array:
    """Prefilter texts with RE2, then extract offsets from the few that match with Python's `re`."""
    candidates = [[] for _ in range(len(texts))]
    for index, detector in enumerate(detectors):
        pattern = re.compile(detector.pattern, re.ASCII)
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
            for match in pattern.finditer(texts[row].as_py()):
                value = match[pattern.groups]
                if len(value) >= detector.min_length:
                    start, end = match.span(pattern.groups)
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    is_random = _looks_random(value)
                    candidates[row].append(
                        (start, index, end, digest, is_random, match.start())
                    )
    return pa.array(candidates, _CANDIDATES_TYPE)


def _looks_random(value: str) -> bool:
    """Check for high entropy, mixed character classes or all caps, and no placeholder pattern."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(frequency * math.log2(frequency) for frequency in frequencies)
    n_classes = sum(
        any(map(check, value)) for check in (str.islower, str.isupper, str.isdigit)
    )
    valid_chars = n_classes > 1 or value.isupper()
    return (
        entropy >= _MIN_ENTROPY_BITS
        and valid_chars
        and not _PLACEHOLDER_PATTERN.search(value)
    )
