"""Secret scanning tests. All credentials in this file are fake and grant no access."""

from pyspark.sql import functions as F

from gustline.llm.queries import secret_findings
from gustline.llm.secret_scan import scan_secrets
from tests.llm.brute_force import sha256
from tests.llm.corpora import write_corpus
from tests.support.comparison import assert_rows_equal, collect_records
from tests.support.tables import create_df

SCHEMA = "doc_id bigint, owner string, repository string, text string"
RANDOM_TOKEN = "q7Zk2Vb9Xw4Lm1Rt8Hn5Jc3D"
HEX_TOKEN = "9f3a7c1e5b8d2046" * 2


def scan_for_findings(spark, rows, **thresholds):
    scanned_df = scan_secrets(
        create_df(spark, SCHEMA, rows),
        F.col("repository"),
        F.col("owner"),
        **thresholds,
    )
    return scanned_df.select("doc_id", F.inline("findings"))


def test_detects_each_secret_kind_with_code_point_offsets(spark):
    cases = {
        f"é😀 PassWord : '{RANDOM_TOKEN}'": [("assign", RANDOM_TOKEN)],
        f'"api_key":"{HEX_TOKEN}"': [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
        "xAKIA" + "Q7" * 8 + " AKIA" + "Q" * 15: [("access", "AKIA" + "Q7" * 8)],
        f"use ghp_{RANDOM_TOKEN}.": [("vendor", f"ghp_{RANDOM_TOKEN}")],
        f"(eyJ{RANDOM_TOKEN}.eyJ{RANDOM_TOKEN}.{RANDOM_TOKEN})": [
            ("jwt", f"eyJ{RANDOM_TOKEN}.eyJ{RANDOM_TOKEN}.{RANDOM_TOKEN}")
        ],
        f"Bearer {RANDOM_TOKEN}==": [("bearer", f"{RANDOM_TOKEN}==")],
        f"db://admin:{RANDOM_TOKEN}@host.example": [("url", RANDOM_TOKEN)],
        f"-----BEGIN PRIVATE KEY-----\n{RANDOM_TOKEN}\n-----END": [
            ("private_key", RANDOM_TOKEN)
        ],
        f"secret=short {HEX_TOKEN[:23]} token=token = {RANDOM_TOKEN} to\u212aen={RANDOM_TOKEN}": [],
    }
    texts = list(cases)
    findings_by_text = {text: [] for text in texts}
    rows = [(doc_id, "owner", "repository", text) for doc_id, text in enumerate(texts)]
    for row in collect_records(scan_for_findings(spark, rows)):
        text = texts[row["doc_id"]]
        findings_by_text[text].append((row["kind"], text[row["start"] : row["end"]]))
    assert findings_by_text == cases


def test_assignment_spans_start_at_key_name_and_sort_by_offset(spark, tmp_path):
    docs = [
        (1, f'é😀 Token = "{HEX_TOKEN}"'),
        (2, f"{HEX_TOKEN}api_key={RANDOM_TOKEN}"),
        (3, f"Bearer secret{'x' * 20} passwd:{RANDOM_TOKEN}"),
        (4, f"db://token:'{RANDOM_TOKEN}@host.example"),
    ]
    findings_df = secret_findings(spark, write_corpus(tmp_path, docs, []))
    assert_rows_equal(
        findings_df.select("doc_id", "base_sha256", "spans"),
        [
            (1, sha256("assign:3:44,hex:12:44"), "assign:3:44,hex:12:44"),
            (2, sha256("hex:0:33,assign:32:64"), "hex:0:33,assign:32:64"),
            (3, sha256("assign:34:65"), "bearer:7:33,assign:34:65"),
            (4, sha256("assign:5:36"), "assign:5:36,url:11:36"),
        ],
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    single_owner_secret = f"token={RANDOM_TOKEN}"
    shared_secret = f"token={RANDOM_TOKEN[::-1]}"
    rows = [
        *[(1, "ann", "site", single_owner_secret)] * 5,
        (2, "ann", "tools", single_owner_secret),
        *((3, owner, "demo", shared_secret) for owner in ("ann", "bo", None)),
        (4, None, None, "password=changeme"),
    ]
    grouped_findings = scan_for_findings(spark, rows).groupBy(
        "doc_id", "n_repositories", "n_owners", "verdict"
    )
    assert_rows_equal(
        grouped_findings.count(),
        [
            (1, 2, 1, "live", 5),
            (2, 2, 1, "live", 1),
            (3, 3, 3, "example", 3),
            (4, 1, 1, "placeholder", 1),
        ],
    )


def test_reports_all_findings_and_example_verdict_requires_multiple_owners(spark):
    fork_rows = [(1, "ann", f"fork {n}", f"ghp_{RANDOM_TOKEN}") for n in range(4)]
    rows = [
        *fork_rows,
        (2, "bo", "app", f"ghp_{RANDOM_TOKEN[::-1]}"),
        (3, "bo", "app", "ghp_" + "x" * 24),
    ]
    rows += [
        (4, owner, repository, f"Bearer {RANDOM_TOKEN}")
        for owner in ("ann", "bo")
        for repository in "ab"
    ]
    assert_rows_equal(
        scan_for_findings(spark, rows, max_repositories=3)
        .groupBy("doc_id", "verdict")
        .count(),
        [(1, "live", 4), (2, "live", 1), (3, "placeholder", 1), (4, "example", 4)],
    )
