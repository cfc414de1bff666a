"""One job per operator, each reading a data directory and returning per-document results.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`) and
`benchmark.parquet` (`item_id`, `text`). Tokenizer files are loaded from `TOKENIZER_DIR` unless an
explicit path is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.decontamination import find_contamination
from gustline.llm.documents import WORD_PATTERN
from gustline.llm.language import identify_language, train_language_model
from gustline.llm.lines import remove_repeated_lines
from gustline.llm.piece_coding import PieceCodec
from gustline.llm.quality import MAX_REPEATED_PERCENT, MIN_WORDS, evaluate_quality
from gustline.llm.secret_scan import DETECTORS, scan_secrets
from gustline.llm.simhash import find_near_duplicate_groups
from gustline.llm.substrings import remove_repeated_passages
from gustline.llm.token_counts import count_tokens
from gustline.llm.token_files import read_token_files, write_token_files
from gustline.operators.skew import repartition_across_cores
from gustline.session import output_folder
from gustline.sources.files import Folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across cores if there are only a few small files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) >= n_cores:
        return docs
    n_bytes = Folder(spark, data_dir).size_of("documents.parquet")
    return (
        repartition_across_cores(docs)
        if 2 * n_bytes < n_cores * _ROW_GROUP_BYTES
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, base-rule failure flag and full cascade result."""
    signal_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(
        read_documents(spark, data_dir), report=signal_names
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return evaluated_df.select(
        "doc_id", *signal_names, base_failed.alias("base_failed"), "kept"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts by kind and verdict.

    Spans of base kinds cover the full match, so an assignment starts at the variable name. Other
    spans cover only the value. Each document is treated as a repository owned by its source.
    """
    findings_df = scan_secrets(
        read_documents(spark, data_dir), F.col("doc_id"), F.col("source")
    )
    kinds = F.lit([detector.kind for detector in DETECTORS])
    base_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = F.when(kind.isin(base_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        text = F.concat_ws(":", kind, start, finding["end"])
        return F.struct(start, F.array_position(kinds, kind), text.alias("text"))

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["text"], ","
        )

    return findings_df.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words; return word counts and a hash of the remaining words."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduped_df = remove_repeated_passages(docs, min_words=50)
    words_df = deduped_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return words_df.select(
        "doc_id",
        (F.coalesce(F.array_size("words"), F.lit(0)) + F.col("n_removed")).alias(
            "n_words"
        ),
        "n_removed",
        F.sha2(F.concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's pre-token and SentencePiece token counts."""
    docs = read_documents(spark, data_dir)
    counts_df = count_tokens(docs, model_path or get_tokenizer_path(PIECE_MODEL_FILE))
    return counts_df.select("doc_id", "n_pre_tokens", "n_tokens")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token files and read back each document's offset, length and checksum."""
    folder = output_folder(spark, out_dir)
    tokenizer_path = tokenizer_path or get_tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_files(read_documents(spark, data_dir), folder, tokenizer_path, end_id=1)
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a hash of the matched item ids."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    contamination_df = find_contamination(docs, benchmark, window_words=10)
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training.

    Rows with a null id are in neither split: they are not used for training and `held_out` is null.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = PieceCodec(spark, model_path or get_tokenizer_path(PIECE_MODEL_FILE))
    return codec.encode_and_verify(read_documents(spark, data_dir))


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines and line sequences removed."""
    deduped_df = remove_repeated_lines(read_documents(spark, data_dir), min_lines=1)
    return deduped_df.select("doc_id", "n_removed_lines", "text")
