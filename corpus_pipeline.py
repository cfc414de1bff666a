"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage is written as a Parquet table and read back as the input of the next. Rerunning with the
same `out_dir` resumes the pipeline after the last completed stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.decontamination import drop_contaminated
from gustline.llm.documents import WORD_PATTERN
from gustline.llm.lines import strip_repeated_lines
from gustline.llm.piece_coding import PieceCodec
from gustline.llm.quality import drop_low_quality
from gustline.llm.queries import (
    PIECE_MODEL_FILE,
    read_benchmark,
    read_documents,
    get_tokenizer_path,
)
from gustline.llm.simhash import drop_near_duplicates
from gustline.session import build_session, output_folder
from gustline.sources.files import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence, and recompute `n_chars`.

    Documents with no words left are dropped. Documents with a null id keep all their lines.
    """
    deduped = strip_repeated_lines(docs, min_lines=1).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return deduped.withColumn("n_chars", F.length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir), window_words=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token `ids`, verified by round-trip decoding. Null texts get no ids."""
    return PieceCodec(spark, get_tokenizer_path(PIECE_MODEL_FILE)).encode_and_verify(
        docs
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    tables = Folder(spark, output_folder(spark, out_dir))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not tables.exists(name):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(tables.path_of(staging_dir))
            tables.promote(staging_dir, name)
        docs = spark.read.parquet(tables.path_of(name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="folder for one table per stage; name it again to resume"
    )
    arguments = parser.parse_args()
    with build_session() as spark:
        encoded = run(spark, arguments.data_dir, arguments.out_dir)
        encoded.agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        ).show()


if __name__ == "__main__":
    main()
