"""Keyword search over raw messages, with BM25 scores computed entirely from an inverted index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.wire import decode_message
from gustline.operators.columns import with_parsed
from gustline.operators.skew import lookup_join, rebalance_small_scan

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

_MESSAGE_COLUMNS = ["feed_id", "msg_offset", "sent_at", "n_words"]

# Sentinel indexed for every message with tokens, for corpus statistics. It is never a real token.
_WILDCARD = ""


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters, decimal digits and underscores."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}_]+"), 0), F.lower
    )


def build_inverted_index(messages: DataFrame) -> DataFrame:
    """Return one row per `word` and message containing it, with its `count`. No JSON is parsed."""
    tokenized = with_parsed(
        rebalance_small_scan(messages), "words", tokenize(decode_message("msg_value"))
    )
    tokenized = tokenized.withColumn("n_words", F.size("words").cast("bigint")).filter(
        "n_words > 0"
    )
    tokens = tokenized.select(
        *_MESSAGE_COLUMNS, F.explode(F.array_append("words", _WILDCARD)).alias("word")
    )
    return tokens.groupBy("word", *_MESSAGE_COLUMNS).count()


def search(index: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return the messages matching any term of each query, with `n_matched` and a BM25 `score`.

    Only the postings for the query terms and the sentinel are read from the index.
    """
    query_array = F.lit(sorted(set(queries))).cast("array<string>")
    query_rows = index.sparkSession.range(1).select(
        F.explode(query_array).alias("search")
    )
    terms = query_rows.select(
        "search", F.explode(F.array_distinct(tokenize("search"))).alias("word")
    )
    postings = index.filter(F.col("word").isin([term.word for term in terms.collect()]))
    corpus = index.filter(F.col("word") == _WILDCARD)
    n_messages, avg_doc_length = corpus.select(F.count("*"), F.avg("n_words")).first()

    doc_freq = F.count("*")
    idf = F.log1p((n_messages - doc_freq + 0.5) / (doc_freq + 0.5))
    with_idf = lookup_join(
        postings, postings.groupBy("word").agg(idf.alias("rarity")), ["word"]
    )
    saturation = _K1 * (1 - _B + _B * F.col("n_words") / avg_doc_length)
    score = F.col("rarity") * (_K1 + 1) * F.col("count") / (F.col("count") + saturation)
    matches = with_idf.join(F.broadcast(terms), "word").groupBy(
        "search", *_MESSAGE_COLUMNS
    )
    return matches.agg(
        F.count("*").cast("int").alias("n_matched"), F.sum(score).alias("score")
    )
