"""Queries that run the text operators on the tables in a directory, using ``corpus`` settings."""

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    try_element_at,
)

from reelstats.llm import (
    byte_bpe,
    corpus,
    exact_dedup,
    packing,
    quality,
    simhash,
    toxicity,
)
from reelstats.llm.columns import null_to_empty
from reelstats.llm.corpus import LabelConfig, read_table
from reelstats.llm.main_text import extract_main_text
from reelstats.llm.url_filter import classify_urls
from reelstats.llm.word_encoder import vocabulary_path


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    ranker = quality.fit_to_labels(
        docs, corpus.QUALITY_LABELS.for_training(spark, data_dir)
    )
    return _select_predictions(
        quality.score_quality(docs, ranker), corpus.QUALITY_LABELS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, corpus.TOXICITY_LABELS.for_training(spark, data_dir)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), corpus.TOXICITY_LABELS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the position of each chunk of ``docs``, with a CRC32 checksum of its token ids."""
    checksum = col("ids").alias("ids_crc32")
    return _packed(docs, zlib.crc32).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by ``packing_manifest``, padded with the end-of-document id."""
    return packing.build_sequences(
        _packed(docs), corpus.END_OF_DOCUMENT_ID, corpus.SEQUENCE_TOKENS
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        docs, corpus.SIMHASH_SHINGLE_WORDS, corpus.SIMHASH_RADIUS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id kept by exact deduplication and its text's SHA-256."""
    digest = sha2(null_to_empty("text"), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, corpus.DEDUP_KEEP_POLICY, carry=[digest]
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, and the code points covered."""
    docs = read_table(spark, data_dir, "documents")
    ranks_path = vocabulary_path(corpus.BYTE_VOCABULARY)
    return byte_bpe.encode_texts(docs, ranks_path, decode_again=True).select(
        "doc_id",
        size("tokens.starts").cast("long").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("tokens.ends", lit(-1)), lit(0)).alias("covered_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the rule or alias responsible."""
    return classify_urls(read_table(spark, data_dir, "pages"), corpus.URL_RULES)


def _packed(
    docs: DataFrame, digest_fn: Callable[[bytes], int] | None = None
) -> DataFrame:
    vocab_path = vocabulary_path(corpus.PACKING_VOCABULARY)
    end_id = corpus.END_OF_DOCUMENT_ID
    return packing.pack_documents(
        docs, vocab_path, end_id, corpus.SEQUENCE_TOKENS, digest_fn
    )


def _select_predictions(scored: DataFrame, label_config: LabelConfig) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", label_config.is_held_out().alias("held_out"), "score", predicted
    )
