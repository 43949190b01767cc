"""From raw documents to packed training data: filter, deduplicate, pack.

    python corpus_pipeline.py tables/ plan/                    # packing manifest
    python corpus_pipeline.py tables/ sequences/ --sequences   # token id sequences

Each stage takes the session, the output of the previous stage, and the tables directory, which
holds the labelled documents used to train the two classifiers. Every stage except the last only
filters rows and preserves all input columns. Null text is treated as an empty string throughout,
and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import corpus, exact_dedup, quality, simhash, toxicity
from reelstats.llm.corpus import read_table
from reelstats.llm.queries import packing_manifest, training_sequences
from reelstats.session import build_session
from reelstats.sources.files import published
from reelstats.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Identical texts are kept or dropped together."""
    labels = corpus.QUALITY_LABELS.for_training(spark, sf_dir)
    ranker = quality.fit_to_labels(read_table(spark, sf_dir, "documents"), labels)
    return quality.drop_low_quality(docs, ranker)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Identical texts are kept or dropped together."""
    labels = corpus.TOXICITY_LABELS.for_training(spark, sf_dir)
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, corpus.DEDUP_KEEP_POLICY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(
        docs, corpus.SIMHASH_SHINGLE_WORDS, corpus.SIMHASH_RADIUS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def _apply_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--sequences", action="store_true", help="write padded sequences of ids"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with published(spark, args.output) as staging_dir:
        if args.sequences:
            result = training_sequences(_apply_stages(STAGES[:-1], spark, args.tables))
        else:
            result = run(spark, args.tables)
        result.write.parquet(staging_dir)


if __name__ == "__main__":
    main()
