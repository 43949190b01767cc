"""Corpus table readers and preprocessing configuration."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reelstats.llm.url_filter import Rule
from reelstats.sources.files import join_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

DEDUP_KEEP_POLICY = "largest"
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``corpus_dir``."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class LabelConfig:
    """A column of the ``labels`` table, the number of folds, and the fold held out of training."""

    column: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        """Return whether ``doc_id`` hashes (CRC-32) to the held-out fold, or null for a null id."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def for_training(self, spark: SparkSession, corpus_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training folds."""
        labels = read_table(spark, corpus_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))


QUALITY_LABELS = LabelConfig("quality", folds=3, held_out_fold=1)
TOXICITY_LABELS = LabelConfig("toxic", folds=5, held_out_fold=0)
