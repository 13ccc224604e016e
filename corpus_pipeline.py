"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the output of the previous stage, and the directory that contains
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.byte_bpe import ByteBpe
from pricewright.llm.decontamination import drop_contaminated
from pricewright.llm.jaccard_join import JaccardJoin
from pricewright.llm.quality import fit_quality_model
from pricewright.llm.queries import BYTE_RANKS_FILE, read_documents, get_vocabulary_path
from pricewright.llm.secret_scan import redact_secrets
from pricewright.sources.tables import read_table
from pricewright.workspace import RollingCheckpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a co-trained quality classifier, including those with no words."""
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by 80% Jaccard similarity of 5-word shingles; keep one row each, the smallest id."""
    return JaccardJoin(width=5, percent=80).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), width=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE ``ids`` and flag whether they round-trip exactly."""
    tokenizer = ByteBpe.from_ranks(get_vocabulary_path(BYTE_RANKS_FILE))
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return tokenizer.round_trip(docs).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == original_bytes).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.cut(stage(spark, docs, sf_dir))
    return docs
