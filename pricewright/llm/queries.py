"""Predefined corpus queries over a directory with ``documents``, ``benchmark`` and ``labels``.

Each query returns one row per document. Large outputs, such as texts and token ids, are reported
as counts and checksums, so that two runs or two implementations are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.byte_bpe import ByteBpe
from pricewright.llm.decontamination import find_contamination
from pricewright.llm.jaccard_join import JaccardJoin
from pricewright.llm.pii import find_pii
from pricewright.llm.pii_mentions import BASE_KINDS
from pricewright.llm.quality import fit_quality_model
from pricewright.llm.secret_scan import RULES, find_secrets
from pricewright.llm.spans import format_spans
from pricewright.llm.substring_dedup import remove_duplicate_substrings
from pricewright.llm.token_files import read_token_files, write_token_files
from pricewright.llm.toxicity import fit_toxicity_model
from pricewright.operators.skew import repartition_small_scan
from pricewright.sources.tables import read_table
from pricewright.workspace import create_scratch_dir

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is a few small files."""
    return repartition_small_scan(read_table(spark, sf_dir, "documents"))


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report counts and a checksum."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, sf_dir), min_words=50
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    checksum = F.sha2(F.trim(normalized_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def token_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and report each document's offset, length and checksum."""
    token_dir = output_dir or create_scratch_dir(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER_FILE)
    write_token_files(
        docs, token_dir, tokenizer_path, END_OF_DOCUMENT_ID, word_by_word=True
    )
    tokenized = read_token_files(spark, token_dir, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a co-trained model, and flag whether to keep it."""
    docs = read_documents(spark, sf_dir)
    scored = fit_quality_model(docs, read_table(spark, sf_dir, "labels")).score(docs)
    keep = F.col("score") >= 0.5
    return scored.select(
        "doc_id", "score", keep.alias("keep"), "content_score", "metadata_score"
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have at least 90% Jaccard similarity."""
    return JaccardJoin(width=3, percent=90).components(read_documents(spark, sf_dir))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's base PII matches, and list them with those inferred from context."""
    annotated = find_pii(read_documents(spark, sf_dir)).annotated()
    base_spans = F.filter("pii", lambda span: span.base)
    return annotated.select(
        "doc_id", *_span_report_columns(BASE_KINDS, base_spans, F.col("pii"))
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's strong secret matches, and list them with linked credential parts."""
    annotated = find_secrets(read_documents(spark, sf_dir))
    kinds = tuple(rule.kind for rule in RULES if rule.kind)
    strong_spans = F.filter("secrets", lambda span: ~span.linked)
    return annotated.select(
        "doc_id", *_span_report_columns(kinds, strong_spans, F.col("secrets"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(
        read_documents(spark, sf_dir), benchmark, width=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and report checksums of both results."""
    tokenizer = ByteBpe.from_ranks(get_vocabulary_path(BYTE_RANKS_FILE))
    return tokenizer.round_trip(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% from training to measure accuracy."""
    docs = read_documents(spark, sf_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _span_report_columns(
    kinds: tuple[str, ...], base_spans: Column, all_spans: Column
) -> list[Column]:
    """Return per-kind counts and a checksum of ``base_spans``, plus formatted ``all_spans``."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
