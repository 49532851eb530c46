"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length, lit, size

from quayside.llm import warc
from quayside.llm.inputs import select_texts_by_id, read_corpus, text_bytes
from quayside.llm.jaccard import jaccard_join
from quayside.llm.language import fit_language_model, detect_languages
from quayside.llm.mixing import measure_documents, plan_mix
from quayside.llm.near_vectors import near_duplicate_vectors
from quayside.llm.packing import pack_pieces, tokenize_and_split
from quayside.llm.repeats import remove_repeated_spans
from quayside.llm.scratch import materialize
from quayside.llm.sharding import assign_shards
from quayside.llm.top_k import top_inner_products
from quayside.session import new_work_dir

MIX_CONFIG = {"weights": (3, 1, 2), "budget_ratio": 1.5, "max_epochs": 2}


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate for the fixed 25% holdout set excluded from language model training."""
    return expr("crc32(BINARY(STRING(doc_id))) % 4 <=> 2")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each document's language and flag held-out documents for measuring accuracy."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return detect_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return their record and payload metadata."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(read_corpus(spark, tables_dir, "pages"), path)
    records = warc.read_archive(spark, path).selectExpr(
        "* EXCEPT (payload, url)", "BIGINT(length(payload)) AS payload_bytes"
    )
    return warc.resolve_revisits(materialize(records), "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize the result per document."""
    return remove_repeated_spans(
        read_corpus(spark, tables_dir, "documents"), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and flag one per cluster to keep."""
    return near_duplicate_vectors(
        read_corpus(spark, tables_dir, "embeddings"), threshold=0.95
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a manifest of document placement, size and CRC for eight shards of equal row count.

    Sizes include one separator byte. ``grown_shard`` is null because, under bounded loads, a
    document's assignment among nine shards also depends on the other documents.
    """
    docs = select_texts_by_id(read_corpus(spark, tables_dir, "documents"))
    doc_metadata = docs.select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    manifest = doc_metadata.join(assign_shards(docs, n_shards=8), "doc_id")
    return manifest.withColumn("grown_shard", lit(None).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    plan = plan_mix(
        measure_documents(read_corpus(spark, tables_dir, "documents")), **MIX_CONFIG
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for every 50th embedding."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return top_inner_products(
        vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256.0
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each piece's position in 1,024-token sequences, with a CRC of its token ids."""
    pieces = tokenize_and_split(
        read_corpus(spark, tables_dir, "documents"), default_tokenizer()
    )
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard_join(
        read_corpus(spark, tables_dir, "documents"), percent=80, width=5
    )
