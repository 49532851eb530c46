"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Ties are broken by the lowest ``doc_id``, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from quayside.llm.jaccard import without_near_duplicates
from quayside.llm.language import fit_language_model, filter_by_language
from quayside.llm.mixing import mix_documents
from quayside.llm.packing import (
    pack_pieces,
    tokenize_and_split,
    build_training_sequences,
)
from quayside.llm.queries import MIX_CONFIG, default_tokenizer
from quayside.llm.repeats import without_repeats
from quayside.llm.resuming import run_stages
from quayside.llm.scratch import materialize
from quayside.session import build_session, scratch_space, new_work_dir
from quayside.storage import exists


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has a language score below 0.5.

    The model is trained on rows with a non-null ``lang``. If there are none, only documents
    without any letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Null and blank texts never match. Rows with a null id are dropped, and ids are deduplicated.
    """
    return without_near_duplicates(docs, percent=80, width=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, and drop documents left blank as a result.

    ``n_chars`` is recomputed. Rows with a null id are dropped, and ids are deduplicated.
    """
    deduped_df = without_repeats(docs, min_length=200)
    if "n_chars" not in docs.columns:
        return deduped_df
    n_chars = coalesce(length("text"), "n_chars")
    return deduped_df.withColumn(
        "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, returning each document zero, one or two times with its original id.

    A null source counts as its own source, and null text counts as zero words. Rows with a null id
    are dropped, and input rows that share an id are treated as one document.
    """
    return mix_documents(docs, **MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into pieces with token ids and positions.

    Null or empty text produces only the end token.
    """
    return pack_pieces(tokenize_and_split(docs, default_tokenizer())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared work directory."""
    return run_stages(spark, STAGES, sf_dir, new_work_dir(spark, "pipeline"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output-path", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--work-path",
        help="a folder that keeps each stage's result, so that a rerun continues",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if exists(spark, args.output_path):
        parser.error(f"{args.output_path} exists already")
    with scratch_space(spark):
        work_path = args.work_path or new_work_dir(spark, "pipeline")
        packed_df = run_stages(spark, STAGES, args.tables, work_path)
        materialize(build_training_sequences(packed_df), args.output_path)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    main()
