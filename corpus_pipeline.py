"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Each stage's output is written to the shared checkpoint folder, so a lost executor costs at most part of a stage.
See each operator's module for how nulls, duplicate rows, empty tables and extra columns are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from starforge.llm.corpus import read_table, unique_column_name, valid_utf8_text
from starforge.llm.decontamination import drop_leaks
from starforge.llm.line_dedup import remove_repeated_blocks
from starforge.llm.near_dedup import drop_near_duplicates
from starforge.llm.pieces import decode_ids, encode_texts
from starforge.llm.quality import filter_by_quality
from starforge.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from starforge.llm.sketches import Similarity
from starforge.session import build_session, configure_session, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from low-quality sources."""
    configure_session(spark)
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages already seen in earlier documents, update `n_chars`, and drop documents left blank.

    Documents with no lines removed pass through unchanged, even if their text is null or empty.
    """
    configure_session(spark)
    removed_count_col = unique_column_name(docs, "n_lines_removed")
    is_changed = col(removed_count_col) > 0
    deduped = remove_repeated_blocks(docs, column=removed_count_col).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return deduped.drop(removed_count_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% five-word shingle similarity) and all texts with no words."""
    configure_session(spark)
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (with EOS), token count and round-trip check. Null text is treated as empty."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    decoded = decode_ids(
        encode_texts(docs.select("doc_id", "text"), model_path, add_end=True),
        model_path,
    )
    return decoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == valid_utf8_text()).alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
