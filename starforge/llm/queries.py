"""Queries that run the text operators with production parameters on full tables in a source directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    crc32,
    expr,
    length,
    size,
    sort_array,
    struct,
)

from starforge.llm.chat import (
    format_conversations,
    turn_part_index,
    parse_conversations,
)
from starforge.llm.corpus import join_keys, read_table
from starforge.llm.decontamination import mark_leaks
from starforge.llm.language import identify_languages, train_language_filters
from starforge.llm.line_dedup import remove_repeated_blocks
from starforge.llm.near_dedup import group_near_duplicates
from starforge.llm.pieces import decode_ids, encode_texts
from starforge.llm.pii import detect_pii, train_detector
from starforge.llm.pii_candidates import PII_KINDS
from starforge.llm.pii_examples import generate_synthetic_examples
from starforge.llm.quality import BASE_RULES, evaluate_documents
from starforge.llm.sharding import assign_shards
from starforge.llm.sketches import Similarity
from starforge.llm.token_counts import count_tokens
from starforge.session import materialize_as_parquet

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SHARDS = 40
PII_EXAMPLES = 6000


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer in `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the spans marked `certain`."""
    detector = train_detector(generate_synthetic_examples(spark, PII_EXAMPLES))
    pii_df = detect_pii(read_table(spark, source, "documents"), detector)

    def format_spans_sql(spans: str) -> str:
        label = "concat_ws(':', s.kind, s.start, s.stop)"
        sort_struct = f"struct(array_position(array{PII_KINDS}, s.kind), s.start, {label} AS label)"
        return (
            f"array_join(sort_array(transform({spans}, s -> {sort_struct})).label, ',')"
        )

    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('filter(pii, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('pii')} AS spans",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum coverage of any item."""
    leaks_df = mark_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(leaks.coverage), 0D) AS coverage",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, source, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers),
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the turns and the text selected by the loss mask.

    Single-part conversations are hashed before the aggregation. SHA-256 digests of parts cannot be combined, so
    multi-part conversations must be reassembled for this audit, although formatting does not require it.
    """
    join_key = struct("conv_id").alias("key")
    multipart_df = materialize_as_parquet(
        turns.groupBy(join_key)
        .agg(count_distinct(turn_part_index()).alias("n_parts"))
        .filter("n_parts > 1")
    )
    transcript = (
        "array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    digest_inputs = {"turns_sha256": transcript, "loss_sha256": "loss_text"}
    part_exprs = (
        expr(f"IF(n_parts IS NULL, sha2({text}, 256), {text}) AS {name}")
        for name, text in digest_inputs.items()
    )
    parts_df = join_keys(
        parse_conversations(format_conversations(turns)).select("*", join_key),
        multipart_df,
        "key",
        "left",
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        sort_array(collect_list(struct("part", *part_exprs))).alias("parts"),
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("loss_text")).alias("loss_chars"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    turns_digest, loss_digest = (
        f"IF(size(parts) = 1, parts[0].{name}, sha2(array_join(parts.{name}, ''), 256)) AS {name}"
        for name in digest_inputs
    )
    count_cols = ("formatted_chars", "n_escaped")
    return conversations_df.selectExpr(
        "conv_id", "n_turns", turns_digest, "loss_chars", loss_digest, *count_cols
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove line blocks seen in an earlier document and return the text with removed line and character counts."""
    docs = read_table(spark, source, "documents").selectExpr(
        "doc_id", "text", "length(text) AS chars_before"
    )
    return remove_repeated_blocks(docs).selectExpr(
        "doc_id",
        "text",
        "n_lines_removed",
        "bigint(coalesce(chars_before - length(text), 0)) AS n_chars_removed",
    )


def piece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token IDs (including EOS) and of the decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    encoded_df = encode_texts(
        read_table(spark, source, "documents"), model_path, add_end=True
    ).select("doc_id", "ids")
    return decode_ids(encoded_df, model_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents with at least 80% Jaccard similarity on word bigrams."""
    docs = read_table(spark, source, "documents")
    return group_near_duplicates(docs, Similarity(shingle_words=2, percent=80)).drop(
        "text_print"
    )


def document_shards(
    spark: SparkSession, source: str, maps: str | None = None
) -> DataFrame:
    """Return each document's shard, balanced by byte size, and its position in that shard as `slot`.

    `grown_shard` is null because the assignment after adding a shard depends on all sizes and is not known in advance.
    """
    return assign_shards(
        read_table(spark, source, "documents"), SHARDS, maps
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it and its host pass."""
    return evaluate_documents(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_blocked",
    )
