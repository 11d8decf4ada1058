"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from epitally.llm.decontamination import find_contamination
from epitally.llm.language import fit_language_model, identify_languages
from epitally.llm.mixing import mix_sources, compute_tempered_weights
from epitally.llm.near_duplicates import find_near_duplicate_groups
from epitally.llm.quality import score_quality
from epitally.llm.repeats import remove_repeats
from epitally.llm.tables import held_out, read_corpus_table
from epitally.llm.token_files import (
    read_token_files,
    get_tokenizer_path,
    write_token_files,
)
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from epitally.session import scratch_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the token files and a checksum of its stored token ids."""
    return write_and_index_tokens(read_corpus_table(spark, data_dir, "documents"))


def write_and_index_tokens(
    documents: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to a new scratch directory, and return their index."""
    spark = documents.sparkSession
    output_dir = output_dir or scratch_folder(spark, "tokens")
    write_token_files(
        documents,
        output_dir,
        get_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.75 on five-word shingles)."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark items, and which items they match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a model trained without the held-out split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("lang_shares").alias("n_languages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, if any, in a mix that downweights large sources."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_tempered_weights(documents))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return score_toxicity(documents, fit_toxicity_model(documents, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the voting rules."""
    scored, _ = score_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")
