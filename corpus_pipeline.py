"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` holds the tables
``documents`` and ``benchmark``. ``OUTPUT`` gets the token files, and their ``index``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.llm.decontamination import find_contamination
from epitally.llm.jobs import materialize
from epitally.llm.language import UNDETERMINED, fit_language_model, identify_languages
from epitally.llm.mixing import (
    sort_by_mix_position,
    mix_sources,
    get_stored_positions,
    compute_tempered_weights,
)
from epitally.llm.near_duplicates import drop_near_duplicates
from epitally.llm.queries import write_and_index_tokens
from epitally.llm.tables import DOCUMENT_COLUMNS, held_out, read_corpus_table
from epitally.session import get_session

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or scores below ``MIN_LANGUAGE_SCORE``."""
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_confident).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    flagged = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources using temperature-scaled weights, downsampling large sources."""
    mix_plan = mix_sources(docs, compute_tempered_weights(docs))
    return sort_by_mix_position(docs, mix_plan).select(DOCUMENT_COLUMNS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode the documents into token files and return an index of their locations.

    The files are ordered by document id. Read by ``position`` to get the mixed order.
    """
    return write_and_index_tokens(docs, folder).join(
        get_stored_positions(docs), "doc_id"
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        options = {"folder": token_folder} if stage is write_tokens else {}
        docs = materialize(stage(spark, docs, sf_dir, **options), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    index = run(get_session("corpus pipeline"), arguments.data_dir, arguments.output)
    index.write.parquet(f"{arguments.output}/index")
