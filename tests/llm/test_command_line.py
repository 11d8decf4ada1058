"""Tests for the corpus query CLI."""

from epitally.llm.__main__ import main
from epitally.llm.tables import read_corpus_table


def test_cli_runs_named_query_and_writes_all_rows(spark, small_tables, tmp_path):
    main(["document-quality", small_tables, f"{tmp_path}/result"])
    documents_df = read_corpus_table(spark, small_tables, "documents")
    assert spark.read.parquet(f"{tmp_path}/result").count() == documents_df.count()
