"""Tests for running a corpus query from the command line, using a synthetic page."""

from tests.llm.corpora import write_tables
from tests.support import rows
from tillwise.llm.__main__ import main


def test_writes_query_result_to_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=[(1, None, "<p>Hello &amp; bye")])
    main(["page-texts", data_dir, f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, None, "Hello & bye", 11)]
