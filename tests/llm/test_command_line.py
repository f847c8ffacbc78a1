"""Tests for the command-line interface of the corpus jobs."""

from seriesprep.llm.__main__ import main
from tests.support import read_pandas_table


def test_job_writes_parquet_output(spark, small_dir, output):
    main(["formatted_chats", small_dir, output.path], spark)
    chats = spark.read.parquet(output.path).collect()
    turns_pdf = read_pandas_table(small_dir, "conversations")
    assert {
        chat.conv_id: chat.n_turns for chat in chats
    } == turns_pdf.conv_id.value_counts().to_dict()
