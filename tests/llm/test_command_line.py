"""Test running a corpus query by name from the command line."""

from tallyhouse.llm.__main__ import main
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text


def test_named_query_writes_result(spark, tmp_path):
    documents(spark, [(1, generate_text(80, 1)), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_verdicts", str(tmp_path), f"{tmp_path}/verdicts"])
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert_rows(output_df.select("doc_id", "kept"), [(1, True), (2, False)])
