"""Test filtering documents by keep/drop decisions."""

from pyspark.sql import functions as F

from shelftalk import settings
from shelftalk.llm.documents import document_key, filter_kept_documents


def test_decisions_are_not_broadcast_when_hash_table_exceeds_limit(
    spark, configure, capsys
):
    configure({settings.BROADCAST_BYTES_KEY: 200_000})
    docs_df = spark.range(8000).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = filter_kept_documents(
        docs_df,
        docs_df.select(
            document_key().alias("identity"), F.expr("doc_id % 2 = 0 AS kept")
        ),
    )
    filtered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(0, 8000, 2)
    )
