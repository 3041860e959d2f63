"""Query plan tests for large tables and skewed keys."""

import pytest

from barcast.llm import queries
from barcast.llm.frames import join_aggregates
from barcast.sources.tables import read_table
from tests.support import get_sample_tables_path


def test_join_aggregates_uses_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    skewed_df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    joined_df = join_aggregates(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert {row["count"] for row in joined_df.collect()} == {1, 18_000}
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("query", [queries.quality_rules, queries.language_id])
def test_scoring_prunes_columns_and_processes_each_text_once(
    spark, monkeypatch, capsys, query
):
    monkeypatch.setattr("barcast.llm.frames._SMALL_BYTES_PER_CORE", 0)
    query(spark, get_sample_tables_path("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert (plan.count("by_chunk"), plan.count("Exchange")) == (1, 0)


def test_mixing_shuffles_texts_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    queries.MIXTURE.apply(
        read_table(session, get_sample_tables_path("sf0.001"), "documents")
    ).explain()
    text_subplan, _ = capsys.readouterr().out.split("FileScan", 1)
    assert text_subplan.count("Exchange") == 1
