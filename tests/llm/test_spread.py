"""Work on hot sources and texts is spread over tasks."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from weekcohort.llm import components, exact_dedup, mixing, simhash


def test_slots_are_made_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS_AT_ONCE", 16)
    sizes = spark.createDataFrame([("a", 256 * 300), ("b", 256)], "source string, source_size long")
    slots = mixing.mixed_slots(mixing.source_targets(sizes)).withColumn("task", F.spark_partition_id())
    made = slots.groupBy("task").count().collect()
    assert len(made) > 10 and max(r["count"] for r in made) <= 4 * 16


@contextlib.contextmanager
def low_skew_limits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_rows_of_a_very_common_text_are_split(spark):
    text = F.when(F.col("id") % 4 != 0, F.lit("the same text")).otherwise(F.concat(F.lit("text "), F.col("id").cast("string")))
    docs = spark.range(0, 20_000, numPartitions=8).select(F.col("id").alias("doc_id"), text.alias("text"))
    with low_skew_limits(spark):
        found = exact_dedup.duplicate_groups(docs)
        assert found.where("group_size = 15000 AND keep_id = 19999").count() == 15_000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_edges_of_a_very_common_node_are_split(spark, monkeypatch):
    plans, store = [], components.stored

    def watched(df, label):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(components, "stored", watched)
    star = spark.range(1, 20_000, numPartitions=8).select(F.col("id").alias("a"), F.when(F.col("id") % 4 != 0, 0).otherwise(F.col("id") - 1).alias("b"))
    with low_skew_limits(spark):
        found = components.connected_components(star)
        assert found.where("component = 0").count() == found.count() == 20_000
    assert any("skew=true" in plan for plan in plans)


def test_probes_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(0, 2_000).select(F.col("id").alias("node"), F.xxhash64("id").alias("bits"))
    plan = simhash.near_links(prints)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_nearest_nodes_are_not_broadcast(spark):
    edges = spark.range(1, 2_000).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    plan = edges.join(components._nearest(edges), "a")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
