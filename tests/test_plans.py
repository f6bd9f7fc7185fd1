"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from aliquot.catalog import JOBS
from aliquot.operators import similarity
from aliquot.operators.joins import salted_join, skew_join
from aliquot.operators.latest import latest_per_key
from aliquot.operators.timeline import MAX_GROUP_ROWS_SETTING, Timeline, total


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_json_is_parsed_once_on_jvm_after_filter_pushdown(spark, lab_dir, plan_of):
    plan = plan_of(JOBS["parent_id_mismatch"](spark, lab_dir))
    assert "Python" not in plan
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(new_request\S*requestUuid,Variant", plan
            )
        )
        == 1
    )
    assert plan.count("from_json(StructField(literal") == 1
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(subject,lab.request.new\)", plan)


def test_python_udf_runs_only_on_clinical_messages(spark, lab_dir, plan_of):
    plan = plan_of(JOBS["document_keys"](spark, lab_dir))
    downstream, upstream = plan.split("ArrowEvalPython")
    assert "from_json" in downstream and "from_json" not in upstream
    assert re.search(
        r"PushedFilters: \[In\(subject, \[lab.clinical.\w+,lab.clinical.\w+]", upstream
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("route_by_subject", "data"),
        ("approx_ingest_lag", "body"),
        ("approx_hot_keys", "body"),
        ("normalize_uuid", "libraries"),
    ],
)
def test_scans_prune_unused_columns(spark, lab_dir, plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(JOBS[name](spark, lab_dir)))
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


def test_latest_per_key_applies_group_limit_before_single_shuffle(skewed, plan_of):
    plan = plan_of(latest_per_key(skewed, ["key"], ["id"]))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    skewed, settings, plan_of, how
):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    min_ids_df = (
        skewed.groupBy("key").agg(F.min("id").alias("first")).where("first < 9")
    )
    totals_df = skew_join(skewed, min_ids_df, ["key"], how).groupBy("key").sum()
    assert min(totals_df.collect())["sum(id)"] == sum(range(0, 90_000, 3))
    assert "skew=true" in plan_of(totals_df)


def test_timeline_distributes_hot_key_across_tasks(skewed, settings):
    settings(
        {
            MAX_GROUP_ROWS_SETTING: "2000",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ranked_df = (
        Timeline.of(skewed, ["key"], ["id"]).look_back(earlier=total(lit(1))).rows
    )
    hot_df = ranked_df.withColumn("task", spark_partition_id()).where(
        "key = 0 AND earlier = id / 3"
    )
    task_sizes = [row["count"] for row in hot_df.groupBy("task").count().collect()]
    assert sum(task_sizes) == 30_000 and max(task_sizes) < 10_000


def test_candidate_pairs_for_frequent_item_are_distributed_across_tasks(
    spark, monkeypatch
):
    joins = []

    def salted_join_spy(*args, **kwargs):
        joins.append(salted_join(*args, **kwargs))
        return joins[-1]

    monkeypatch.setattr(similarity, "salted_join", salted_join_spy)
    members_df = spark.range(2_500).selectExpr(
        "id AS owner", "explode(array(id, -1, -2)) AS item"
    )
    similarity.find_similar_sets(members_df, Fraction(1, 2))
    task_sizes = [
        row["count"] for row in joins[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(task_sizes) == 2_500**2 and max(task_sizes) < sum(task_sizes) / 3
