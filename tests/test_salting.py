"""Test salted joins and task sizing for array aggregation."""

from pyspark.sql import functions as F

from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.runtime import sizing
from stargauge.runtime.session import setting


def test_salted_join_distributes_hot_key_across_partitions(spark):
    salted_df = add_salt(
        spark.range(3000).withColumn("key", F.greatest("id", F.lit(2899))), "id"
    )
    counts_df = salted_df.groupBy("key").agg(
        F.count("*").alias("size"), collect_salts()
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = (
            join_salted(salted_df, counts_df.hint("merge"), ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted((row.id, row.size) for row in joined) == [
        (n, 2900 if n < 2900 else 1) for n in range(3000)
    ]
    assert len({row.task for row in joined if row.size > 1}) == 4


def test_aggregation_task_count_scales_with_input_size(spark, sample_data, monkeypatch):
    reviews = spark.read.parquet(f"{sample_data}/reviews.parquet").select("overall")
    assert sizing.get_aggregation_task_count(reviews, per_slot=2) == 8
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", 1)
    assert (
        sizing.get_aggregation_task_count(reviews.union(reviews))
        == 2 * sizing.get_aggregation_task_count(reviews)
        > 1000
    )
