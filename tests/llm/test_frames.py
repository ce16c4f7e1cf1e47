from pyspark.sql import functions as F

from tripstrata.llm.frames import join_with_hot_keys, compute_hot_key_salts


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(600_000).selectExpr(
        "id AS node", "IF(id % 3 = 0, 0, id % 5000) AS other"
    )
    lookup_df = spark.range(5000).selectExpr("id AS other", "id + 1 AS value")
    hot_key_salts = compute_hot_key_salts(skewed_df, "other")
    assert [row.other for row in hot_key_salts.collect()] == [0]

    joined_df = join_with_hot_keys(skewed_df, lookup_df, "other", "node", hot_key_salts)
    assert joined_df.columns == ["other", "node", "value"]
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(value = other + 1) AS rows"))
        .collect()
    )
    assert (
        sum(part.rows for part in partitions) == 600_000
        and max(part.rows for part in partitions) < 150_000
    )
