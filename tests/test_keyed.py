from pyspark.sql import functions as F

from pulselake.operators.keyed import join_group_summaries
from tests.support import assert_rows_equal, settings


def test_join_spreads_hot_key_across_partitions_when_summaries_exceed_broadcast_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("pulselake.operators.keyed._LARGEST_GROUPS", 5)
    names = [None if n % 3 == 0 else n % 200 for n in range(6000)]
    skewed_df = spark.range(0, 6000, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 200) AS name"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_group_summaries(
            skewed_df, skewed_df.groupBy("name").count(), ["name"], "count"
        )
        assert_rows_equal(
            joined_df,
            [
                {"id": n, "name": name, "count": names.count(name)}
                for n, name in enumerate(names)
            ],
        )
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 600
        )
