"""Test that results stay correct when shuffle output is lost, as after an executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from starforge import build_star
from starforge.sqltext import sql_for
from tests.compare import assert_matches_sql


@pytest.mark.usefixtures("distributed")
def test_surrogate_keys_are_stable_when_stages_are_recomputed(spark, realistic):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_output():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        build_future = pool.submit(
            lambda: build_star(spark, realistic)["fact_order_item"]
        )
        for _ in range(3):
            wait([build_future], timeout=2)
            drop_shuffle_output()
    drop_shuffle_output()
    assert_matches_sql(build_future.result(), sql_for("fact_order_item"), realistic)
