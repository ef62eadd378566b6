"""Capture input and shuffle metrics for Spark jobs run inside a `with` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list that is populated on exit with the metrics of every stage run in the block."""
    context, stages = spark._jsc.sc(), []

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).count()
    baseline_stage_id = iter_stages_newest_first().next().stageId()
    yield stages
    stage_iter = iter_stages_newest_first()
    while (
        stage_iter.hasNext()
        and (stage := stage_iter.next()).stageId() > baseline_stage_id
    ):
        stages.append(stage)


def shuffled_rows(stages: list[Any]) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)
