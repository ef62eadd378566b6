"""Utilities for running Python code in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starforge.session import set_if_unset

# Texts differ in length by orders of magnitude, so batches are limited by bytes rather than rows.
BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    set_if_unset(spark, BATCH_OPTIONS)


def batched_udf(
    spark: SparkSession, row_fn: Callable[..., Any], return_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `row_fn` to each row of a batch."""
    limit_arrow_batch_size(spark)
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(row_fn, *(column.to_pylist() for column in columns))), arrow_type
        )

    # Mark as nondeterministic so Catalyst evaluates it once per row and does not inline it into filters or other calls.
    return arrow_udf(apply, result_type).asNondeterministic()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package. Each worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class MemoCache(dict):
    """A bounded memoization cache. When full, it evicts the newest half, since frequent keys tend to appear early.

    Long keys are not cached: they rarely recur, and in scripts without spaces a word can be a whole paragraph.
    """

    LONGEST_KEY = 32

    def __init__(self, compute: Callable[[Any], Any], limit: int = 340_000) -> None:
        self._compute = compute
        self._limit = limit

    def __missing__(self, key: str | tuple) -> Any:
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._limit:
                for _ in range(self._limit // 2):
                    self.popitem()
            self[key] = value
        return value
