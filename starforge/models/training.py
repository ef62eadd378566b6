"""Shared model utilities: the hold-out date, training data preparation, evaluation and publishing."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from starforge.files import new_folder_path
from starforge.operators.series import running_window
from starforge.parallel import run_concurrently
from starforge.sinks.store import TableStore

# Models are trained on rows before this date, and scored and evaluated on the rest.
HOLD_OUT_FROM = date(2018, 5, 1)

_RISK_BINS = 10_000


def feature_vector(*features: str) -> Column:
    """Assemble SQL expressions into a `features` vector, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    return array_to_vector(expr(f"array({values})")).alias("features")


def with_uniform_prior(train_df: DataFrame, label_col: str) -> DataFrame:
    """Add one row with null features per class, so that fitting succeeds even on empty or single-class data."""
    prior_rows = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        f"tinyint(id) AS {label_col}"
    )
    return train_df.unionByName(prior_rows, allowMissingColumns=True)


def evaluate_risk_scores(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the held-out row count, positive count and ROC AUC, computed from binned risk scores."""
    histogram = scored.groupBy(floor(col("risk") * _RISK_BINS).alias("step")).agg(
        expr(f"double(sum({label_col})) AS positives"),
        expr(f"double(sum(1 - {label_col})) AS negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(running_window("step")) - col("negatives") / 2
    )
    return histogram.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS held_out_rows",
        "bigint(coalesce(sum(positives), 0)) AS positive_rows",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS area_under_roc",
    )


def publish_model(
    store: TableStore,
    name: str,
    scored: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    model: MLWritable | None = None,
    parameters: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Save a model, its scores and its evaluation metrics in a single commit, and return the scores.

    Writes the tables `NAME`, `NAME_quality` and one per entry of `parameters`. The `NAME` entry in `marks`
    holds the path from which Spark ML loads the model.
    """
    with store.change() as transaction:

        def write_scores() -> None:
            transaction.replace(name, scored)
            transaction.replace(f"{name}_quality", evaluate(transaction.read(name)))

        def write_model() -> None:
            transaction.replace_all(
                {f"{name}_{table}": df for table, df in (parameters or {}).items()}
            )
            if model is not None:
                transaction.marks[name] = new_folder_path(store.root, f"{name}_model")
                model.write().session(store.spark).save(transaction.marks[name])

        writers = {"scores": write_scores, "model": write_model}
        run_concurrently(store.spark, lambda key: writers[key](), writers)
    return store.read(name)
