"""Predict a category for uncategorised products from their weight, size and listing attributes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, col, lit, log, nanvl

from starforge.models.training import publish_model
from starforge.operators.numbering import add_surrogate_key
from starforge.session import materialize
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import (
    PRODUCT_LISTING_COLUMNS,
    PRODUCT_SIZE_COLUMNS,
    ROW_NO,
)

_MEASURES = [*PRODUCT_LISTING_COLUMNS, *PRODUCT_SIZE_COLUMNS]


def category_imputation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict categories for unlabelled products and for a hold-out set, the last 20% of labelled ones.

    The features are roughly log-normal within a category, so Gaussian naive Bayes fits their logarithms
    well, and it trains in a single aggregation.
    """
    deduped = Extracts(spark, source).first_rows(
        "raw_products", "product_id", "product_category_name", *_MEASURES
    )
    products = materialize(
        deduped.withColumnRenamed("product_category_name", "category")
    )
    labelled = add_surrogate_key(
        products.filter("category IS NOT NULL"), "place", [ROW_NO]
    )
    labelled_count = labelled.count()
    is_training = col("place") <= labelled_count - labelled_count // 5
    to_score = (
        labelled.filter(~is_training)
        .drop("place")
        .unionByName(products.filter("category IS NULL"))
    )

    if labelled_count:
        model = _fit(labelled.filter(is_training))
        confidence = nanvl(array_max(vector_to_array(col("probability"))), lit(0.0))
        predictions = model.transform(to_score).withColumn("confidence", confidence)
    else:
        model = None
        predictions = to_score.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    scored = predictions.select(
        "product_id", "category", "predicted_category", "confidence"
    )
    return publish_model(
        TableStore(spark, target), "category_imputation", scored, _accuracy, model
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline from raw features to `predicted_category`, imputing nulls and zeros with the mean log value."""
    log_means = train_df.agg(*(avg(log(name)) for name in _MEASURES)).first()
    log_features = {
        f"log_{name}": f"coalesce(ln({name}), {mean or 0.0}D)"
        for name, mean in zip(_MEASURES, log_means)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in log_features.items())
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_features), outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def _accuracy(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "count(category) AS held_out_rows",
        "avg(int(predicted_category = category)) AS accuracy",
    )
