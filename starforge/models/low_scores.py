"""Detect complaints in review comments so that they can be answered first."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from starforge.functions.calendar import day_of
from starforge.models.training import (
    HOLD_OUT_FROM,
    publish_model,
    evaluate_risk_scores,
    with_uniform_prior,
)
from starforge.session import materialize
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts

# Feature hashing keeps the model size fixed and avoids building a vocabulary.
_NUM_HASH_FEATURES = 2**17


def low_score_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Train a bag-of-words model on earlier comments and predict each held-out review's risk of scoring 1 or 2."""
    columns = ("review_score", "review_comment", "review_creation_date")
    deduped = (
        Extracts(spark, source)
        .first_rows("raw_reviews", "review_id", *columns)
        .dropna()
    )
    reviews = materialize(
        deduped.filter("review_score BETWEEN 1 AND 5 AND review_comment != ''").select(
            "review_id",
            "review_comment",
            expr("tinyint(review_score <= 2) AS is_low"),
            (day_of("review_creation_date") < hold_out_from).alias("training"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    train_df = with_uniform_prior(reviews.filter("training"), "is_low").withColumn(
        "words", words("review_comment")
    )
    regression = LogisticRegression(
        labelCol="is_low", regParam=0.1, maxIter=25, tol=1e-4
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(train_df)
    scored = model.transform(
        reviews.filter("NOT training").withColumn("words", words("review_comment"))
    )
    return publish_model(
        TableStore(spark, target),
        "low_score",
        scored.select(
            "review_id", "is_low", vector_to_array(col("probability"))[1].alias("risk")
        ),
        lambda df: evaluate_risk_scores(df, "is_low"),
        model,
    )


def words(comment_col: str) -> Column:
    """Tokenise a comment into case-folded words and emoji. Uppercasing first makes ß match SS."""
    case_folded = lower(upper(coalesce(comment_col, lit(""))))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
