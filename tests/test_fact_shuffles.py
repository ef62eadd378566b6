"""Test that fact builds reuse shuffles when keys are not skewed and return the same rows when they are."""

import pytest

from starforge import build_star
from starforge.operators import lookups
from starforge.schema import DIMENSIONS, FACTS
from starforge.sqltext import sql_for
from tests.compare import assert_matches_sql
from tests.extracts import CLEAN_EXTRACTS, DAY, numbered, write_extracts
from tests.metrics import recorded_stages, shuffled_rows

NUM_ROWS = 5000
DETAILS = {
    "raw_order_items": numbered(
        *(("o", i, "p", "s", 10.0, 1.0) for i in range(NUM_ROWS))
    ),
    "raw_payments": numbered(*(("o", "card", 1, float(i)) for i in range(NUM_ROWS))),
    "raw_reviews": numbered(
        *((f"r{i}", "o", 5, None, DAY, None) for i in range(NUM_ROWS))
    ),
    "inflation": [("01/2017", 1.0)],
}


@pytest.mark.usefixtures("distributed")
def test_detail_rows_are_shuffled_once_per_id_and_once_for_surrogate_keys(
    spark, tmp_path
):
    star = build_star(spark, write_extracts(tmp_path, **CLEAN_EXTRACTS | DETAILS))
    star.tables(*DIMENSIONS)
    shuffle_counts = {}
    for name in FACTS:
        with recorded_stages(spark) as stages:
            assert star[name].count() == NUM_ROWS
        shuffle_counts[name] = shuffled_rows(stages) // NUM_ROWS
    assert shuffle_counts == {"fact_order_item": 4, "fact_payment": 2, "fact_review": 3}


def test_has_hot_key_detects_skew_and_ignores_unique_and_null_keys(spark):
    df = spark.range(4 * lookups.HOT_ROWS)
    assert lookups.has_hot_key(df, df.selectExpr("IF(id % 3 = 0, 0, id)"))
    assert not lookups.has_hot_key(df, df.selectExpr("IF(id % 3 = 0, NULL, id)"))
    assert not lookups.has_hot_key(df.limit(0))


def test_skew_handling_does_not_change_fact_rows(spark, messy, monkeypatch):
    monkeypatch.setattr(lookups, "HOT_ROWS", 0)
    for name, fact_df in build_star(spark, messy).tables(*FACTS).items():
        assert_matches_sql(fact_df, sql_for(name), messy)
