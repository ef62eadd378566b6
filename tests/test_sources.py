import csv
import io
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starforge import TableStore
from starforge.sources import ingest
from starforge.sources.extracts import Extracts
from starforge.sources.landing import read_csv_extract
from starforge.sources.layouts import LAYOUTS, ORDER_COLUMNS, ExtractError
from starforge.sqltext import sql_for
from starforge.warehouse import tables
from tests.compare import assert_matches_sql, sorted_rows
from tests.extracts import extract_table, numbered, write_extracts

PAYMENT_HEADER = "order_id,payment_type,payment_installments,payment_value\n"
ORDER_HEADER = ",".join(ORDER_COLUMNS) + "\n"


def write_landing_files(landing_dir: Path, name: str, *contents: str) -> str:
    (landing_dir / name).mkdir()
    for file_no, content in enumerate(contents):
        (landing_dir / name / f"{file_no:02}.csv").write_text(content)
    return str(landing_dir)


def test_record_order_is_preserved_across_files_of_any_size(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.minPartitionNum": "2", "spark.sql.files.openCostInBytes": "1"}
    )
    sizes = [3, 500, 0, 40, 1, 900, 7]
    lines = [
        [f"o{file_no}-{record_no},card,1,1.5\n" for record_no in range(size)]
        for file_no, size in enumerate(sizes)
    ]
    source = write_landing_files(
        tmp_path, "raw_payments", *(PAYMENT_HEADER + "".join(part) for part in lines)
    )
    rows = Extracts(spark, source)["raw_payments"].orderBy("row_no").collect()
    assert [row.order_id for row in rows] == [
        line.split(",")[0] for part in lines for line in part
    ]


@pytest.mark.parametrize("kind", ['"a ""card"", 1"', '"two\nlines"'])
def test_large_file_is_split_across_tasks_and_preserves_order(
    spark, tmp_path, configure, distributed, kind
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    path = tmp_path / "payments [1] 100%.txt"
    path.write_text(PAYMENT_HEADER + "".join(f"o,{kind},{i},1\n" for i in range(3000)))
    df = read_csv_extract(spark, str(tmp_path), LAYOUTS["raw_payments"])
    rows = sorted(df.selectExpr("*", "spark_partition_id() AS task").collect())
    assert [row.payment_installments for row in rows] == list(range(3000)) and len(
        {row.row_no for row in rows}
    ) == 3000
    assert {row.payment_type for row in rows} == {next(csv.reader([kind]))[0]}
    assert len({row.task for row in rows}) > 5


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    reordered_csv = 'payment_value,note,payment_type,payment_installments,order_id\n4,"x\ny",slip,3,b\n'
    source = write_landing_files(
        tmp_path,
        "raw_payments",
        PAYMENT_HEADER + "a,card,1,2\n",
        reordered_csv,
        PAYMENT_HEADER + "c,card,5,6\n",
    )
    rows = [
        row[1:] for row in sorted(Extracts(spark, source)["raw_payments"].collect())
    ]
    assert rows == [("a", "card", 1, 2.0), ("b", "slip", 3, 4.0), ("c", "card", 5, 6.0)]


def test_job_casts_only_required_csv_columns(spark, tmp_path):
    source = write_landing_files(
        tmp_path, "raw_orders", ORDER_HEADER + "o,c,new,,never,\n"
    )
    assert sorted_rows(tables.dim_order_status(spark, source)) == [(1, "new")]


def test_stage_csv_infers_schema_from_all_values(spark, tmp_path, target):
    path = tmp_path / "anything.csv"
    path.write_text('row_no,net kg.,code,unused\n007,1,1,\n,,,\n-2,2.5," 1",NA\n')
    for _ in range(2):
        staged_df = ingest.stage_csv(spark, str(path), "things", target)
    assert staged_df.dtypes[1:] == [
        ("row_no", "bigint"),
        ("net kg.", "double"),
        ("code", "string"),
        ("unused", "double"),
    ]
    assert sorted_rows(staged_df) == [
        (1, 7, 1.0, "1", None),
        (2, None, None, None, None),
        (3, -2, 2.5, " 1", None),
    ]


# The malformed files below are synthetic.
@pytest.mark.parametrize(
    ("name", "contents", "complaint"),
    [
        ("raw_sellers", ["id,zip,city\ns,1,a\n"], "must have 4 columns"),
        ("raw_sellers", ["id,zip,city,state\ns,1,a,b,c\n"], "MALFORMED"),
        (
            "raw_payments",
            [PAYMENT_HEADER.replace("\n", ",extra\n") + "o,card,1,2\n"],
            "MALFORMED",
        ),
        ("raw_payments", ["order_id,payment_type\no,card\n"], "lacks the columns"),
        (
            "raw_payments",
            [PAYMENT_HEADER + "o,card,many,2\n"],
            "payment_installments is not a valid int",
        ),
        (
            "raw_payments",
            [PAYMENT_HEADER + "o,card,1,Infinity\n"],
            "payment_value is not a valid double",
        ),
        (
            "raw_payments",
            [
                PAYMENT_HEADER + "o,card,1,2\n",
                "payment_type,order_id,a,b\ncard,o,1,2\n",
            ],
            "lacks the",
        ),
        (
            "raw_orders",
            [ORDER_HEADER + "o,c,new,2017-02-30 10:00:00,,\n"],
            "not a valid timestamp_ntz",
        ),
    ],
)
def test_malformed_extract_raises(spark, tmp_path, name, contents, complaint):
    with pytest.raises(Exception, match=complaint):
        Extracts(spark, write_landing_files(tmp_path, name, *contents))[name]


def test_missing_extract_raises(spark, tmp_path):
    with pytest.raises(ExtractError, match="no extract raw_sellers"):
        tables.dim_seller(spark, str(tmp_path))


def test_parquet_extracts_require_only_selected_columns(spark, tmp_path):
    orders = extract_table("raw_orders", numbered(("o", "c", "new", None, None, None)))
    pq.write_table(
        orders.select(["order_status", "row_no"]), tmp_path / "raw_orders.parquet"
    )
    pq.write_table(orders, tmp_path / "raw_customers.parquet")
    assert sorted_rows(tables.dim_order_status(spark, str(tmp_path))) == [(1, "new")]
    with pytest.raises(ExtractError, match="order_id"):
        Extracts(spark, str(tmp_path)).read("raw_orders", "order_id")
    with pytest.raises(ExtractError, match="must have 5 columns"):
        tables.dim_customer(spark, str(tmp_path))


def test_csv_round_trip_preserves_text_and_timestamps(spark, tmp_path):
    # Synthetic edge-case text.
    tokens = [*'",\\\n\r \t\0\x1a#;\ufeff\u2028é🙂', "\r\n", "NA"]
    timestamps = [
        None,
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2017, 10, 15, 0, 30, 0, 1),
    ]
    rng = Random(1)
    texts = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3000)
    ]
    reviews = [
        (review_id, order_id, -(2**31), comment, *rng.choices(timestamps, k=2))
        for review_id, order_id, comment in texts
    ]
    source = write_extracts(tmp_path, raw_reviews=numbered(*reviews, (None,) * 6))
    assert_matches_sql(
        ingest.review_csv_round_trip(spark, source),
        sql_for("review_csv_round_trip"),
        source,
    )


def test_every_order_record_is_stored_as_accepted_or_rejected(spark, messy, target):
    accepted_count = ingest.read_order_files(spark, messy, target).count()
    rejected_rows = TableStore(spark, target).read("rejected_order_records").collect()
    assert {row.reason for row in rejected_rows} == {
        "bad_header",
        "bad_field_count",
        "no_order_id",
        "bad_time",
    }
    assert accepted_count + len(rejected_rows) == sum(
        row.records for row in ingest.order_file_audit(spark, messy).collect()
    )


def test_unreadable_fx_responses_are_reported(spark, tmp_path, target):
    # Synthetic responses, each with a single defect.
    bodies = [
        None,
        "503 busy",
        '{"rates": [{"mid": 1}',
        '{"rates": []}, 1',
        '{"error": 1}',
        '{"rates": []}',
    ]
    responses = list(enumerate(bodies, 1))
    assert tables.fx_quotes(
        spark, write_extracts(tmp_path, fx_payloads=responses), target
    ).isEmpty()
    unreadable_df = (
        TableStore(spark, target).read(tables.UNREADABLE_RESPONSES_TABLE).drop("body")
    )
    assert sorted_rows(unreadable_df) == [
        (1, "no_body"),
        (2, "not_json"),
        (3, "not_json"),
        (4, "not_json"),
        (5, "no_rates"),
    ]


def test_invalid_fx_response_field_does_not_affect_other_fields(spark, tmp_path):
    # A synthetic response with a duplicate key, a nested number and an infinite rate.
    body = '{"code": "BRL", "code": "BRL", "rates": [{"no": {"a": 1}, "mid": 1.5}, {"no": "7/Q", "mid": 1e999}]}'
    quotes_df = tables.fx_quotes(
        spark, write_extracts(tmp_path, fx_payloads=[(1, body)])
    )
    assert sorted_rows(quotes_df) == [
        (1, 1, None, None, 1.5),
        (1, 2, "7/Q", None, None),
    ]


def test_append_conformed_orders_recreates_table_on_rerun(spark, messy, target):
    first_run_rows = sorted_rows(ingest.append_conformed_orders(spark, messy, target))
    assert (
        sorted_rows(ingest.append_conformed_orders(spark, messy, target))
        == first_run_rows
    )
