import json

import pytest

from starforge import TableStore
from starforge.cli import main
from starforge.jobs import all_jobs
from starforge.warehouse.tables import UNREADABLE_RESPONSES_TABLE


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_that_writes_tables_requires_target(messy, capsys):
    with pytest.raises(SystemExit):
        main(["dim_seller", "--source", messy])
    assert "--target" in capsys.readouterr().err


def test_passes_settings_to_job_and_prints_quality_issues(spark, messy, target, capsys):
    window_args = ["--rate-start", "2017-04-01", "--rate-end", "2017-04-30"]
    assert main(["dim_fx", "--source", messy, "--target", target, *window_args]) == 0
    assert TableStore(spark, target).read("dim_fx").count() == 30
    stdout = capsys.readouterr().out
    assert UNREADABLE_RESPONSES_TABLE in stdout and "not_json" in stdout


def test_output_option_writes_result_as_parquet(spark, messy, target):
    assert (
        main(["preview_rows", "--source", messy, "--rows", "7", "--output", target])
        == 0
    )
    assert spark.read.parquet(target).count() == 7


def test_extract_option_overrides_only_the_named_extract(
    spark, messy, tmp_path, target
):
    extract_path = tmp_path / "catalogue export.txt"
    extract_path.write_text("a,b,c,d,e,f,g,h,i\np,toys,,,,,,,\n")
    assert (
        main(
            [
                "dim_product",
                "--source",
                messy,
                "--extract",
                f"raw_products={extract_path}",
                "--target",
                target,
            ]
        )
        == 0
    )
    assert [
        row.category_en
        for row in TableStore(spark, target).read("dim_product").collect()
    ] == ["toys_en"]
