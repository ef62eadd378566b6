"""Test that CSV files with quoted line breaks are read in parallel with every record intact."""

import csv
from random import Random

import pytest

from starforge.sources.landing import read_csv_inferred
from tests.metrics import recorded_stages, shuffled_rows


def read_records(spark, path):
    return [row[1:] for row in sorted(read_csv_inferred(spark, str(path)).collect())]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_tasks(spark, tmp_path, configure, ending):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    # Synthetic edge-case text. The first note is longer than an input split.
    notes = ["a\nb", '"\n\n"', '\n1,"x"\n', *['say "é", twice', "plain"] * 20]
    records = list(enumerate(["1,2\n" * 1500, *Random(1).choices(notes, k=6000)]))
    with (path := tmp_path / "notes.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([("id", "note"), *records])
    with recorded_stages(spark) as stages:
        assert read_records(spark, path) == records
    assert all(
        stage.numTasks() > 5 for stage in stages if stage.inputRecords() >= len(records)
    )
    assert shuffled_rows(stages) < len(records) / 2


# The irregular and malformed files below are synthetic.
@pytest.mark.parametrize(
    ("content", "records"),
    [
        (
            'id,note\n1,5" disk\n2,"a\nb"\n3,7" disk\n',
            [(1, '5" disk'), (2, "a\nb"), (3, '7" disk')],
        ),
        (
            '\ufeffid,note\n\n1,"a\r\n\nb\r"\n,\n2,"c\n"',
            [(1, "a\r\n\nb\r"), (None, None), (2, "c\n")],
        ),
    ],
)
def test_unescaped_quotes_and_blank_lines_preserve_record_boundaries(
    spark, tmp_path, content, records
):
    (path := tmp_path / "notes.csv").write_bytes(content.encode())
    assert read_records(spark, path) == records


@pytest.mark.parametrize("record", ['1,"a\nb",c', '"a\nb"'])
def test_field_count_mismatch_raises(spark, tmp_path, record):
    (path := tmp_path / "notes.csv").write_text(f"id,note\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_records(spark, path)
