"""Tests for CSV ingestion and export. The malformed lines are synthetic."""

import itertools

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df, write_export
from tillhouse.sources.csv_files import export_csv, read_csv, read_csv_export
from tillhouse.sources.csv_lines import csv_quarantine, csv_scan


def write_order_csv_export(folder, **files):
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    return write_export(
        folder, order_csv_line=[(i, *line) for i, line in enumerate(lines)]
    )


def test_read_csv_loads_header_columns_as_strings(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(
        '\ufeffid,label\n01, a \n2\n3,"x,\\"y\\"",extra\n4,""', encoding="utf-8"
    )
    df = read_csv(spark, str(path))
    assert df.dtypes == [("id", "string"), ("label", "string")]
    assert collect_rows(df) == [("01", " a "), ("2", None), ("3", 'x,"y"'), ("4", None)]


def test_export_csv_round_trips_special_characters(spark, tmp_path):
    combinations = [
        itertools.product('a",\\\n #', repeat=length) for length in range(5)
    ]
    texts = ["".join(chars) for chars in itertools.chain(*combinations)] + [
        "é\U0001f381"
    ]
    schema = "first string, id bigint, last string"
    export_csv(
        make_df(spark, [(t, i, t) for i, t in enumerate(texts)], schema),
        tmp_path / "out",
    )
    expected = [(t.strip() or None, i, t.strip() or None) for i, t in enumerate(texts)]
    assert_same_rows(read_csv_export(spark, tmp_path / "out", schema), expected)


def test_export_csv_does_not_overwrite_existing_output(spark, tmp_path):
    export_csv(spark.range(1), tmp_path / "out")
    with pytest.raises(AnalysisException, match="already exists"):
        export_csv(spark.range(5), tmp_path / "out")
    assert collect_rows(read_csv_export(spark, tmp_path / "out", "id bigint")) == [(0,)]


def test_csv_scan_parses_each_file_with_its_own_header(spark, tmp_path):
    long_note = '"' + 'a, \\"b\\" ' * 50_000 + '"'
    export_dir = write_order_csv_export(
        tmp_path,
        a=["\ufefforder_id,status", "1, 2", "", "  ", "1, 2", "2", '"",3,cut'],
        b=["note,status,order_id", f'{long_note},"1,5",9'],
        headless=[None, "5,1"],
    )
    assert_same_rows(
        csv_scan(spark, export_dir).select(
            "file_name", "order_id", "status", "currency"
        ),
        [
            ("a", "1", " 2", None),
            ("a", "1", " 2", None),
            ("a", "2", None, None),
            ("a", None, "3", None),
            ("b", "9", "1,5", None),
        ],
    )


def test_valid_lines_are_stored_and_malformed_lines_are_quarantined(
    spark, tmp_path, lake
):
    export_dir = write_order_csv_export(
        tmp_path / "export",
        a=["order_id,status", "1,", "2", "3,1,", ",1", ""],
        other=["id,status", "4,1"],
        headless=[None, "5,1"],
    )
    assert_same_rows(
        csv_quarantine(spark, export_dir, lake.root),
        [
            ("a", 3, "too_few_fields", "2"),
            ("a", 4, "too_many_fields", "3,1,"),
            ("a", 5, "no_order_id", ",1"),
            ("other", 2, "no_header", "4,1"),
            ("headless", 2, "no_header", "5,1"),
        ],
    )
    assert collect_rows(lake.read("bronze", "shop_order_valid")) == [("1", *[None] * 6)]
