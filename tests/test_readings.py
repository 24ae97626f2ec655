"""Tests for parsing raw strings into typed values. Malformed inputs are synthetic."""

from datetime import date, datetime
from itertools import chain, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, run_sql, collect_rows
from tests.made_up import make_arrow_table, make_df
from tillhouse.functions import readings
from tillhouse.functions.dates import (
    iso_week_year,
    month_before,
    format_month,
    utc_date,
    utc_hour,
)

CASES = {
    readings.number: {
        "-3": -3.0,
        "\t1.5\n": 1.5,
        "1.2E+03": 1200.0,
        ".5": 0.5,
        "+2.": 2.0,
        **dict.fromkeys(
            ["$4", "4,50", "NaN", "Infinity", "1d", "1 2", ".", "٣", "1\u2028"]
        ),
    },
    readings.cents: {
        "1.005": 101,
        "-1.005": -101,
        "0.004999": 0,
        "1.0049999999999999999999999999999999999999999": 100,
        " 1.009E+02 ": 10090,
        "999999999999.99": 99_999_999_999_999,
        "0e99": 0,
        "1e-999999999": 0,
        **dict.fromkeys(["999999999999.995", "1e999999999", "n/a"]),
    },
    readings.code: {
        **dict.fromkeys(["2", "02", "2.0", "2.7", " +2\t", "2."], 2),
        "-2.9": -2,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "2e0", "2.x", "?", "pending"]),
    },
    readings.flag: {"true": True, " FALSE ": False, **dict.fromkeys(["t", "1", "yes"])},
    readings.instant: {
        "2023-12-05 10:00:00": datetime(2023, 12, 5, 10),
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        " 2023-12-05\t": datetime(2023, 12, 5),
        "2023-12-31T23:30:00-05:00": datetime(2024, 1, 1, 4, 30),
        " 2023-12-05 10:00:00.25Z ": datetime(2023, 12, 5, 10, 0, 0, 250_000),
        **dict.fromkeys(
            ["2023-02-30", "2023-12-05 25:61:00", "12/7/2023", "10:30", "2023"]
        ),
    },
    readings.written_date: {
        "2023-12-31T23:30:00-05:00": date(2023, 12, 31),
        " 2023-12-05 25:61:00": date(2023, 12, 5),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2023-12-055", "0000-00-00"]),
    },
}


@pytest.mark.parametrize("reading", CASES, ids=lambda parser: parser.__name__)
@pytest.mark.parametrize("ansi, zone", [(True, "UTC"), (False, "America/New_York")])
def test_parsers_are_independent_of_session_config(
    spark, configure, reading, ansi, zone
):
    configure({"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone})
    expected = {**CASES[reading], None: None, "": None, " ": None}
    input_df = make_df(
        spark, [(text,) for text in expected], "text string"
    ).repartition(1)
    assert dict(collect_rows(input_df.select("text", reading("text")))) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_parsers_match_duckdb_on_all_token_combinations(
    spark, configure, tmp_path, zone
):
    configure({"spark.sql.session.timeZone": zone})
    numbers = product(
        ["", " ", "+", "-"],
        ["", "0", "02", "2147483648"],
        ["", ".", ".995", ",5"],
        ["", "E+2", "x"],
    )
    timestamps = product(
        ["2024-02-29", "2023-02-29", "\t1969-12-31"],
        ["", " ", "T", "t"],
        ["", "23:59:59", "24:00:00", "00:00:60"],
        ["", ".5"],
        ["", "Z", "-05:30", "\n", "?"],
    )
    input_table = make_arrow_table(
        [("".join(parts),) for parts in chain(numbers, timestamps)], "text string"
    )
    pq.write_table(input_table, tmp_path / "texts.parquet")
    select_list = ", ".join("{{ %s(text) }}" % parser.__name__ for parser in CASES)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(
            "text", *[parser("text") for parser in CASES]
        ),
        run_sql(str(tmp_path), f"SELECT text, {select_list} FROM texts"),
    )


def test_line_cents_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [
        ("0.5", "0.05"),
        ("-0.5", "0.05"),
        ("0.145", "1"),
        ("2", "1.005"),
        ("two", "1"),
    ]
    result_df = make_df(spark, rows, "q string, p string").select(
        readings.line_cents("q", "p")
    )
    assert collect_rows(result_df) == [(3,), (-3,), (15,), (202,), (None,)]


def test_date_function_edge_cases(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    pre_epoch_ts = readings.instant(lit("1969-12-31 23:59:59.5"))
    result_df = spark.range(1).select(
        utc_date(pre_epoch_ts),
        utc_hour(pre_epoch_ts),
        iso_week_year(lit(date(2021, 1, 1))),
        month_before(lit(date(2024, 3, 31))),
        format_month(lit(date(2024, 3, 1))),
    )
    assert collect_rows(result_df) == [
        (date(1969, 12, 31), 23, 2020, date(2024, 2, 29), "2024-03")
    ]
