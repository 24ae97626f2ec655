"""End-to-end tests of the daily CSV-to-warehouse pipeline against hand-computed results."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock, call

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df
from tillhouse.cli import main
from tillhouse.functions.dates import today
from tillhouse.plans import gold, steps
from tillhouse.plans.adhoc import run_sql
from tillhouse.plans.ingest import (
    load_bronze,
    summarize_load,
    load_setup,
    list_lookup_entries,
)
from tillhouse.plans.publish import publish
from tillhouse.plans.refresh import DailyRun, refresh
from tillhouse.session import TABLE_FORMAT_CONF
from tillhouse.sources.warehouse import open_warehouse, create_scratch_warehouse

RAW_FILES = {
    "order": [
        "order_id,status,order_amount,currency,order_date",
        "1,1,10.50,USD,2023-12-05 10:00:00",
        "2,2,99,USD,2023-12-05 11:00:00",
        "3,9,5,EUR,2023-12-05 12:00:00",
        "4,,7,USD,2023-12-06 09:00:00",
        "10,3,x,USD,2022-12-06 08:00:00",
        "11,1,4,USD,12/7/2023",
        "12,3,1,USD,2021-01-01 00:00:00",
    ],
    "order_item": [
        "order_item_id,order_id,product_id,quantity,status",
        "1,1,1,2,1",
        "2,1,2,3,5",
        "3,2,1,50,1",
        "4,3,1,60,1",
        "5,10,1,4,6",
        "6,77,1,70,1",
        "7,1,8,1,7",
        "8,11,2,5,4",
    ],
    "product": ["product_id,product_name", "1,Widget", "2,Gadget"],
    "customer": ["any.name,at all", "é\U0001f381,", "é\U0001f381,"],
    "address": ["address_id"],
    "payment": ["payment_id,amount", "1,5"],
    "payment_method": ["payment_method_id", "1"],
    "order_status_lookup": [
        "\ufefforder_status_lookup_id,order_status",
        "1,Open",
        "2,Canceled",
        "3,Done",
    ],
    "order_item_status_lookup": [
        "\ufefforder_item_status_lookup_id,order_item_status",
        "1,New",
    ],
}
RUN_DATE = date(2024, 1, 15)
EXPECTED_REPORTS = {
    gold.ORDERS_BY_DATE: [
        ("2023-12-05", 2),
        ("2022-12-06", 1),
        ("2021-01-01", 1),
        (None, 1),
    ],
    gold.TOTAL_BY_DATE: [
        ("2023-12-05", 15.5),
        ("2022-12-06", None),
        ("2021-01-01", 1.0),
        (None, 4.0),
    ],
    gold.PRODUCT_WEEKLY: [
        ("1", "Widget", 49, 6.0),
        ("2", "Gadget", None, 5.0),
        ("2", "Gadget", 49, 3.0),
        ("8", None, 49, 1.0),
    ],
    gold.TOP_PRODUCTS: [("1", "Widget", 6.0), ("2", "Gadget", 3.0), ("8", None, 1.0)],
}


def write_raw_files(folder, **overrides):
    folder.mkdir(exist_ok=True)
    for name, lines in {**RAW_FILES, **overrides}.items():
        if lines is not None:
            (folder / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def assert_reports(tables):
    assert set(tables) == set(EXPECTED_REPORTS)
    for name, df in tables.items():
        assert_same_rows(df, EXPECTED_REPORTS[name])


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a lake and warehouse with two runs, the first with different order data and schema."""
    folder = tmp_path_factory.mktemp("daily")
    warehouse = create_scratch_warehouse(spark)
    root = str(folder / "lake")
    old_orders = [RAW_FILES["order"][0] + ",note", "1,1,5,USD,2020-12-01,hello"]
    refresh(
        spark,
        write_raw_files(folder / "yesterday", order=old_orders),
        root,
        warehouse,
        run_date=RUN_DATE,
    )
    run = refresh(
        spark, write_raw_files(folder / "today"), root, warehouse, run_date=RUN_DATE
    )
    return root, warehouse, run.tables("warehouse")


def test_refresh_overwrites_reports_from_previous_run(built):
    assert_reports(built[2])


def test_refresh_supports_orc_table_format(spark, configure, tmp_path):
    configure({TABLE_FORMAT_CONF: "orc"})
    raw_folder = write_raw_files(tmp_path / "raw")
    root = str(tmp_path / "lake")
    run = refresh(
        spark, raw_folder, root, create_scratch_warehouse(spark), run_date=RUN_DATE
    )
    assert_reports(run.tables("warehouse"))


def test_results_are_sorted(spark, built):
    root = built[0]
    line_ids = [
        row.order_item_id for row in steps.sort_order_lines(spark, root).collect()
    ]
    assert line_ids == list("61275834")
    daily_df = steps.sort_day_desc(spark, root).drop("order_total")
    assert collect_rows(daily_df) == EXPECTED_REPORTS[gold.ORDERS_BY_DATE]
    assert (
        collect_rows(steps.sort_product_week(spark, root))
        == EXPECTED_REPORTS[gold.PRODUCT_WEEKLY]
    )
    assert (
        collect_rows(gold.gold_top_products_last_month(spark, root))
        == EXPECTED_REPORTS[gold.TOP_PRODUCTS]
    )


def test_output_files_are_sorted(built):
    (silver_file,) = Path(built[0], "silver").rglob("*.parquet")
    assert pq.ParquetFile(silver_file).read()["order_item_id"].to_pylist() == list(
        "61275834"
    )
    for name, expected in EXPECTED_REPORTS.items():
        rows = pq.read_table(Path(built[0], "gold", name)).to_pylist()
        assert [tuple(row.values()) for row in rows] == expected


def test_top_products_by_year_excludes_earlier_years(spark, built):
    top_df = gold.top_products_last_month(
        steps.project_order_line(spark, built[0]), RUN_DATE, count=2, by_year=True
    )
    assert collect_rows(top_df) == [("2", "Gadget", 3.0), ("1", "Widget", 2.0)]


def test_top_products_breaks_ties_lexicographically_and_defaults_to_today(spark):
    last_month = (today().month - 2) % 12 + 1
    rows = [(str(n), "Thing", "1", "Open", last_month) for n in range(1, 13)]
    rows += [
        ("0", "Thing", "junk", "Open", last_month),
        ("00", "Thing", "9", "Open", today().month),
    ]
    schema = (
        "product_id string, product_name string, quantity string, order_status string"
    )
    top_df = gold.top_products_last_month(
        make_df(spark, rows, f"{schema}, order_month bigint")
    )
    assert [
        row.product_id for row in top_df.collect()
    ] == "1 10 11 12 2 3 4 5 6 7".split()


def test_ingest_accepts_any_header_and_keeps_duplicates(spark, tmp_path, lake):
    raw_folder = write_raw_files(tmp_path / "raw")
    bronze_tables = load_bronze(spark, raw_folder, lake.root)
    assert_same_rows(
        summarize_load({name: bronze_tables[name] for name in ("customer", "address")}),
        [
            ("customer", "any.name", 1, 2, 0, 4),
            ("customer", "at all", 2, 2, 2, 0),
            ("address", "address_id", 1, 0, 0, 0),
        ],
    )
    entries = collect_rows(
        list_lookup_entries(load_setup(spark, raw_folder, lake.root))
    )
    assert len(entries) == 4 and ("order_item_status_lookup", "1", "New") in entries


def test_ingest_reports_missing_input_and_writes_nothing(spark, tmp_path, lake):
    with pytest.raises(FileNotFoundError, match="payment.csv"):
        load_bronze(spark, write_raw_files(tmp_path / "raw", payment=None), lake.root)
    assert lake.table_names("bronze") == []
    with pytest.raises(ValueError, match="raw_folder"):
        load_setup(spark, "", lake.root)


def test_run_resumes_from_failed_stage(spark, tmp_path, lake):
    raw_folder = write_raw_files(tmp_path / "raw")
    warehouse = create_scratch_warehouse(spark)
    failed_run = DailyRun(
        spark, raw_folder, lake.root, warehouse, "monday", run_date=RUN_DATE
    )
    build_silver = failed_run.stages["silver"]

    def fail_after_write():
        build_silver()
        raise RuntimeError("lost the cluster")

    failed_run.stages["silver"] = fail_after_write
    with pytest.raises(RuntimeError, match="lost the cluster"):
        failed_run.attempt()
    assert lake.table_names("gold") == []
    with pytest.raises(ValueError, match="was started for"):
        DailyRun(
            spark, raw_folder, lake.root, warehouse, "monday", run_date=date(2024, 2, 1)
        )

    bronze_files = lake.read("bronze", "order").inputFiles()
    resumed_run = DailyRun(spark, raw_folder, lake.root, warehouse, "monday")
    resumed_run.attempt()
    assert_reports(resumed_run.tables("warehouse"))
    assert lake.read("bronze", "order").inputFiles() == bronze_files
    attempts = {(row.layer, row.attempt) for row in resumed_run.inventory().collect()}
    assert attempts == {
        ("setup", 1),
        ("bronze", 1),
        ("silver", 2),
        ("gold", 2),
        ("warehouse", 2),
    }


def test_publish_does_not_affect_other_layers(spark, built):
    root, warehouse, _ = built
    publish(spark, "setup", root, warehouse)
    assert warehouse.table_names("setup") == [
        "order_item_status_lookup",
        "order_status_lookup",
    ]
    assert warehouse.table_names("gold") == sorted(
        name.lower() for name in EXPECTED_REPORTS
    )
    with pytest.raises(FileNotFoundError, match="unknown"):
        warehouse.read("gold.unknown")
    with pytest.raises(FileNotFoundError, match="platinum"):
        publish(spark, "platinum", root, warehouse)


def test_published_table_persists_across_sessions_and_failed_writes(spark, lake):
    warehouse = create_scratch_warehouse(spark)
    spark.range(3).write.parquet(f"{lake.root}/gold/Plain")
    publish(spark, "gold", lake.root, warehouse.target)
    with pytest.raises(Exception, match="boom"):
        warehouse.replace(
            "gold.plain", spark.range(1).select(raise_error("boom").cast("long"))
        )
    assert_same_rows(warehouse.read("gold.plain"), [(0,), (1,), (2,)])

    database = warehouse.target.removeprefix("catalog:").partition("@")[0] + "gold"
    spark.sql(f"DROP TABLE {database}.plain")
    reopened_warehouse = open_warehouse(spark.newSession(), warehouse.target)
    assert reopened_warehouse.table_names("gold") == ["plain"]
    assert_same_rows(reopened_warehouse.read("gold.Plain"), [(0,), (1,), (2,)])
    assert spark.table(f"{database}.plain").count() == 3


def test_publish_does_not_overwrite_unrelated_table(spark):
    spark.sql("CREATE DATABASE taken_gold")
    spark.range(2).write.saveAsTable("taken_gold.thing")
    with pytest.raises(FileExistsError, match="another table"):
        open_warehouse(spark, "catalog:taken_").replace("gold.thing", spark.range(5))
    assert spark.table("taken_gold.thing").count() == 2


def test_bigquery_uses_fully_qualified_table_name():
    mock_spark, mock_df = MagicMock(), MagicMock()
    warehouse = open_warehouse(mock_spark, "bigquery:some-project/some-bucket")
    warehouse.replace("gold.orderByDate", mock_df)
    warehouse.read("gold.orderByDate")
    table_name = "some-project.gold.orderByDate"
    write_call = (
        call.write.format("bigquery")
        .mode("overwrite")
        .option("temporaryGcsBucket", "some-bucket")
    )
    assert mock_df.mock_calls == write_call.save(table_name).call_list()
    assert (
        mock_spark.mock_calls
        == call.read.format("bigquery").load(table_name).call_list()
    )


def test_run_sql_exposes_only_requested_layers_and_drops_temp_views(spark, built):
    statement = "SELECT (SELECT count(*) FROM order), (SELECT sum(order_count) FROM orderByDate)"
    assert collect_rows(run_sql(spark, built[0], ["bronze", "gold"], statement)) == [
        (7, 5)
    ]
    with pytest.raises(AnalysisException, match="orderByDate"):
        run_sql(spark, built[0], ["bronze"], statement)
    assert not spark.catalog.tableExists("order")


def test_run_sql_restores_existing_temp_views(spark, built):
    spark.range(99).createTempView("product")
    assert run_sql(spark, built[0], ["bronze"], "SELECT * FROM product").count() == 2
    assert spark.table("product").count() == 99
    spark.catalog.dropTempView("product")


def test_cli_runs_stages_individually(spark, tmp_path, lake):
    raw_args = ["--raw-folder", write_raw_files(tmp_path / "raw")]
    lake_args = ["--lake-root", lake.root]
    main(["setup", *raw_args, *lake_args])
    main(["bronze", *raw_args, *lake_args])
    main(["silver", *lake_args, "--no-sort"])
    main(["gold", *lake_args, "--run-date", str(RUN_DATE)])
    main(["publish", *lake_args, "--layer", "gold", "--warehouse", "catalog:by_hand_"])
    assert_reports(
        {name: spark.table(f"by_hand_gold.{name}") for name in EXPECTED_REPORTS}
    )


def test_cli_runs_query_with_parameters(spark, built, tmp_path):
    output_path = str(tmp_path / "out")
    query_args = ["query", "--name", "top_k_products", "--data-dir", built[0]]
    main([*query_args, "--parameters", "count=1", "--output", output_path])
    assert collect_rows(spark.read.parquet(output_path)) == [("2", "Gadget", 8.0)]
    with pytest.raises(ValueError, match="no parameter size"):
        main([*query_args, "--parameters", "size=1"])


def test_cli_prints_all_rows(spark, small_export, capsys):
    query_args = ["query", "--name", "daily_order_forecast", "--data-dir", small_export]
    main([*query_args, "--parameters", "run_date=2024-01-15"])
    header, *rows = capsys.readouterr().out.splitlines()
    assert header == "origin_day,order_day,forecast,actual" and len(rows) == 56
    assert rows[-1].startswith("2024-01-15,2024-02-11,")


def test_cli_reports_missing_argument_and_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["bronze", "--raw-folder", "somewhere"])
    assert "required: --lake-root" in capsys.readouterr().err
    main(["list"])
    assert "customer_rfm: Score customers" in capsys.readouterr().out
