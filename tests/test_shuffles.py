"""Test the jobs' shuffle behavior when no table is small enough to broadcast."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.made_up import at, make_change, make_df, make_order_line, order, write_export
from tillhouse.changes import incremental
from tillhouse.changes.merge import merge_changes
from tillhouse.models.recommendations import cluster_customers
from tillhouse.operators import communities, screening
from tillhouse.operators.cooccurrence import frequent_itemsets
from tillhouse.operators.joins import skew_join
from tillhouse.plans import gold, silver
from tillhouse.plans.ingest import load_bronze
from tillhouse.plans.mart import build_mart
from tillhouse.quality.profiling import profile_duplicate_keys
from tillhouse.quality.validation import order_item_validation
from tillhouse.reports.products import product_weekly_by_year
from tillhouse.schema import ENTITIES
from tillhouse.session import IDS_PER_PARTITION_CONF
from tillhouse.sources import keyed
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

RUN_DATE = date(2024, 1, 15)
ORDERS = [
    order(str(n), when=f"{date(2023, 1, 2) + timedelta(n)} 10:00:00")
    for n in range(360)
]
LINES = [make_order_line(str(n), str(n // 3), str(n % 3)) for n in range(1_080)]
PRODUCTS = [(str(n), f"name {n}", "kind", "text") for n in range(3)]
CHANGES = [
    make_change(n, "U", at(1), make_order_line(str(n), str(n // 3), "0", "5"))
    for n in (0, 450, 900)
]
SMALL_ROW_LIMIT = 50


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int
    size: int


class Shuffles(list):
    def rows_with(self, *columns):
        return sum(shuffle.rows for shuffle in self if shuffle.columns >= set(columns))


def find_shuffles(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return find_shuffles(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return find_shuffles(plan.plan())
    children = plan.children()
    shuffles = [
        shuffle
        for n in range(children.size())
        for shuffle in find_shuffles(children.apply(n))
    ]
    if node_type == "ShuffleExchangeExec":
        write_metrics = [
            plan.metrics().apply(f"shuffle{n}Written").value()
            for n in ("Records", "Bytes")
        ]
        shuffles.append(Shuffle(set(plan.schema().fieldNames()), *write_metrics))
    return shuffles


@pytest.fixture
def watch(configure, monkeypatch):
    """Return a function that disables auto-broadcast and records each Parquet write's shuffles."""
    configure({IDS_PER_PARTITION_CONF: 150})
    shuffles = Shuffles()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        shuffles.extend(find_shuffles(execution.executedPlan()))
        original_write(writer, *args, **kwargs)

    def start_recording():
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        return shuffles

    return start_recording


@pytest.fixture
def shop(spark, tmp_path):
    tables = {"order": ORDERS, "order_item": LINES, "product": PRODUCTS}
    return InputTables(
        spark, write_export(tmp_path / "shop", **tables, order_item_change=CHANGES)
    )


def test_saturated_bloom_filter_loses_no_rows(spark, monkeypatch):
    monkeypatch.setattr(screening, "_FILTER_WORDS", 2)
    df = make_df(spark, [(None,), *[(str(n // 2),) for n in range(400)]], "k string")
    keys_df = materialize(
        make_df(spark, [(None,), *[(str(n),) for n in range(40)]], "k string")
    )
    assert 81 < screening.split_by_bloom_filter(df, keys_df).possible.count() < 401
    assert_same_rows(
        screening.bloom_semi_join(df, keys_df, "k"), df.join(keys_df, "k", "semi")
    )
    assert_same_rows(
        screening.bloom_anti_join(df, keys_df, "k"), df.join(keys_df, "k", "anti")
    )


def test_restatement_aggregates_only_changed_weeks(spark, shop, watch):
    lake = gold.open_lake_with_silver(spark, shop.folder, None)
    gold.build_gold(spark, lake.root, RUN_DATE)
    shuffles = watch()
    outputs = incremental.apply_change_feeds(
        lake, shop["order_change"], shop["order_item_change"], RUN_DATE
    )
    totals_df = outputs[incremental.RESTATED_PRODUCTS].select(
        "old_quantity", "new_quantity"
    )
    assert_same_rows(totals_df, [(7.0, 11.0)] * 3)
    assert (
        silver.is_silver_current(lake)
        and shuffles.rows_with("line_count") < SMALL_ROW_LIMIT
    )


def test_customer_clusters_match_full_recompute_and_shuffle_purchases_once(
    spark, watch
):
    rng = random.Random(3)
    pairs = {
        (str(c), str(c % 4 * 6 + rng.randrange(9))) for c in range(60) for _ in range(4)
    }

    def assign_clusters(edges, labels):
        cluster_degrees = Counter(labels[b] for _, b in edges)
        degrees = Counter(a for a, _ in edges)
        edge_counts = Counter((a, labels[b]) for a, b in edges).items()
        candidates = sorted(
            (n - degrees[a] / len(edges) * cluster_degrees[label], label, a)
            for (a, label), n in edge_counts
        )
        gains = {a: gain for gain, _, a in candidates}
        return {a: label for _, label, a in candidates}, sum(gains.values()) / len(
            edges
        )

    (customer_labels, modularity), prev_modularity = (
        assign_clusters(pairs, {p: p for _, p in pairs}),
        -1,
    )
    while modularity - prev_modularity > 1e-6:
        product_labels, _ = assign_clusters([(p, c) for c, p in pairs], customer_labels)
        prev_modularity, (customer_labels, modularity) = modularity, assign_clusters(
            pairs, product_labels
        )

    shuffles = watch()
    actual_labels = dict(
        cluster_customers(
            make_df(spark, [*pairs], "customer_id string, product_id string")
        ).collect()
    )
    label_pairs = {
        (actual_labels[customer], label) for customer, label in customer_labels.items()
    }
    assert (
        len(label_pairs)
        == len(set(actual_labels.values()))
        == len(set(customer_labels.values()))
    )
    assert shuffles.rows_with("customer_id", "product_id") == len(pairs)


def test_silver_update_does_not_shuffle_unaffected_lines(spark, shop, watch):
    lake = gold.open_lake_with_silver(spark, shop.folder, None)
    shuffles = watch()
    incremental.apply_change_feeds(
        lake, shop["order_change"], shop["order_item_change"], RUN_DATE
    )
    assert shuffles.rows_with("order_item_id", "order_utc_date") < SMALL_ROW_LIMIT
    expected_df = silver.silver_lines(lake.read("bronze", "order_item"), shop)
    assert_same_rows(lake.read("silver", silver.SILVER_LINES), expected_df)


def test_merge_does_not_shuffle_unchanged_rows(shop, watch):
    lake = shop.lake(None, ["order_item"])
    shuffles = watch()
    merge_changes(lake, "order_item", shop["order_item_change"])
    expected = {row[0]: row for row in [*LINES, *[change[4:] for change in CHANGES]]}
    assert_same_rows(lake.read("bronze", "order_item"), list(expected.values()))
    assert shuffles.rows_with("unit_price") < SMALL_ROW_LIMIT


def test_silver_build_does_not_shuffle_enriched_lines(spark, shop, watch):
    lake = shop.lake(None, silver.SILVER_INPUTS)
    shuffles = watch()
    silver_df = silver.build_silver(spark, lake.root)[silver.SILVER_LINES]
    assert shuffles.rows_with("order_item_id", "order_utc_date") == 0
    assert shuffles.rows_with("order_item_id", "order_item_status") == len(LINES)
    assert_same_rows(silver_df, silver.silver_lines(shop["order_item"], shop))


def test_large_partitions_hot_keys_and_orphans_are_spread_across_tasks(
    spark, shop, configure, monkeypatch
):
    configure(
        {
            "spark.tillhouse.crowdedKeyRows": 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(keyed, "_ROWS_PER_TASK", 200)
    skewed_lines = [make_order_line(f"x{n}", None) for n in range(900)] + [
        make_order_line(f"y{n}", "7") for n in range(150)
    ]
    lines_df = make_df(spark, LINES + skewed_lines, "order_item")
    partitioned_df = silver.build_partitioned_silver_lines(
        lines_df, shop, keyed.PartitionLayout("order_id", 150, 3)
    )
    assert_same_rows(
        partitioned_df.select(*silver.SILVER_COLUMNS),
        silver.silver_lines(lines_df, shop),
    )
    assert (
        max(
            Counter(
                partitioned_df.selectExpr("spark_partition_id()").collect()
            ).values()
        )
        < 300
    )


def test_validation_shuffles_only_potentially_invalid_lines(spark, tmp_path, watch):
    invalid_lines = [
        make_order_line("a", "none", "0"),
        make_order_line("b", "1", "none"),
        make_order_line("c", None, None),
        LINES[0],
    ]
    export = write_export(
        tmp_path, order=ORDERS, order_item=LINES + invalid_lines, product=PRODUCTS
    )
    shuffles = watch()
    rejected_df = order_item_validation(spark, export).select(
        "order_item_id", "problems"
    )
    foreign_key_errors = {
        "a": "unknown_order",
        "b": "unknown_product",
        "c": "unknown_order,unknown_product",
    }
    assert_same_rows(
        rejected_df, [*foreign_key_errors.items(), *[("0", "repeated_id")] * 2]
    )
    # Without broadcast joins, even the status lookup shuffles all lines once.
    assert shuffles.rows_with("unit_price") < len(LINES) + SMALL_ROW_LIMIT


def test_facts_are_not_shuffled_after_order_join(shop, lake, watch):
    shuffles = watch()
    build_mart(shop, lake)
    assert lake.read("mart", "fact_order_line").count() == len(LINES)
    assert shuffles.rows_with("order_item_id", "currency") == 0


def test_silver_append_does_not_shuffle_enriched_lines(shop, watch):
    lake = shop.lake(
        None, [name for name in silver.SILVER_INPUTS if name != "order_item"]
    )
    shuffles = watch()
    incremental.append_order_lines(lake, shop["order_item"])
    assert (
        shuffles.rows_with("order_item_id", "order_utc_date")
        == shuffles.rows_with("customer_id")
        == 0
    )
    expected_df = silver.silver_lines(shop["order_item"], shop)
    assert_same_rows(lake.read("silver", silver.SILVER_LINES), expected_df)


def test_weekly_totals_are_aggregated_and_sorted_in_one_shuffle(spark, shop, watch):
    lake = gold.open_lake_with_silver(spark, shop.folder, None)
    shuffles = watch()
    gold.build_gold(spark, lake.root, RUN_DATE)
    assert (
        sum(
            "order_week" in s.columns and "order_year" not in s.columns
            for s in shuffles
        )
        == 1
    )


def test_stored_tables_use_configured_compression_codec(shop, lake, configure):
    def write_and_get_codec():
        lake.store("bronze", "order", shop["order"])
        file = next(Path(lake.table("bronze", "order").path).glob("*.parquet"))
        return pq.read_metadata(file).row_group(0).column(0).compression

    assert write_and_get_codec() == "ZSTD"
    configure({"spark.tillhouse.compression": "snappy"})
    assert write_and_get_codec() == "SNAPPY"


def test_skew_join_adds_little_shuffle_overhead_to_plain_join(spark, watch):
    ids_df = spark.range(0, 50_000, 1, 2).selectExpr("string(id) AS k")
    shuffles = watch()
    materialize(ids_df.join(ids_df, "k"))
    materialize(skew_join(ids_df, ids_df, "k"))
    assert shuffles[-1].size < 1.2 * shuffles[0].size


def test_duplicate_key_audit_shuffles_only_duplicate_rows(spark, watch):
    lines_df = make_df(
        spark, [*LINES, make_order_line("0", "0", "0", "9")], "order_item"
    )
    shuffles = watch()
    assert_same_rows(
        materialize(profile_duplicate_keys(lines_df)), [("0", 2, 2, "quantity")]
    )
    assert shuffles.rows_with("unit_price") < SMALL_ROW_LIMIT


def test_each_frequent_itemset_occurrence_is_grouped_once(spark, watch):
    rows = [(str(group), item) for group in range(20) for item in "abc"]
    shuffles = watch()
    itemsets_df = frequent_itemsets(
        make_df(spark, rows, "group string, item string"), 10, min_size=3
    )
    assert [tuple(row) for row in itemsets_df.collect()] == [(["a", "b", "c"], 20)]
    grouped_row_count = sum(
        s.rows for s in shuffles if "group" in s.columns and "item_a" not in s.columns
    )
    assert grouped_row_count <= 20 * (3 + 3 + 1)


def test_product_name_lookup_uses_shuffled_hash_join_without_sort(shop, watch, capsys):
    watch()
    silver.with_product_name(shop["order_item"], shop).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan


def test_weekly_totals_join_product_names_after_aggregation(spark, tmp_path, watch):
    lines = [
        make_order_line("a", "0", "0", "2"),
        make_order_line("b", "0", "0", "3"),
        make_order_line("c", "1", "0", "4"),
    ]
    export = write_export(
        tmp_path, order=ORDERS, order_item=lines * 100, product=PRODUCTS * 2
    )
    shuffles = watch()
    weekly_df = materialize(product_weekly_by_year(spark, export))
    assert_same_rows(weekly_df, [("0", "name 0", 2023, 1, 1_800.0, 2)])
    assert shuffles.rows_with("quantity", "order_week") == 0


def test_export_load_shuffles_only_out_of_range_rows(spark, tmp_path, lake, watch):
    out_of_range_lines = [
        make_order_line("900", "1", "0"),
        make_order_line(None, "1", "0"),
        make_order_line("x", "1", "0"),
    ]
    folder = str(tmp_path / "lines of 100%")
    for rows in (LINES[:600] + out_of_range_lines, LINES[600:]):
        make_df(spark, rows, "order_item").coalesce(1).write.parquet(
            folder, mode="append"
        )
    shuffles = watch()
    loaded_df = lake.load("order_item", spark.read.parquet(folder), len(LINES))
    assert 0 < shuffles.rows_with("unit_price") <= len(out_of_range_lines)
    assert_same_rows(loaded_df, LINES + out_of_range_lines)
    matched_df = lake.keyed_input("order_item").rows_for(
        make_df(spark, out_of_range_lines, "order_item")
    )
    assert_same_rows(
        matched_df, [LINES[900], out_of_range_lines[0], out_of_range_lines[2]]
    )


def test_export_read_in_multiple_scans_returns_each_row_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_ROWS_PER_TASK", 10)
    for n in range(6):
        ids = "\n".join(map(str, range(n * 100, n * 100 + 100)))
        (tmp_path / f"part {n} é%.csv").write_text(ids)
    df = spark.read.csv(str(tmp_path), "id string")
    partitioned_df = keyed.PartitionLayout("id", 150, 4).divide_export(df)
    assert_same_rows(partitioned_df, [(str(n), str(n // 150)) for n in range(600)])


def test_compressed_exports_are_partitioned_by_actual_row_count(
    spark, shop, lake, tmp_path, watch
):
    for name in ENTITIES:
        shop[name].write.csv(
            str(tmp_path / f"{name}.csv"), header=True, compression="gzip"
        )
    shuffles = watch()
    assert_same_rows(load_bronze(spark, str(tmp_path), lake.root)["order_item"], LINES)
    assert lake.keyed_input("order_item").layout.slice_count == 8
    assert shuffles.rows_with("unit_price") == 0


def test_product_metrics_are_aggregated_and_partitioned_in_one_shuffle(
    spark, shop, watch
):
    lake = gold.open_lake_with_silver(spark, shop.folder, None)
    shuffles = watch()
    gold.build_gold(spark, lake.root, RUN_DATE)
    assert shuffles.rows_with("product_name", "order_year") == len(LINES)
    expected_df = gold.compute_product_metrics(lake.read("silver", silver.SILVER_LINES))
    assert_same_rows(lake.read("state", gold.PRODUCT_FIGURES), expected_df)


def test_hot_and_null_product_keys_are_pre_aggregated(spark, configure, watch):
    configure({"spark.tillhouse.crowdedKeyRows": 20})
    lines_df = spark.range(0, 2_001, 1, 2).selectExpr(
        "CASE WHEN id = 0 THEN 'rare' WHEN id <= 1000 THEN 'best' END AS product_id",
        *[
            "'name' AS product_name",
            "'Open' AS order_status",
            "string(id % 4) AS quantity",
        ],
        *["2023 AS order_year", "1 AS order_month", "2 AS order_week"],
    )
    lines_df = materialize(lines_df)
    shuffles = watch()
    metrics_df = materialize(
        gold.compute_partitioned_product_metrics(
            lines_df, keyed.PartitionLayout("product_id", 10, 3)
        )
    )
    expected = [("rare", 1, 0.0), ("best", 1_000, 1_500.0), (None, 1_000, 1_500.0)]
    assert_same_rows(
        metrics_df.select("product_id", "line_count", "total_quantity"), expected
    )
    assert shuffles.rows_with("product_name") < SMALL_ROW_LIMIT


@pytest.mark.parametrize("hub_links", [100_000, 20])
def test_community_detection_shuffles_each_edge_at_most_once_per_iteration(
    spark, configure, monkeypatch, watch, hub_links
):
    configure({"spark.tillhouse.crowdedKeyRows": hub_links})
    edges = [(hub, f"{hub}{n}", 3) for hub in "ab" for n in range(40)]
    edges += [(f"c{m}", f"c{n}", 3) for m in range(15) for n in range(m)]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    edges_df = materialize(
        make_df(spark, symmetric_edges, "source string, target string, weight bigint")
    )
    expected = {
        node: "c0" if node[0] == "c" else node[0] for node, _, _ in symmetric_edges
    }
    shuffles, rows_per_iteration = watch(), []

    def materialize_and_record(df):
        shuffles.clear()
        materialized_df = materialize(df)
        if "quality_before" in df.columns:
            rows_per_iteration.append(
                shuffles.rows_with("weight") + shuffles.rows_with("tie")
            )
        return materialized_df

    monkeypatch.setattr(communities, "materialize", materialize_and_record)
    assert_same_rows(communities.detect_communities(edges_df), list(expected.items()))
    unshuffled_edge_count = 80 if hub_links < 40 else 0
    assert (
        rows_per_iteration[0]
        == len(symmetric_edges) + len(expected) - unshuffled_edge_count
    )
    assert max(rows_per_iteration) <= len(symmetric_edges) + len(expected)


def with_broadcast_lookups(inputs):
    lookups = {name: inputs[name].hint("broadcast") for name in silver.LOOKUPS}
    return InputTables(inputs.spark, inputs.folder, **lookups)


def test_silver_build_shuffles_each_line_once_without_calendar_columns(
    spark, tmp_path, watch
):
    unmatched_lines = [
        make_order_line("a", None, "1"),
        make_order_line("b", "none", "2"),
        make_order_line("c", "1", None),
        make_order_line("d", "1", "01"),
    ]
    lines = [*LINES, *unmatched_lines, LINES[0]]
    products = [*PRODUCTS, ("2", "other", "kind", "text")]
    export = write_export(tmp_path, order=ORDERS, order_item=lines, product=products)
    inputs = with_broadcast_lookups(InputTables(spark, export))
    layout = keyed.PartitionLayout("order_id", 150, 3)
    shuffles = watch()
    silver_df = materialize(
        silver.build_partitioned_silver_lines(inputs["order_item"], inputs, layout)
    )
    assert shuffles.rows_with("order_item_id") == len(lines)
    assert (
        shuffles.rows_with("order_week") == 0
        and shuffles.rows_with("product_name") < SMALL_ROW_LIMIT
    )
    order_dates = {row[0]: row[-1][:10] for row in ORDERS}
    expected = [
        (line_id, name, order_dates.get(order_id))
        for line_id, order_id, product_id, *_ in lines
        for name in [row[1] for row in products if row[0] == product_id] or [None]
    ]
    assert_same_rows(
        silver_df.select("order_item_id", "product_name", "order_date"), expected
    )


def test_silver_lines_for_export_are_shuffled_once(shop, watch):
    expected_df = materialize(silver.silver_lines(shop["order_item"], shop))
    inputs = with_broadcast_lookups(shop)
    shuffles = watch()
    assert_same_rows(
        materialize(silver.silver_lines(shop["order_item"], inputs)), expected_df
    )
    assert shuffles.rows_with("order_item_id") == len(LINES)


def test_compressed_export_without_broadcasts_matches_uncompressed_export(
    spark, awkward_export, tmp_path, configure
):
    uncompressed_df = silver.csv_sink(
        spark, awkward_export, str(tmp_path / "plain"), compression="none"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_rows(
        silver.csv_sink(spark, awkward_export, str(tmp_path / "packed")),
        uncompressed_df,
    )
    assert {file.suffix for file in tmp_path.glob("plain/part-*")} == {".csv"}
    assert {file.suffix for file in tmp_path.glob("packed/part-*")} == {".gz"}
