"""End-to-end tests for the CLI commands."""

import pytest
from pyspark.sql import functions as F

from gapsight.cli import main
from gapsight.sources.catalog import create_scratch_database
from gapsight.storage.versioned import VersionedTable
from tests.support import (
    make_change,
    make_contract,
    write_landing_file,
    order,
    collect_sorted,
    write_tables,
)

REPORT_SOURCES = "service_orders product_contracts customer_contracts"
RANGE_ARGS = "--keyword partner --first-day 2024-02-28 --last-day 2024-02-29"


def build_source_args(data_dir, table_names, ending=".parquet"):
    return [
        f"--{name.replace('_', '-')}={data_dir}/{name}{ending}"
        for name in table_names.split()
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command, sources, output",
    [
        (f"backfill {RANGE_ARGS}", REPORT_SOURCES, "coverage_gaps/*/*.csv"),
        (f"catch-up {RANGE_ARGS}", REPORT_SOURCES, "coverage_gaps/*/_FINISHED-run-1-*"),
        (
            f"restate {RANGE_ARGS}",
            REPORT_SOURCES,
            "coverage_gaps_corrections/*/*.parquet",
        ),
        (
            "purge --cutoff 2024-03-01 --table OUT",
            REPORT_SOURCES,
            "service_orders/*/*.parquet",
        ),
        ("partners", f"{REPORT_SOURCES} partner_programs", "coverage_gaps/*/*/*.csv"),
        ("validate", REPORT_SOURCES, "service_orders_failures/*/*.parquet"),
        ("ingest-extracts", "order_extract_lines", "quarantine/*/*.parquet"),
        ("upsert-orders", "service_orders", "orders/*/*.parquet"),
        (
            "merge-changes",
            "product_contracts product_contract_changes",
            "contracts/*/*.parquet",
        ),
        (
            "merge-cases --keyword partner",
            "service_orders product_contracts",
            "cases/*/*.parquet",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_batch_commands(tmp_path, command, sources, output):
    write_tables(
        tmp_path, service_orders=[order(1)], partner_programs=[("p", "partner")]
    )
    args = [f"{tmp_path}/out" if arg == "OUT" else arg for arg in command.split()]
    main([*args, *build_source_args(tmp_path, sources), f"--output={tmp_path}/out"])
    assert list(tmp_path.glob(f"out/{output}"))


@pytest.mark.parametrize(
    "command, sources",
    [
        ("stream-report --keyword partner", REPORT_SOURCES),
        ("stream-unit-counts --keyword partner", "service_orders product_contracts"),
        ("stream-episodes --keyword partner", "service_orders product_contracts"),
        ("stream-open-gaps --keyword partner", "service_orders product_contracts"),
        ("stream-contract-state", "product_contract_changes"),
    ],
    ids=lambda text: text.split()[0],
)
def test_stream_commands(spark, tmp_path, capsys, command, sources):
    rows_by_table = {
        "service_orders": [order(1)],
        "product_contracts": [make_contract(1, customer=2)],
        "customer_contracts": [],
        "product_contract_changes": [make_change(1, "upsert", "2024-03-20")],
    }
    for name, rows in rows_by_table.items():
        write_landing_file(tmp_path / name, name, rows)
    main(
        [
            *command.split(),
            *build_source_args(tmp_path, sources, ending=""),
            f"--output={tmp_path}/out",
        ]
    )

    table = capsys.readouterr().out.strip()
    main(["compact-table", f"--table={table}"])
    main(["show-table", f"--table={table}", f"--export={tmp_path}/rows"])
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 1


def test_load_orders_then_backfill_then_load_history(spark, tmp_path):
    write_tables(
        tmp_path, service_orders=[order(1), order(1), order(2, created="2024-02-28")]
    )
    table = f"{create_scratch_database(spark)}.orders"
    main(
        [
            "load-orders",
            *build_source_args(tmp_path, "service_orders"),
            f"--table={table}",
        ]
    )

    contract_args = build_source_args(tmp_path, "product_contracts customer_contracts")
    output_arg = f"--output={tmp_path}/out"
    main(
        [
            "backfill",
            *RANGE_ARGS.split(),
            f"--service-orders={table}",
            *contract_args,
            output_arg,
        ]
    )
    main(["load-history", output_arg, f"--table={tmp_path}/history"])

    history_df = VersionedTable.open(spark, f"{tmp_path}/history").read()
    assert collect_sorted(history_df, "order_no", F.day("report_date")) == [
        (1, 29),
        (2, 28),
    ]


def test_trained_model_scores_bookings(spark, tmp_path):
    orders = [
        order(n, customer=n % 2, origin_code=["BATCH", "WEB"][n % 2])
        for n in range(100)
    ]
    write_tables(tmp_path, service_orders=orders, product_contracts=[make_contract(1)])
    common_args = [
        *build_source_args(tmp_path, "service_orders"),
        "--keyword=partner",
        f"--model={tmp_path}/m",
    ]
    main(
        [
            "train-gap-risk",
            *common_args,
            *build_source_args(tmp_path, "product_contracts"),
        ]
    )
    main(["score-bookings", *common_args, f"--export={tmp_path}/risks"])

    high_risk_df = spark.read.parquet(f"{tmp_path}/risks").filter("risk > 0.5")
    assert collect_sorted(high_risk_df, "customer_id") == [(0,)] * 50


def test_query_command_forwards_parameters(spark, tmp_path):
    write_tables(
        tmp_path,
        service_orders=[order(1), order(2, created="2020-01-01", call_type="x")],
    )
    args = f"--data {tmp_path} --export {tmp_path}/out --keyword X --as-of 2020-01-02".split()
    main(["query", "filter_conjunction", *args])
    assert [
        row.order_no for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ] == [2]

    with pytest.raises(SystemExit, match="takes no as_of and no keyword"):
        main(["query", "coverage_spans", *args])


def test_point_in_time_and_item_master_commands(spark, tmp_path):
    write_tables(tmp_path, service_orders=[order(1, brand_name="x")])
    source_args = build_source_args(
        tmp_path, f"{REPORT_SOURCES} product_contract_changes"
    )
    options = (
        "--keyword partner --day 2024-02-29 --moments 2024-02-29T11:00 2024-02-29T12:00"
    )
    main(["as-known", *source_args, *options.split(), f"--export={tmp_path}/known"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/known"), F.hour("known_at")
    ) == [(12,)]

    main(["build-item-master", source_args[0], f"--table={tmp_path}/master"])
    item_master_df = VersionedTable.open(spark, f"{tmp_path}/master").read()
    assert collect_sorted(item_master_df, "brand_name") == [("X",)]
