"""Tests for JDBC reads against an embedded Derby database."""

import json

import pytest

from gapsight.cli import main
from gapsight.sources.tables import REPORT_TABLES
from tests.support import (
    make_agreement,
    make_contract,
    read_csv_column,
    day,
    order,
    report_inputs,
)

AS_OF = day("2024-03-01")
SOURCES = [f"sales.{name}" for name in REPORT_TABLES]
MAX_BIGINT = 2**63 - 1


@pytest.fixture(scope="module")
def inputs(spark):
    orders = [order(n * 8, customer=n % 3) for n in range(-2000, 2000, 7)]
    orders += [
        order(None, customer=None, item=None, brand_name=""),
        order(
            MAX_BIGINT,
            customer=MAX_BIGINT,
            brand_name=" é🔧 ",
            plan_purchase_date="1900-01-01",
        ),
        order(-MAX_BIGINT - 1, customer=5, brand_name="long " * 10_000),
    ]
    return report_inputs(
        spark,
        orders,
        [make_contract(1), make_contract(None, 2)],
        [make_agreement(MAX_BIGINT, 3)],
    )


@pytest.fixture(scope="module")
def connection(inputs, tmp_path_factory):
    # Dummy credentials for testing only.
    credentials = {"user": "reporter", "password": "not-a-real-secret"}
    url = f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/data"
    for table_name, df in zip(SOURCES, vars(inputs).values()):
        df.write.jdbc(f"{url};create=true", table_name, properties=credentials)
    return {"url": url, **credentials}


def test_command_reads_jdbc_options_from_file(connection, tmp_path, capsys):
    options_path = tmp_path / "options.json"
    options_path.write_text(json.dumps({**connection, "fetchsize": 50}))
    main(
        f"daily --jdbc-options {options_path} --connections 3 --service-orders {SOURCES[0]} "
        f"--product-contracts {SOURCES[1]} --customer-contracts {SOURCES[2]} "
        f"--keyword partner --as-of {AS_OF} --output {tmp_path}".split()
    )
    assert str(MAX_BIGINT) in read_csv_column(
        capsys.readouterr().out.strip(), "order_no"
    )
