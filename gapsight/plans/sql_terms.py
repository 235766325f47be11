"""Shared DuckDB SQL fragments for the library's domain concepts.

Most queries have a reference SQL statement that defines the expected result as simply as possible.
The statements are built from these fragments, and the tests check each query against its reference.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from gapsight.schemas import ORDER_COLUMNS, REPORT_COLUMN_RENAMES, TEXT

IS_PARTNER = "contains(upper(call_type), 'PARTNER')"
ORDER_KEY_LIST = "order_no, customer_id, order_item_suffix, created_date"
ORDER_COLUMN_LIST = ", ".join(ORDER_COLUMNS)
RENAMED_COLUMN_LIST = ", ".join(
    f"{c} AS {REPORT_COLUMN_RENAMES.get(c, c)}" for c in ORDER_COLUMNS
)

ON_REPORT_DAY = "created_date = DATE '2024-02-29'"
IN_REPORT_PERIOD = "created_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'"
REPORT_DAYS = "(SELECT DATE '2023-12-01' + n::INT AS day FROM range(91) t(n))"

# Join conditions between an order o, a product contract p and a customer contract c.
SAME_ITEM = "p.customer_key = o.customer_id AND p.item_suffix = o.order_item_suffix"
MATCHES = f"{SAME_ITEM} AND o.created_date BETWEEN p.product_start_date AND p.product_end_date"
IS_ACTIVE = "c.customer_key = o.customer_id AND o.created_date BETWEEN c.start_date AND c.expire_date"


def is_gap_sql(
    contracts_table: str = "product_contracts", matches: str = MATCHES
) -> str:
    """Build a SQL predicate that tests whether order ``o`` is a gap against ``contracts_table``."""
    subquery = f"SELECT 1 FROM {contracts_table} p WHERE {matches}"
    return f"(NOT EXISTS ({subquery}) OR EXISTS ({subquery} AND p.contract_id IS NULL))"


PARTNER_ROWS = (
    f"(SELECT * FROM service_orders WHERE created_date IS NOT NULL AND {IS_PARTNER})"
)
ORDERS = f"(SELECT DISTINCT {ORDER_KEY_LIST} FROM {PARTNER_ROWS})"
ARRIVALS = f"""(
    SELECT {ORDER_KEY_LIST}, min(loaded_at) AS loaded_at FROM {PARTNER_ROWS} GROUP BY ALL
)"""
RECORDS = f"(SELECT DISTINCT {ORDER_COLUMN_LIST} FROM {PARTNER_ROWS})"
JUDGED_ORDERS = f"(SELECT o.*, {is_gap_sql()} AS is_gap FROM {ORDERS} o)"
JUDGED_RECORDS = f"(SELECT o.*, {is_gap_sql()} AS is_gap FROM {RECORDS} o)"

PERIODS = """(
    SELECT DISTINCT contract_id, customer_key, item_suffix,
           product_start_date AS first_day, product_end_date AS last_day
    FROM product_contracts
    WHERE contract_id IS NOT NULL AND customer_key IS NOT NULL AND item_suffix IS NOT NULL
      AND product_start_date <= product_end_date
)"""

_COVERS = (
    f"SELECT 1 FROM {PERIODS} q "
    "WHERE q.customer_key = p.customer_key AND q.item_suffix = p.item_suffix "
    "AND {} BETWEEN q.first_day AND q.last_day"
)

# A span starts after an uncovered day and ends just before the next uncovered day.
SPANS = f"""(
    SELECT customer_key, item_suffix, opening.first_day, min(closing.last_day) AS last_day
    FROM (FROM {PERIODS} p WHERE NOT EXISTS ({_COVERS.format("p.first_day - 1")})) opening
    JOIN (FROM {PERIODS} p WHERE NOT EXISTS ({_COVERS.format("p.last_day + 1")})) closing
      USING (customer_key, item_suffix)
    WHERE closing.last_day >= opening.first_day
    GROUP BY ALL
)"""

VALID_CHANGES = """(
    SELECT DISTINCT * FROM product_contract_changes
    WHERE contract_id IS NOT NULL AND customer_key IS NOT NULL AND item_suffix IS NOT NULL
      AND change_type IN ('upsert', 'delete')
)"""

LAST_CHANGES = f"""(
    SELECT * FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, customer_key, item_suffix ORDER BY changed_at DESC, change_id DESC
    ) = 1
)"""


def appliance_rows_sql(source: str = "service_orders") -> str:
    """Build SQL for the rows that identify an appliance, adding ``model_no`` and ``serial_no``."""
    return f"""(
        SELECT *, upper(trim(item_model_no, ' ')) AS model_no,
               upper(trim(item_serial_no, ' ')) AS serial_no
        FROM {source}
        WHERE trim(item_model_no, ' ') <> '' AND regexp_matches(item_serial_no, '[1-9]')
    )"""


def report_sql(order_filter: str, first_run: bool = False) -> str:
    """Build the report SQL for ``order_filter``, excluding late-arriving rows if ``first_run``."""
    o_load_filter, p_load_filter, c_load_filter = (
        f"{alias}.loaded_at::DATE <= o.created_date" if first_run else "true"
        for alias in "opc"
    )
    active_contracts = (
        f"FROM customer_contracts c WHERE {IS_ACTIVE} AND {c_load_filter}"
    )
    return f"""(
        SELECT o.*,
               (SELECT min(c.customer_key) {active_contracts}) AS customer_key,
               (SELECT min(c.agreement_suffix) {active_contracts}) AS min_agreement_suffix
        FROM (
            SELECT DISTINCT {RENAMED_COLUMN_LIST}, p.contract_id AS product_contract_id,
                   p.product_start_date, p.product_end_date
            FROM (SELECT * FROM service_orders o WHERE {order_filter} AND {o_load_filter}) o
            LEFT JOIN product_contracts p ON {MATCHES} AND {p_load_filter}
            WHERE p.contract_id IS NULL
        ) o
    )"""


DAILY_REPORT = report_sql(f"{IS_PARTNER} AND {ON_REPORT_DAY}")
PERIOD_REPORTS = report_sql(f"{IS_PARTNER} AND {IN_REPORT_PERIOD}")


def columns_from_csv_sql(schema: StructType) -> str:
    """Build a select list for ``schema`` that mimics a CSV round trip by nulling empty strings."""
    return ", ".join(
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.dataType == TEXT
            else field.name
        )
        for field in schema
    )
