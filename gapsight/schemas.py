"""Schemas for the input tables and the report, with schema validation helpers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

# Accepted source types for each declared type. Types not listed here are not validated.
_ACCEPTED_TYPES = {DATE: [DATE], TIMESTAMP: [TIMESTAMP, TimestampType()]}


class SchemaError(ValueError):
    """A column is missing or has a type that would silently change results."""


def schema_of(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new columns. All fields are nullable."""
    types = {field.name: field.dataType for field in fields} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDER = schema_of(
    customer_id=BIGINT,
    order_item_suffix=INT,
    order_agreement_suffix=INT,
    service_unit_no=TEXT,
    order_no=BIGINT,
    plan_code=TEXT,
    plan_purchase_date=DATE,
    plan_start_date=DATE,
    plan_expire_date=DATE,
    original_third_party_id=TEXT,
    combined_third_party_id=TEXT,
    merchandise_code=TEXT,
    call_type=TEXT,
    origin_code=TEXT,
    created_date=DATE,
    created_unit_no=TEXT,
    created_employee_no=TEXT,
    status_code=TEXT,
    status_date=DATE,
    provider_code=TEXT,
    item_model_no=TEXT,
    item_serial_no=TEXT,
    brand_name=TEXT,
    scheduled_date=DATE,
)
ORDER_COLUMNS = tuple(ORDER.names)

SERVICE_ORDERS = schema_of(*ORDER, loaded_at=TIMESTAMP)

PRODUCT_CONTRACTS = schema_of(
    contract_id=BIGINT,
    customer_key=BIGINT,
    item_suffix=INT,
    product_start_date=DATE,
    product_end_date=DATE,
    loaded_at=TIMESTAMP,
)

CUSTOMER_CONTRACTS = schema_of(
    customer_key=BIGINT,
    agreement_suffix=INT,
    start_date=DATE,
    expire_date=DATE,
    loaded_at=TIMESTAMP,
)

PRODUCT_CONTRACT_CHANGES = schema_of(
    change_id=BIGINT,
    change_type=TEXT,
    contract_id=BIGINT,
    customer_key=BIGINT,
    item_suffix=INT,
    product_start_date=DATE,
    product_end_date=DATE,
    changed_at=TIMESTAMP,
)

ORDER_EXTRACT_LINES = schema_of(line_id=BIGINT, file_name=TEXT, raw_text=TEXT)

PARTNER_PROGRAMS = schema_of(program_code=TEXT, call_keyword=TEXT)

TABLES = {
    "service_orders": SERVICE_ORDERS,
    "product_contracts": PRODUCT_CONTRACTS,
    "customer_contracts": CUSTOMER_CONTRACTS,
    "product_contract_changes": PRODUCT_CONTRACT_CHANGES,
    "order_extract_lines": ORDER_EXTRACT_LINES,
    "partner_programs": PARTNER_PROGRAMS,
}

# Order columns that are renamed in the report.
REPORT_COLUMN_RENAMES = {"item_model_no": "model_no", "item_serial_no": "serial_no"}

REPORT = schema_of(
    *(
        StructField(REPORT_COLUMN_RENAMES.get(field.name, field.name), field.dataType)
        for field in ORDER
    ),
    product_contract_id=BIGINT,
    product_start_date=DATE,
    product_end_date=DATE,
    customer_key=BIGINT,
    min_agreement_suffix=INT,
)
REPORT_COLUMNS = tuple(REPORT.names)


def conform_to_schema(
    df: DataFrame, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` against the schema for ``table_name`` and select the declared columns.

    Column matching is case-insensitive, and only ``optional`` columns may be missing. Date columns
    must be dates, since a timestamp equals a report date only at midnight. Identifiers and suffixes
    keep their source types.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    expected_fields = [
        f
        for f in TABLES[table_name]
        if f.name in source_fields or f.name not in optional
    ]

    missing_columns = [
        field.name for field in expected_fields if field.name not in source_fields
    ]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )
    for field in expected_fields:
        source_type = source_fields[field.name].dataType
        if source_type not in _ACCEPTED_TYPES.get(field.dataType, [source_type]):
            expected = field.dataType.simpleString()
            actual = source_type.simpleString()
            raise SchemaError(
                f"{table_name}.{field.name} must be a {expected}, not {actual}"
            )
    return df.selectExpr(
        *(
            f"`{source_fields[field.name].name}` AS {field.name}"
            for field in expected_fields
        )
    )


def require_same_key_type(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> None:
    """Reject mismatched join key types, since Spark's implicit cast would match '002' to 2."""
    left_type = left.schema[left_key].dataType
    right_type = right.schema[right_key].dataType
    if left_type != right_type:
        raise SchemaError(
            f"join keys differ in type: {left_key} is {left_type.simpleString()}, "
            f"{right_key} is {right_type.simpleString()}"
        )
