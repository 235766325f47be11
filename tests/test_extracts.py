"""Tests that compare the extract parser with a character-by-character reference parser."""

from datetime import date

from gapsight.loads.extracts import (
    ingest_extracts,
    ingested_orders_table,
    order_extract_ingest,
    quarantined_lines_table,
)
from gapsight.schemas import BIGINT, DATE, INT, ORDER, ORDER_COLUMNS
from tests.support import make_df, collect_sorted, run_sql


def reference_split_record(record):
    """Split a CSV record into fields, or return None if it violates the quoting rules."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state, output_char = ("closed", "") if char == '"' else ("quoted", char)
        elif char == ",":
            state, output_char = "start", ""
            fields.append("")
        elif char == '"' and state != "bare":
            state, output_char = "quoted", char if state == "closed" else ""
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            state, output_char = "bare", char
        fields[-1] += output_char
    return None if state == "quoted" else fields


def reference_parse_value(text, data_type):
    if not text:
        return None
    if data_type == DATE:
        value = date.fromisoformat(text)
        is_valid = value.isoformat() == text
    elif data_type in (INT, BIGINT):
        value = int(text)
        limit = 2**31 if data_type == INT else 2**63
        is_valid = set(text) <= set("+-0123456789") and -limit <= value < limit
    else:
        return text
    if not is_valid:
        raise ValueError(text)
    return value


def reference_parse_record(record):
    null_values = [None] * len(ORDER)
    if not (record or "").strip(" "):
        return "blank", *null_values
    if record == ",".join(ORDER_COLUMNS):
        return "header", *null_values
    fields = reference_split_record(record)
    if fields is None or len(fields) != len(ORDER):
        return "malformed", *null_values
    try:
        return "ok", *[
            reference_parse_value(text, f.dataType) for text, f in zip(fields, ORDER)
        ]
    except ValueError:
        return "bad_value", *null_values


def make_csv_record(**fields):
    return ",".join(fields.get(name, "") for name in ORDER_COLUMNS)


# Synthetic records, most of them intentionally invalid.
TEXTS = [
    '""',
    '""""',
    '"a,""b""\r\n"',
    " a ",
    "a\\",
    'a"b',
    '"a"b',
    ' "a"',
    '"a',
    "a\n",
]
TEXTS += ["a\r", "a,b", " ", "\0", '"' + 'x""\n' * 20_000 + '"']
NUMBERS = [
    "+1",
    "-0",
    "0" * 30 + "7",
    '"12"',
    " 1",
    "1.0",
    "1e3",
    "１",
    "+",
    "--1",
    '"1\n"',
    "1_0",
]
NUMBERS += [
    str(n)
    for bits in (31, 63)
    for n in (2**bits - 1, 2**bits, -(2**bits), -(2**bits) - 1)
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
]
DATES += [
    "2024-2-9",
    "20240229",
    "2024-02-29 ",
    "2024-02-29T00",
    '"2024-02-29\n"',
    "2024-02-29\n",
]
RECORDS = [
    *(None, "", "   ", "\t", ",".join(ORDER_COLUMNS), ",".join(ORDER_COLUMNS).upper()),
    *(
        make_csv_record(),
        make_csv_record(),
        make_csv_record() + ",",
        make_csv_record()[1:],
        make_csv_record().replace(",", ";"),
    ),
    *(make_csv_record(brand_name=text) for text in TEXTS),
    *(
        make_csv_record(**{name: n})
        for n in NUMBERS
        for name in ("customer_id", "order_item_suffix")
    ),
    *(make_csv_record(scheduled_date=text) for text in DATES),
]


def test_sample_extracts_match_reference_parser(spark, sample_dir):
    _, lines = run_sql("SELECT line_id, raw_text FROM order_extract_lines", sample_dir)
    expected = [(line_id, *reference_parse_record(text)) for line_id, text in lines]
    assert collect_sorted(order_extract_ingest(spark, sample_dir)) == expected


def test_invalid_records_are_quarantined_and_rerun_adds_only_new_lines(spark, tmp_path):
    lines = [(n, "orders.csv", text) for n, text in enumerate(RECORDS)]
    for batch in (lines[:40], lines):
        parsed_df = ingest_extracts(
            make_df(spark, "order_extract_lines", batch), str(tmp_path)
        )

    expected = [(n, *reference_parse_record(text)) for n, text in enumerate(RECORDS)]
    assert collect_sorted(parsed_df) == expected
    orders_df = ingested_orders_table(spark, str(tmp_path)).read()
    assert collect_sorted(orders_df, "line_id", *ORDER_COLUMNS) == [
        (n, *values) for n, status, *values in expected if status == "ok"
    ]
    assert collect_sorted(quarantined_lines_table(spark, str(tmp_path)).read()) == [
        (*lines[n], status)
        for n, status, *_ in expected
        if status in ("malformed", "bad_value")
    ]
