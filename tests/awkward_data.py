"""Generate random, synthetic tables that cover the edge cases the schemas allow.

Values are low-cardinality, producing key collisions, tied timestamps and adjacent intervals. The
data includes nulls in every nullable column, duplicate rows, minimum and maximum dates, and all CSV
special characters. One item has enough orders and contracts to be a hot key on both join sides.
"""

import random
from datetime import date, datetime, time, timedelta

from gapsight.operators.skew import MIN_HOT_ROWS
from gapsight.schemas import TABLES
from tests.support import as_dicts, write_tables

HOT_CUSTOMER_ID = 2**62 + 1
HOT_ROWS = MIN_HOT_ROWS * 3 // 2

NON_NULL_COLUMNS = {"loaded_at", "change_id", "changed_at"}
TEXTS = ["A", "a", " A ", "", "a,b", 'say "hi"', "x\ny", "x\r\ny", "\r", "a\\"]
TEXTS += ["007", "é", "🔧", "～"]
CALL_TYPES = [
    "PARTNER",
    "x/Partner y",
    "non-partner, 2nd",
    "PART NER",
    "100% garantía",
    "1000",
    "",
]
PROGRAMS = [
    ("partner", "partner"),
    ("all", ""),
    ("percent", "100%"),
    ("under/score", "PART_NER"),
    ("accent", "GARANTÍA"),
    ("pattern", "(.*)"),
]


class _EdgeCaseGenerator(random.Random):
    def day(self):
        draw = self.random()
        if draw < 0.15:
            return date(2024, 2, 29)
        return date(2024, 3, 20) - timedelta(
            days=self.randrange(130 if draw < 0.9 else 500)
        )

    def load_time(self, base_date):
        offset = timedelta(days=self.choice([0, 0, 0, 1, -1, 9, 40, -40]))
        return datetime.combine(
            base_date + offset, self.choice([time(0), time(12), time(23, 59, 59)])
        )

    def period(self, durations):
        start = self.day()
        return start, start + timedelta(days=self.choice(durations))

    def long_period(self):
        start, end = self.period([-3, -1, 0, 1, 6, 13, 29, 63, 64, 127, 128, 364])
        if self.random() < 0.02:
            return self.choice([(date(1900, 1, 1), end), (start, date(2099, 12, 31))])
        return start, end

    def item(self):
        return self.randrange(-2, 60), self.randrange(3)

    def order(self, customer, item, call_types):
        created_date = self.day()
        plan_start, plan_end = self.long_period()
        return {
            **{
                name: self.choice(TEXTS)
                for name in ("brand_name", "status_code", "provider_code")
            },
            **{name: self.choice(TEXTS[:4]) for name in ("plan_code", "origin_code")},
            "customer_id": customer,
            "order_item_suffix": item,
            "order_agreement_suffix": self.randrange(4),
            "service_unit_no": self.choice(["001", "1", ""]),
            "order_no": self.randrange(-5, 2500),
            "plan_purchase_date": self.choice(
                [date(1, 1, 1), date(1582, 10, 4), plan_start]
            ),
            "plan_start_date": plan_start,
            "plan_expire_date": plan_end,
            "original_third_party_id": self.choice(["", *map(str, range(60))]),
            "combined_third_party_id": self.choice(["", *map(str, range(66))]),
            "merchandise_code": self.choice(["OVEN", "WASHER"]),
            "call_type": self.choice(call_types),
            "created_date": created_date,
            "created_unit_no": self.choice(["001", "001", "002", ""]),
            "created_employee_no": self.choice(TEXTS),
            "status_date": date(2024, 3, self.randint(1, 2)),
            "item_model_no": self.choice(
                ["m1", " M1", "M2", " ", f"M{self.randrange(300)}"]
            ),
            "item_serial_no": "".join(self.choices("01a2A 🔧", k=self.randrange(7))),
            "scheduled_date": created_date
            + timedelta(days=self.choice([-1, 0, 1, 5, 20, 70])),
            "loaded_at": self.load_time(created_date),
        }

    def spoiled(self, table_name, rows):
        """Inject random nulls, duplicate 10% of the rows and shuffle the result."""
        dirty_rows = [
            {
                k: v if k in NON_NULL_COLUMNS or self.random() > 0.04 else None
                for k, v in row.items()
            }
            for row in as_dicts(TABLES[table_name], rows)
        ]
        for row in self.sample(dirty_rows, len(dirty_rows) // 10):
            overrides = (
                {"loaded_at": self.load_time(self.day())} if self.random() < 0.5 else {}
            )
            dirty_rows.append({**row, **overrides})
        self.shuffle(dirty_rows)
        return dirty_rows


def write_edge_case_tables(output_dir, seed):
    gen = _EdgeCaseGenerator(seed)

    orders = [gen.order(*gen.item(), CALL_TYPES) for _ in range(1500)]
    orders += [gen.order(HOT_CUSTOMER_ID, 0, ["PARTNER"]) for _ in range(HOT_ROWS)]
    for row, created_date in zip(
        orders, [date(1900, 1, 1), date(1969, 12, 31), date(9999, 12, 30)]
    ):
        row.update(created_date=created_date, scheduled_date=None, call_type="PARTNER")
    for row in gen.sample(orders, 100):
        orders += [{**row, "brand_name": brand} for brand in ("", None)]

    lines = [(gen.randrange(6), *gen.item(), *gen.long_period()) for _ in range(600)]
    lines += [
        (n, HOT_CUSTOMER_ID, 0, *gen.period([-1, -1, 0, 0, 1])) for n in range(HOT_ROWS)
    ]
    lines = [
        line
        for line in lines
        if line[1] != HOT_CUSTOMER_ID or line[3] != date(2024, 2, 29)
    ]
    for row in orders[:200]:
        plan_period = row["plan_start_date"], row["plan_expire_date"]
        lines.append((9, row["customer_id"], row["order_item_suffix"], *plan_period))
    lines.append((8, 3, 2, date(1, 1, 2), date(9999, 12, 31)))
    contracts = [(*line, gen.load_time(gen.day())) for line in lines]

    terms = [(gen.item()[0], gen.randrange(5), *gen.long_period()) for _ in range(250)]
    terms += [
        (HOT_CUSTOMER_ID, n % 90, *gen.period([-1] * 9 + [0, 2]))
        for n in range(HOT_ROWS)
    ]
    terms.append((4, 3, date(1, 1, 2), date(9999, 12, 31)))
    agreements = [(*term, gen.load_time(gen.day())) for term in terms]

    change_types = ["upsert"] * 6 + ["delete"] * 2 + ["UPSERT", ""]
    periods = [gen.long_period() for _ in range(4)]
    changes = [
        (
            n,
            gen.choice(change_types),
            *line[:3],
            *gen.choice(periods),
            gen.load_time(date(2024, 3, 20)),
        )
        for n, line in enumerate(gen.choices(lines[:150], k=400) + [(7, 1, 1)] * 200)
    ]

    return write_tables(
        output_dir,
        service_orders=gen.spoiled("service_orders", orders),
        product_contracts=gen.spoiled("product_contracts", contracts),
        customer_contracts=gen.spoiled("customer_contracts", agreements),
        product_contract_changes=gen.spoiled("product_contract_changes", changes),
        partner_programs=PROGRAMS,
    )
