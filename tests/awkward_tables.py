"""Small synthetic test tables with ties, nulls, orphaned rows and skewed keys."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path
from random import Random
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import schemas

SCHEMAS = {
    "payload_rows": schemas.PAYLOAD_ROWS,
    "drop_files": schemas.DROP_FILES,
    "branch_files": schemas.BRANCH_FILES,
    "api_posts": schemas.API_POSTS,
    "stored_orders": schemas.ORDERS,
    "stored_lines": schemas.LINES,
    "stored_versions": schemas.VERSIONS,
    "import_audits": schemas.AUDITS,
    "order_lookups": schemas.ORDER_LOOKUPS,
    "report_ranges": schemas.REPORT_RANGES,
}

BLANKS = [None, "", " ", "\t", "\u00a0\u2003"]
ORDERS = [
    "HOT",
    "hot",
    "HOT ",
    "A,B",
    'say "x"',
    "É-1",
    "😀",
    *[f"PO-{n}" for n in range(70)],
]
CUSTOMERS = [
    "big",
    "BIG  ",
    "Ünal",
    "ünal",
    "😀",
    "\uffee",
    *[f"C{n}" for n in range(14)],
]
SKUS = ["s1", "1,5L", "two\nlines", *[f"S{n}" for n in range(17)]]
DATES = [
    date(1900, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2025, 3, 3),
    date(2025, 3, 4),
]
DATES += [date(2025, 3, 9), date(2026, 1, 1), date(2026, 1, 2), date(2099, 12, 31)]
FILE_NAMES = [
    "day_2.csv",
    "day_10.csv",
    "Z.CSV",
    "a b+%20:c.csv",
    "[x]{y}*.csv",
    "ü.Csv",
]
FILE_NAMES += [
    "_first.csv",
    ".dot.csv",
    "sub/in.csv",
    "day=1/in.csv",
    "old.csv.bak",
    "a_csv",
]
ENCODINGS = ["utf-8", "utf-8-sig", "utf-16", "utf-32"]

# Due to DST in New York, the first timestamp does not exist and the last is ambiguous.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 10, 31, 23, 59, 59),
    datetime(2025, 4, 1),
]
BASE_TIMESTAMPS += [datetime(2025, 6, 2), datetime(2025, 11, 2, 1, 30)]
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    1.5,
    5,
    5.000001,
    600,
    600.000001,
    -3600,
    172_800,
    345_600.5,
    604_800,
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = RandomDataGenerator(seed)
    orders = [
        (
            rng.uuid(),
            external_id,
            rng.choice(DATES),
            rng.time(),
            rng.mostly(rng.time(), None),
        )
        for external_id in ORDERS[:60]
    ]
    order_ids = [order[0] for order in orders]
    bodies = [rng.body() for _ in range(25)]
    posts = [(n, rng.time(), rng.hot(bodies[0], bodies)) for n in range(90)]
    file_contents = [rng.file_text() for _ in range(14)] + ["", "\ufeff", "\n"]
    file_names = FILE_NAMES + [f"f{n}.csv" for n in range(12)]
    lookups = [rng.lookup(n, order_ids) for n in range(30)]
    tables = {
        "stored_orders": orders,
        "stored_lines": rng.stored_lines(order_ids),
        "stored_versions": [
            (rng.uuid(), rng.parent(order_ids), rng.randint(1, 4), rng.time())
            for _ in range(150)
        ],
        "payload_rows": [row for seq in range(-3, 240, 3) for row in rng.batch(seq)],
        "drop_files": [
            (name, rng.time(), rng.choice(file_contents)) for name in file_names
        ],
        "api_posts": posts + posts[::7],
        "import_audits": [rng.audit() for _ in range(60)],
        "order_lookups": lookups + lookups[::5],
        "report_ranges": [rng.report_range(n) for n in range(20)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    add_archivable_orders(tables, rng)
    tables["branch_files"] = [
        (name, text.removeprefix("\ufeff").encode(encoding))
        for (name, _, text), encoding in zip(tables["drop_files"], cycle(ENCODINGS))
    ]
    return write_tables(output_dir, tables)


def add_archivable_orders(tables: dict[str, list], rng: RandomDataGenerator) -> None:
    """Add two orders old enough to archive: one is amended, the other only resubmitted."""
    timestamp = datetime(2024, 3, 1)
    for quantity in (1, 2):
        order_id = rng.uuid()
        external_id = f"SETTLED-{quantity}"
        tables["stored_orders"].append(
            (order_id, external_id, timestamp.date(), timestamp, None)
        )
        stored_line = (
            rng.uuid(),
            order_id,
            "C1",
            1,
            "S1",
            1,
            100,
            "ZAR",
            timestamp,
            timestamp,
        )
        tables["stored_lines"].append(stored_line)
        tables["stored_versions"].append((rng.uuid(), order_id, 1, timestamp))
        submitted_line = (external_id, "C1", DATES[3], 1, "S1", quantity, 100, "ZAR")
        tables["payload_rows"].append(
            (1, quantity, BASE_TIMESTAMPS[0], *submitted_line)
        )


class RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def hot(self, hot_value, alternatives):
        return hot_value if self.random() < 0.35 else self.choice(alternatives)

    def uuid(self) -> str:
        return str(UUID(int=self.getrandbits(128)))

    def time(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def parent(self, order_ids: list[str]) -> str:
        return self.mostly(self.hot(order_ids[0], order_ids[:50]), "no-such-order")

    def line(self) -> list:
        return [
            self.mostly(self.hot("HOT", ORDERS[:12] + ORDERS[-6:]), *BLANKS),
            self.mostly(self.hot("BIG", CUSTOMERS[:2]), *BLANKS, *CUSTOMERS),
            self.hot(None, DATES),
            self.mostly(self.hot(1, [None, 2, 3]), 0, -1, 2**31 - 1),
            self.mostly(self.hot("S2", ["S1"]), *BLANKS, *SKUS),
            self.mostly(1, None, 0, -1, 2, 70_000),
            self.mostly(100, None, 0, -5, 10, 11, 999, 1000, 2**31 - 1),
            self.mostly("ZAR", None, "zar", "ZAR ", "USD"),
        ]

    def batch(self, seq: int) -> list[tuple]:
        sent_at = self.time()
        size = 400 if seq == 99 else self.randint(1, 20)
        return [(seq, 2 * pos, sent_at, *self.line()) for pos in range(size)]

    def stored_lines(self, order_ids: list[str]) -> list[tuple]:
        def build_line(order_id, customer, sku, quantity):
            price = self.mostly(100, 0, -100, 10, 1000, 9_999_999)
            values = (customer, self.randint(1, 6), sku, quantity, price)
            currency = self.mostly("ZAR", None, "RAND")
            return (self.uuid(), order_id, *values, currency, self.time(), self.time())

        lines = []
        for _ in range(600):
            order_id = self.parent(order_ids)
            order_customer = (
                "BIG"
                if order_id == order_ids[0]
                else Random(order_id).choice(CUSTOMERS)
            )
            customer = self.mostly(order_customer, *BLANKS, *CUSTOMERS[:3])
            lines.append(
                build_line(
                    order_id, customer, self.hot("S1", SKUS), self.mostly(1, 0, -2, 7)
                )
            )
        duplicate_specs = [(None, "S1", 1), ("C1", "S2", 2), ("C1", "S2", 2)]
        return lines + [
            build_line(order_id, *spec)
            for order_id in order_ids[50:58]
            for spec in duplicate_specs[: self.hot(2, [3])]
        ]

    def file_text(self) -> str:
        header = self.sample(
            [*schemas.PAYLOAD.names, "note", "sku", ""], self.hot(10, [11])
        )
        header = self.hot(schemas.PAYLOAD.names, [header])
        records = [header]
        for _ in range(self.hot(0, [8, 30, 60])):
            row = dict(zip(schemas.PAYLOAD.names, self.line()))
            fields = [row.get(name, "x\r\ny") for name in header]
            records.append(
                self.mostly(fields, [], fields[:4], [*fields, "more"], header)
            )
        lines = [",".join(map(self.csv_field, record)) for record in records]
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.hot("\ufeff", [""])
            + line_ending.join(lines)
            + self.choice([line_ending, ""])
        )

    def csv_field(self, value) -> str:
        if isinstance(value, date):
            y, m, d = value.year, value.month, value.day
            value = self.choice(
                [value, f"{value} 23:59:59", f"{m}/{d}/{y}", f"{y}/{m}/{d}"]
            )
        text = "" if value is None else str(value)
        if self.random() < 0.2 or any(character in text for character in ',"\n'):
            text = '"' + text.replace('"', '""') + '"'
        return self.mostly(text, f"  {text} ")

    def body(self) -> str | None:
        elements = []
        for _ in range(self.randint(0, 12)):
            element = dict(zip(schemas.PAYLOAD.names, self.line()))
            malformed = [
                element | {"qty": "3"},
                element | {"sku": 7},
                element | {"sku": "L" * 65},
            ]
            elements.append(self.mostly(element, None, [element], *malformed))
        text = json.dumps(elements, default=str, indent=self.choice([None, 1]))
        return self.mostly(text, None, "", text[:-1], "{}")

    def audit(self) -> tuple:
        n_total = self.hot(0, [10, 40, 100])
        n_invalid = n_total // self.choice([2, 10, 20])
        return (
            self.uuid(),
            self.hot("same.csv", FILE_NAMES),
            self.time(),
            n_total,
            0,
            n_invalid,
        )

    def lookup(self, request_id: int, order_ids: list[str]) -> tuple:
        order_id = self.parent(order_ids)
        lookup_key = self.choice([None, order_id, order_id.upper(), f" {order_id}"])
        external_ids = self.choices(
            [*ORDERS[:9], *BLANKS, "unknown"], k=self.randint(0, 5)
        )
        return (request_id, self.time(), lookup_key, self.hot(None, [external_ids]))

    def report_range(self, request_id: int) -> tuple:
        def generate_bound() -> datetime:
            midnight = datetime.fromordinal(self.choice(DATES).toordinal())
            return midnight + timedelta(hours=self.choice([0, 9]))

        return (
            request_id,
            self.time(),
            generate_bound(),
            self.hot(None, [generate_bound()]),
        )
