"""Pure-Python reference importer that processes one character, row and batch at a time."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cache

from orderloom.schemas import PAYLOAD
from tests.helpers import read_table

NUMERIC_COLUMNS = ["line_no", "qty", "unit_price_cents"]
TEXT_COLUMNS = ["order_external_id", "customer_code", "sku", "currency"]
VALUE_COLUMNS = ["customer_code", "sku", "quantity", "unit_price_cents", "currency"]

JSON_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%X",
}
CSV_DATE_FORMATS = JSON_DATE_FORMATS | {
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %X",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
}
LENIENT_DAY_FORMATS = ["%m %d", "%d %b", "%d %B", "%b %d", "%B %d"]
LENIENT_TIME_FORMATS = ["%H:%M", "%H:%M:%S", "%I:%M%p", "%I:%M:%S%p"]


@dataclass
class Batch:
    channel: str
    source: str | int
    arrived_at: datetime
    rows: list[dict]

    @property
    def oversize_rows(self) -> int:
        return sum(
            len(r["order_external_id"]) > 250 or len(r["sku"]) > 64 for r in self.valid
        )

    @property
    def valid(self) -> list[dict]:
        return [row for row in self.rows if row["status"] == "valid"]


def parse_int(text: str) -> int | None:
    is_int32 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def parse_date(text: str, formats: dict[str, str]) -> date | None:
    for pattern, fmt in formats.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


@cache
def free_form_date(text: str) -> date | None:
    """Parse a free-form date by splitting off the weekday and time, then using ``strptime``."""

    def try_parse(part: str, formats: list[str]) -> tuple[datetime, str] | None:
        for fmt in formats:
            with suppress(ValueError):
                return datetime.strptime(part, fmt), fmt
        return None

    normalized = " ".join(text.upper().split()).replace("GMT", "Z")
    weekday, day, time = re.fullmatch(
        r"(?:([A-Z]+), )?(.*?)(?:[ T](\d\d?:.*))?", normalized
    ).groups()
    day = re.sub("[-/.]|, ", " ", day)
    time = re.sub(r" |\.\d+", "", time or "0:00")
    date_formats = [
        f"{day_fmt} {year}" for day_fmt in LENIENT_DAY_FORMATS for year in ("%y", "%Y")
    ]
    time_formats = [
        f"{time_fmt}{zone}" for time_fmt in LENIENT_TIME_FORMATS for zone in ("", "%z")
    ]
    if not (day := try_parse(day, ["%Y %m %d", *date_formats])) or not (
        time := try_parse(time, time_formats)
    ):
        return None
    year = day[0].year - 100 * ("%y" in day[1] and day[0].year >= 2050)
    timestamp = datetime.combine(day[0].replace(year=year), time[0].timetz())
    if weekday and weekday not in f"{timestamp:%a %A}".upper().split():
        return None
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).date()


def parse_csv_records(text: str) -> list[list[str]]:
    def unquote(field: str) -> str:
        field = field.strip(" ")
        return field[1:-1].replace('""', '"') if field.startswith('"') else field

    records, fields, in_quotes = [], [""], False
    for character in text.removeprefix("\ufeff"):
        in_quotes ^= character == '"' and fields[-1].lstrip(" ")[:1] in ("", '"')
        if in_quotes or character not in ",\n":
            fields[-1] += character
        elif character == ",":
            fields.append("")
        else:
            records.append([*fields[:-1], fields[-1].removesuffix("\r")])
            fields = [""]
    if fields != [""] or not records:
        records.append(fields)
    return [[unquote(field) for field in record] for record in records]


def parse_csv_fields(text: str) -> list[dict]:
    header, *records = parse_csv_records(text)
    rows = [dict(reversed(list(zip(header, record)))) for record in records]
    return [
        {"row_pos": pos} | {name: row.get(name) or None for name in PAYLOAD.names}
        for pos, row in enumerate(rows, 1)
    ]


def typed(fields: dict) -> dict:
    values = {"order_date": parse_date(fields["order_date"] or "", CSV_DATE_FORMATS)}
    values |= {name: parse_int(fields[name] or "") for name in NUMERIC_COLUMNS}
    failed_columns = [
        n
        for n in values
        if values[n] is None and (fields[n] or n == "unit_price_cents")
    ]
    error = (
        {"error_column": failed_columns[0], "status": "parse_error"}
        if failed_columns
        else {}
    )
    return fields | values | {"error_column": None, "status": "ok"} | error


def parse_json_rows(body: str | None) -> list[dict]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_field(name: str, value):
        if name in NUMERIC_COLUMNS:
            return parse_int(str(value)) if type(value) in (int, str) else None
        if type(value) is not str:
            return None
        return value if name in TEXT_COLUMNS else parse_date(value, JSON_DATE_FORMATS)

    def parse_row(element) -> dict:
        if type(element) is dict:
            values = {
                name: parse_field(name, element.get(name)) for name in PAYLOAD.names
            }
            if all(
                element.get(name) is None for name in values if values[name] is None
            ):
                return values | {"status": "ok"}
        return dict.fromkeys(PAYLOAD.names) | {"status": "parse_error"}

    try:
        elements = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        elements = None
    if type(elements) is not list:
        return [parse_row(None) | {"row_pos": 0, "status": "bad_body"}]
    return [
        parse_row(element) | {"row_pos": pos} for pos, element in enumerate(elements, 1)
    ]


def is_blank(text: str | None) -> bool:
    return all(c.isspace() and c not in "\x1c\x1d\x1e\x1f" for c in text or "")


def validate_rows(rows: list[dict]) -> list[dict]:
    """Return one batch's rows with their validation status, order date and line number."""
    rows = sorted(
        ({"status": "ok"} | row for row in rows), key=lambda row: row["row_pos"]
    )
    rows_by_order = defaultdict(list)
    for row in rows:
        if row["status"] == "ok" and is_blank(row["order_external_id"]):
            row["status"] = "missing_external_id"
        if row["status"] == "ok":
            rows_by_order[row["order_external_id"]].append(row)
        else:
            row |= {"order_date": None, "line_no": None}
    for order_rows in rows_by_order.values():
        dates = [row["order_date"] for row in order_rows if row["order_date"]]
        row_by_line_no = dict(
            enumerate([row for row in order_rows if row["line_no"] is None], 1)
        )
        for line_no, row in row_by_line_no.items():
            row["line_no"] = line_no
        for row in order_rows:
            status_conditions = {
                "missing_order_date": not dates,
                "duplicate_line_no": row_by_line_no.setdefault(row["line_no"], row)
                is not row,
                "bad_qty": (row["qty"] or 0) <= 0,
                "bad_price": (row["unit_price_cents"] or 0) <= 0,
                "missing_sku": is_blank(row["sku"]),
                "bad_currency": row["currency"] != "ZAR",
                "missing_customer": not row["customer_code"],
                "valid": True,
            }
            row["status"] = next(
                status for status, matches in status_conditions.items() if matches
            )
            row |= {"order_date": dates[0] if dates else None, "quantity": row["qty"]}
    return rows


def order_files(folder: str) -> list[dict]:
    files = sorted(read_table(folder, "drop_files"), key=lambda file: file["file_path"])
    is_top_level_csv = re.compile(r"[^/]*\.csv", re.IGNORECASE | re.ASCII).fullmatch
    return [
        file
        for file in files
        if file["file_text"] and is_top_level_csv(file["file_path"])
    ]


def read_branch_texts(folder: str) -> list[tuple[str, str, str]]:
    """Return the name, encoding and text of each importable branch file, sorted by name."""
    encodings = ["UTF-32LE", "UTF-32BE", "UTF-16LE", "UTF-16BE"]
    decoded_files = []
    files = sorted(tuple(file.values()) for file in read_table(folder, "branch_files"))
    for name, content in files:
        if content and "/" not in name and name.lower().endswith(".csv"):
            bom_matches = (
                e for e in encodings if content.startswith("\ufeff".encode(e))
            )
            encoding = next(bom_matches, "UTF-8")
            decoded_files.append((name, encoding, content.decode(encoding, "replace")))
    return decoded_files


def read_file_batches(folder: str) -> list[Batch]:
    return [
        Batch(
            "csv",
            name,
            arrived_at,
            validate_rows([typed(row) for row in parse_csv_fields(text)]),
        )
        for name, arrived_at, text in (file.values() for file in order_files(folder))
    ]


def read_post_batches(folder: str) -> list[Batch]:
    log = read_table(folder, "api_posts")
    bodies = {(post["received_at"], post["request_id"]): post["body"] for post in log}
    return [
        Batch("json", req_id, ts, validate_rows(parse_json_rows(bodies[ts, req_id])))
        for ts, req_id in sorted(bodies)
    ]


def read_archived_batches(folder: str) -> list[Batch]:
    batches = defaultdict(list)
    for row in read_table(folder, "payload_rows"):
        batches[row["batch_seq"]].append(row)
    sorted_batches = sorted(batches.items())
    return [
        Batch("archive", seq, rows[0]["sent_at"], validate_rows(rows))
        for seq, rows in sorted_batches
    ]


class ReferenceStore:
    """In-memory model of the order store. New orders use their external ID as ``order_id``."""

    def __init__(self, folder: str | None, clock: datetime):
        def load_table(name: str) -> list[dict]:
            return read_table(folder, name) if folder else []

        self.clock = clock
        self.orders = {
            order["order_external_id"]: order for order in load_table("stored_orders")
        }
        self.lines = defaultdict(list)
        self.versions = defaultdict(list)
        for line in sorted(
            load_table("stored_lines"), key=lambda line: line["order_line_id"]
        ):
            self.lines[line["order_id"]].append(line)
        for version in load_table("stored_versions"):
            self.versions[version["order_id"]].append(version)
        self.audits, self.writes = [], []

    def apply(self, batches: list[Batch], replace: bool = False) -> ReferenceStore:
        for batch in batches:
            if batch.channel == "json" and batch.oversize_rows:
                continue
            written = Counter(
                row["order_external_id"] for row in batch.valid if self._put(row)
            )
            deleted = self._delete_omitted_lines(batch) if replace else Counter()
            for external_id in written + deleted:
                self._add_version(
                    self.orders[external_id],
                    batch,
                    written[external_id],
                    deleted[external_id],
                )
            self.audits.append(
                {
                    "file_name": batch.source,
                    "considered": len(batch.rows),
                    "applied": written.total(),
                    "invalid": len(batch.rows) - len(batch.valid),
                    "versions_added": len(written),
                }
            )
        return self

    def summary(self, external_id: str) -> dict:
        order = self.orders[external_id]
        lines = self.lines[order["order_id"]]
        versions = self.versions[order["order_id"]]
        return order | {
            "line_count": len(lines),
            "total": sum(line["quantity"] * line["unit_price_cents"] for line in lines),
            "version_rows": len(versions),
            "version_number": max(
                (v["version_number"] for v in versions), default=None
            ),
        }

    def summaries(self) -> list[dict]:
        return [self.summary(external_id) for external_id in self.orders]

    def last_activity(self, external_id: str) -> datetime:
        order = self.orders[external_id]
        rows = [
            order,
            *self.lines[order["order_id"]],
            *self.versions[order["order_id"]],
        ]
        timestamps = [
            value for row in rows for value in row.values() if type(value) is datetime
        ]
        return max(datetime.fromordinal(order["order_date"].toordinal()), *timestamps)

    def current_lines(self) -> list[dict]:
        return [
            o | line for o in self.summaries() for line in self.lines[o["order_id"]]
        ]

    def with_external_ids(self, rows_by_order: dict[str, list[dict]]) -> list[dict]:
        external_ids = {
            order["order_id"]: external_id for external_id, order in self.orders.items()
        }
        return [
            row | {"order_external_id": external_ids.get(order_id)}
            for order_id, rows in rows_by_order.items()
            for row in rows
        ]

    def _put(self, row: dict) -> bool:
        external_id = row["order_external_id"]
        new_order = {
            "order_id": external_id,
            "order_external_id": external_id,
            "created_date": self.clock,
        }
        order = self.orders.setdefault(external_id, new_order)
        lines = self.lines[order["order_id"]]
        line = next((line for line in lines if line["line_no"] == row["line_no"]), None)
        if line and all(line[field] == row[field] for field in VALUE_COLUMNS):
            row["outcome"] = "unchanged"
            return False
        row["outcome"] = "changed" if line else "new"
        if not line:
            line = {
                "order_line_id": None,
                "line_no": row["line_no"],
                "create_date": self.clock,
            }
            lines.append(line)
        line |= {field: row[field] for field in VALUE_COLUMNS} | {
            "update_date": self.clock
        }
        order |= {"order_date": row["order_date"], "modified_date": self.clock}
        return True

    def _delete_omitted_lines(self, batch: Batch) -> Counter:
        batch_keys = {(r["order_external_id"], r["line_no"]) for r in batch.rows}
        deleted = Counter()
        for external_id in {row["order_external_id"] for row in batch.valid}:
            lines = self.lines[self.orders[external_id]["order_id"]]
            retained_lines = [
                line for line in lines if (external_id, line["line_no"]) in batch_keys
            ]
            deleted[external_id], lines[:] = (
                len(lines) - len(retained_lines),
                retained_lines,
            )
        return deleted

    def _add_version(
        self, order: dict, batch: Batch, lines_written: int, lines_deleted: int
    ) -> None:
        versions = self.versions[order["order_id"]]
        version = {
            "order_version_id": None,
            "order_external_id": order["order_external_id"],
            "version_number": max((v["version_number"] for v in versions), default=0)
            + 1,
            "version_date": self.clock,
            "channel": batch.channel,
            "source": str(batch.source),
            "arrived_at": batch.arrived_at,
            "lines_written": lines_written,
        }
        versions.append(version)
        external_id = order["order_external_id"]
        outcomes = Counter(
            r["outcome"] for r in batch.valid if r["order_external_id"] == external_id
        )
        counts = {
            "lines_inserted": outcomes["new"],
            "lines_overwritten": outcomes["changed"],
            "lines_deleted": lines_deleted,
        }
        self.writes.append(self.summary(external_id) | version | counts)
