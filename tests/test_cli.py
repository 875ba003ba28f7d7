"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

from orderloom.cli import main
from orderloom.plans.catalog import discover_jobs
from tests.helpers import csv_text, line, posts


def run_export(tmp_path, *args) -> list[dict]:
    output = tmp_path / f"out{len(list(tmp_path.iterdir()))}"
    assert main([*map(str, args), "--output", str(output)]) == 0
    texts = [file.read_text("utf-8") for file in sorted(output.glob("*.json"))]
    return [json.loads(row) for text in texts for row in text.split("\n") if row]


def test_import_query_and_archive_round_trip(spark, drop, store, tmp_path):
    (drop / "a.csv").write_text(
        csv_text(line(), line(order_external_id='"A,B"', qty=1))
    )
    posts(spark, {1: [line(qty=4)]}).write.parquet(str(tmp_path / "posts"))

    [audit] = run_export(tmp_path, "import-folder", drop, store)
    assert audit == {"fileName": "a.csv", "considered": 2, "applied": 2, "invalid": 0}
    [response] = run_export(tmp_path, "import-posts", tmp_path / "posts", store)

    def query_orders(*filters) -> list[tuple]:
        rows = run_export(tmp_path, "orders", store, *filters)
        return sorted((row["orderExternalId"], row["versionNumber"]) for row in rows)

    assert query_orders() == [("A,B", 1), ("PO-1", 2)]
    order_id = response["orderId"].upper()
    assert query_orders("--id", order_id, "--all-versions") == [
        ("PO-1", 1),
        ("PO-1", 2),
    ]
    assert query_orders("--external-ids", "A,B", "A,B", "unknown") == [("A,B", 1)]
    assert query_orders("--start", "2025-06-30T09:00") == []
    assert query_orders("--end", "2025-06-30") == query_orders()
    totals = run_export(tmp_path, "totals", store, "--start", "2025-06-30")
    assert totals == [{"customerCode": "ACME", "total": 1250}]

    assert run_export(tmp_path, "repair-lines", store) == []
    assert (
        main(["archive", store, str(tmp_path / "archive"), "--before", "2999-01-01"])
        == 0
    )
    assert query_orders() == []
    [archived] = run_export(tmp_path, "look-up", tmp_path / "archive", "PO-1")
    assert [len(archived[name]) for name in ("orderLines", "versions")] == [1, 2]


def test_back_out_restores_replaced_order(spark, drop, store, tmp_path):
    (drop / "a.csv").write_text(csv_text(line(), line(line_no=2)))
    (drop / "b.csv").write_text(csv_text(line()))
    assert main(["import-folder", str(drop), store, "--replace-orders"]) == 0
    latest, _ = run_export(tmp_path, "audit", store)
    back_out_args = [
        "back-out",
        drop,
        latest["fileName"],
        store,
        "--since",
        latest["commitNo"] - 1,
    ]
    [outcome] = run_export(tmp_path, *back_out_args, "--replace-orders")
    assert (outcome["action"], outcome["versionNumber"], outcome["total"]) == (
        "corrected",
        3,
        1500,
    )


def test_error_messages_include_file_name(spark, drop, store, capsys):
    (drop / "long.csv").write_text(csv_text(line(sku="x" * 65)))
    assert main(["import-folder", str(drop), store, "--enforce-limits"]) == 1
    assert "long.csv" in capsys.readouterr().err
    assert main(["import-file", str(drop / "missing.csv"), store]) == 1
    assert "missing.csv" in capsys.readouterr().err


def test_invalid_arguments_fail_before_any_write(spark, drop, store, tmp_path):
    (drop / "a.csv").write_text(csv_text(line()))
    assert main(["totals", store, "--start", "2025-01-01"]) == 1
    assert main(["adopt", str(tmp_path / "nowhere"), store]) == 1
    assert main(["import-folder", str(drop), store, "--output", str(drop)]) == 1
    assert main(["import-folder", str(drop), store, "--files-per-commit", "0"]) == 1
    assert not Path(store).exists()


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert set(discover_jobs()) <= set(
        re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)
    )


def test_adopted_store_totals_match_source_tables(
    spark, sample_tables, store, tmp_path
):
    assert main(["adopt", sample_tables, store]) == 0
    assert main(["resize", store, "--partitions", "4"]) == 0
    store_totals = run_export(
        tmp_path, "totals", store, "--start", "2024-03-01", "--end", "2026-01-01"
    )
    job_args = ["run", "customer_totals", sample_tables, "--clock"]
    assert run_export(tmp_path, *job_args, "2026-01-01") == store_totals
    assert run_export(tmp_path, *job_args, "2024-06-01") != store_totals
