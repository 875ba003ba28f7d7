"""Nightly job that imports the drop folder and publishes the customer totals report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.ingest.files import import_folder
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.reports.totals import customer_totals
from orderloom.store.json_export import export_json
from orderloom.store.order_store import order_tables


def import_and_report(
    spark: SparkSession,
    folder: str,
    store: str,
    report_path: str,
    start: datetime | date,
    end: datetime | date | None = None,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Import ``folder``, then export the committed customer totals to ``report_path`` as JSON.

    Returns the published totals.
    """
    orders, lines, _ = order_tables(
        import_folder(spark, folder, store, options).snapshot
    )
    totals = customer_totals(orders, lines, start, end or options.clock)
    return (
        export_json(totals, report_path).toDF(*totals.columns).orderBy("customer_code")
    )
