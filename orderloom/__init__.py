"""Order feed ingestion, storage and reporting on Apache Spark."""

from orderloom.ingest.amendments import import_and_reopen, import_and_replace
from orderloom.ingest.back_out import BackOutError, back_out_file
from orderloom.ingest.feeds import (
    import_archive,
    import_by_arrival,
    import_posts,
    post_responses,
)
from orderloom.ingest.files import OversizeFileError, import_file, import_folder
from orderloom.ingest.nightly import import_and_report
from orderloom.ingest.options import ImportOptions
from orderloom.ingest.service_log import replay_service_log
from orderloom.reports.details import (
    dated_within,
    details_of_external_ids,
    details_of_order,
    look_up_orders,
    order_details,
)
from orderloom.reports.totals import customer_totals
from orderloom.session import build_session
from orderloom.store.archive import archive_settled_orders
from orderloom.store.json_export import export_json
from orderloom.store.order_store import (
    copy_store,
    order_store,
    order_tables,
    tables_near,
)
from orderloom.store.upkeep import repair_repeated_lines
from orderloom.streaming.imports import watch_folder, watch_posts

__all__ = [
    "BackOutError",
    "ImportOptions",
    "OversizeFileError",
    "archive_settled_orders",
    "back_out_file",
    "build_session",
    "copy_store",
    "customer_totals",
    "dated_within",
    "details_of_external_ids",
    "details_of_order",
    "export_json",
    "import_and_reopen",
    "import_and_replace",
    "import_and_report",
    "import_archive",
    "import_by_arrival",
    "import_file",
    "import_folder",
    "import_posts",
    "look_up_orders",
    "order_details",
    "order_store",
    "order_tables",
    "post_responses",
    "repair_repeated_lines",
    "replay_service_log",
    "tables_near",
    "watch_folder",
    "watch_posts",
]
