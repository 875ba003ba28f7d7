"""Reader for a folder of Parquet tables containing a store extract and its feed logs."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import schemas

# Maps each store table name to the name of its extract.
STORE_EXTRACTS = {
    "orders": "stored_orders",
    "lines": "stored_lines",
    "versions": "stored_versions",
    "audits": "import_audits",
}


@dataclass(frozen=True)
class TableFolder:
    """Reads ``<folder>/<name>.parquet`` with the declared schema of each table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    @property
    def extracts(self) -> dict[str, DataFrame]:
        """The extract of each store table, keyed by store table name."""
        return {table: getattr(self, table) for table in STORE_EXTRACTS}

    @property
    def orders(self) -> DataFrame:
        return self._read(STORE_EXTRACTS["orders"], schemas.ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self._read(STORE_EXTRACTS["lines"], schemas.LINES)

    @property
    def versions(self) -> DataFrame:
        return self._read(STORE_EXTRACTS["versions"], schemas.VERSIONS)

    @property
    def audits(self) -> DataFrame:
        return self._read(STORE_EXTRACTS["audits"], schemas.AUDITS)

    @property
    def order_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Orders, lines and versions, in the argument order that reports expect."""
        return self.orders, self.lines, self.versions

    @property
    def payload_rows(self) -> DataFrame:
        """Submitted lines, typed but not validated, in numbered batches."""
        return self._read("payload_rows", schemas.PAYLOAD_ROWS)

    @property
    def drop_files(self) -> DataFrame:
        """An archive of the drop folder, with one row per file."""
        return self._read("drop_files", schemas.DROP_FILES)

    @property
    def branch_files(self) -> DataFrame:
        """An archive of the branches' drop folder, with each file as raw bytes."""
        return self._read("branch_files", schemas.BRANCH_FILES)

    @property
    def api_posts(self) -> DataFrame:
        """The log of posted JSON bodies."""
        return self._read("api_posts", schemas.API_POSTS)

    @property
    def order_lookups(self) -> DataFrame:
        """The log of lookups by internal id or by lists of external ids."""
        return self._read("order_lookups", schemas.ORDER_LOOKUPS)

    @property
    def report_ranges(self) -> DataFrame:
        """The date ranges for which customer totals were requested."""
        return self._read("report_ranges", schemas.REPORT_RANGES)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
