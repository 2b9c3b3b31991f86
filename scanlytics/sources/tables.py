"""Reading the warehouse export.

Each warehouse table is one Parquet dataset named after the table.  Readers
select only the columns a job needs, so the scan's ReadSchema stays narrow and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The twelve warehouse tables and the columns the library knows about.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_asset": ("asset_id", "ip_address", "host_name", "operating_system_id", "system", "sites"),
    "fact_asset": (
        "asset_id",
        "last_scan_id",
        "scan_finished",
        "aggregated_credential_status_id",
        "aggregated_credential_status_description",
    ),
    "dim_asset_group": ("asset_group_id", "name"),
    "dim_asset_group_asset": ("asset_id", "asset_group_id"),
    "dim_vulnerability": ("vulnerability_id", "title", "severity", "riskscore", "cvss_score"),
    "dim_solution": ("solution_id", "vulnerability_id", "summary"),
    "dim_site": ("site_id", "name", "scan_engine_id", "scan_engine_name"),
    "dim_scan": ("scan_id", "site_id", "started", "finished", "status_id", "status_description"),
    "dim_site_target": ("site_id", "type", "target", "included"),
    "fact_asset_scan_vulnerability_finding": ("asset_id", "scan_id", "vulnerability_id"),
    "fact_asset_scan_vulnerability_instance": (
        "asset_id",
        "scan_id",
        "vulnerability_id",
        "date",
        "port",
        "protocol",
        "proof",
    ),
    "fact_asset_vulnerability_age": (
        "asset_id",
        "vulnerability_id",
        "age_in_days",
        "first_discovered",
        "most_recently_discovered",
    ),
}


# Declared types of the twelve warehouse tables, column by column.
WAREHOUSE_SCHEMAS = {
    "dim_asset": "asset_id BIGINT, ip_address STRING, host_name STRING, operating_system_id BIGINT, system STRING, sites STRING",
    "fact_asset": "asset_id BIGINT, last_scan_id BIGINT, scan_finished TIMESTAMP_NTZ, aggregated_credential_status_id BIGINT, "
    "aggregated_credential_status_description STRING",
    "dim_asset_group": "asset_group_id BIGINT, name STRING",
    "dim_asset_group_asset": "asset_id BIGINT, asset_group_id BIGINT",
    "dim_vulnerability": "vulnerability_id BIGINT, title STRING, severity STRING, riskscore DOUBLE, cvss_score DOUBLE",
    "dim_solution": "solution_id BIGINT, vulnerability_id BIGINT, summary STRING",
    "dim_site": "site_id BIGINT, name STRING, scan_engine_id BIGINT, scan_engine_name STRING",
    "dim_scan": "scan_id BIGINT, site_id BIGINT, started TIMESTAMP_NTZ, finished TIMESTAMP_NTZ, status_id STRING, "
    "status_description STRING",
    "dim_site_target": "site_id BIGINT, type STRING, target STRING, included BOOLEAN",
    "fact_asset_scan_vulnerability_finding": "asset_id BIGINT, scan_id BIGINT, vulnerability_id BIGINT",
    "fact_asset_scan_vulnerability_instance": "asset_id BIGINT, scan_id BIGINT, vulnerability_id BIGINT, date TIMESTAMP_NTZ, "
    "port INT, protocol STRING, proof STRING",
    "fact_asset_vulnerability_age": "asset_id BIGINT, vulnerability_id BIGINT, age_in_days BIGINT, first_discovered TIMESTAMP_NTZ, "
    "most_recently_discovered TIMESTAMP_NTZ",
}


# Largest catalogue broadcast to every task: one million rows of ids, titles and
# scores stay far below executor memory.
CATALOGUE_BROADCAST_ROWS = 1_000_000


def table_path(source: str, name: str) -> str:
    """Location of one warehouse table under a source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


class Warehouse:
    """Lazy access to the warehouse tables stored under one folder.

    ``Warehouse(spark, path).findings`` returns a DataFrame over the findings
    table; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._catalogue_rows: int | None = None

    def catalogue_rows(self) -> int:
        """Rows in the vulnerability catalogue (a Parquet metadata count), computed once."""
        if self._catalogue_rows is None:
            self._catalogue_rows = self.table("dim_vulnerability", "vulnerability_id").count()
        return self._catalogue_rows

    def by_catalogue(self, df: DataFrame) -> DataFrame:
        """Marks a frame with at most one row per catalogue entry for broadcasting, if the catalogue is small.

        The catalogue is written once and shared by all data, so it does not
        grow with the findings; its row count is still checked here, and a
        catalogue above CATALOGUE_BROADCAST_ROWS is left to adaptive execution,
        which joins it by sort-merge and splits skewed partitions.
        """
        if self.catalogue_rows() <= CATALOGUE_BROADCAST_ROWS:
            return F.broadcast(df)
        return df

    def table(self, name: str, *columns: str) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.source, name))
        if columns:
            df = df.select(*columns)
        return df

    @property
    def assets(self) -> DataFrame:
        return self.table("dim_asset")

    @property
    def asset_facts(self) -> DataFrame:
        return self.table("fact_asset")

    @property
    def groups(self) -> DataFrame:
        return self.table("dim_asset_group")

    @property
    def memberships(self) -> DataFrame:
        return self.table("dim_asset_group_asset")

    @property
    def vulnerabilities(self) -> DataFrame:
        return self.table("dim_vulnerability")

    @property
    def solutions(self) -> DataFrame:
        return self.table("dim_solution")

    @property
    def sites(self) -> DataFrame:
        return self.table("dim_site")

    @property
    def scans(self) -> DataFrame:
        return self.table("dim_scan")

    @property
    def site_targets(self) -> DataFrame:
        return self.table("dim_site_target")

    @property
    def findings(self) -> DataFrame:
        return self.table("fact_asset_scan_vulnerability_finding")

    @property
    def instances(self) -> DataFrame:
        return self.table("fact_asset_scan_vulnerability_instance")

    @property
    def ages(self) -> DataFrame:
        return self.table("fact_asset_vulnerability_age")
