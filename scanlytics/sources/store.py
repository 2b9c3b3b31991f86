"""Persistent tables keyed by asset, rewritten one bucket at a time.

A stored table is a folder of versions and of Parquet buckets (a hash of
asset_id).  Replacing the rows of some assets writes the new content of the
buckets they hash to under a new version's folder, and then one small version
file that lists, for every bucket, the folder that holds it.  Readers follow the
newest version file, so a stop at any moment leaves the old table whole: a
replacement takes effect with its version file or not at all.  Running the same
replacement again gives the same table, because the new content is computed from
the keyed inputs, not appended.

Folders that no longer belong to the newest version stay, so that running readers
and earlier versions keep working; ``superseded_folders`` lists them for a clean-up job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.sources.versions import Versions, file_system, subfolders

BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def bucket_of(asset_id, buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(asset_id), F.lit(buckets)).cast("int")


class AssetKeyedStore:
    """A Parquet table of rows keyed by ``asset_id``, replaced per asset."""

    def __init__(self, spark: SparkSession, path: str, schema_of: DataFrame, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = schema_of.columns
        self.schema = schema_of.schema
        self.buckets = buckets
        self.versions = Versions(spark, path)

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Number of the newest version, 0 before the first."""
        return self.versions.newest()

    def _folders(self, version: int) -> dict[int, str]:
        """The folder of each bucket that holds rows."""
        return {int(bucket): folder for bucket, folder in (line.split(" ") for line in self.versions.lines(version))}

    def _rows(self, folders) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The stored rows."""
        return self._rows(self._folders(self.version()).values())

    def superseded_folders(self) -> list[str]:
        """Bucket folders that the newest version does not use."""
        used = set(self._folders(self.version()).values())
        system, path = file_system(self.spark, f"{self.path}/*/{BUCKET}=*")
        found = [status.getPath() for status in system.globStatus(path) or []]
        names = [f"{folder.getParent().getName()}/{folder.getName()}" for folder in found]
        return sorted(f"{self.path}/{name}" for name in names if name not in used)

    def replace(self, affected: DataFrame, new_rows: DataFrame) -> None:
        """Makes the stored rows of every asset in ``affected`` (column asset_id) equal ``new_rows``.

        Rows of other assets are left as they are; only the affected buckets are read and written.
        """
        affected = affected.select("asset_id").where(F.col("asset_id").isNotNull()).distinct()
        touched = [row[0] for row in affected.select(bucket_of(F.col("asset_id"), self.buckets)).distinct().collect()]
        if not touched:
            return
        version = self.version()
        folders = self._folders(version)
        kept = self._rows(folders[bucket] for bucket in touched if bucket in folders).join(affected, "asset_id", "left_anti")
        fresh = new_rows.select(*self.columns).join(affected, "asset_id", "left_semi")
        content = kept.select(*self.columns).unionByName(fresh).withColumn(BUCKET, bucket_of(F.col("asset_id"), self.buckets))
        name = f"rows-{uuid.uuid4().hex}"
        content.write.partitionBy(BUCKET).parquet(f"{self.path}/{name}")
        written = {int(folder.partition("=")[2]) for folder in subfolders(self.spark, f"{self.path}/{name}")}
        folders = {bucket: folder for bucket, folder in folders.items() if bucket not in touched}
        folders |= {bucket: f"{name}/{BUCKET}={bucket}" for bucket in written}
        self.versions.publish(version + 1, [f"{bucket} {folder}" for bucket, folder in sorted(folders.items())])
