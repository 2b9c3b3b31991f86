"""Folders whose content changes all at once.

Every change writes its files under a new name first, and then one small file that lists what the
newest version consists of.  That file appears whole, so readers see either the old version
or the new one, and a stop at any moment leaves the old one as it was.  Files of earlier versions stay, as
readers may still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

VERSIONS = "versions"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    system, folder = file_system(spark, path)
    return sorted(status.getPath().getName() for status in system.listStatus(folder) if status.isDirectory())


class Versions:
    """The versions of one folder, numbered from 1, each a list of lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def newest(self) -> int:
        """Number of the newest version, 0 before the first."""
        system, path = file_system(self.spark, f"{self.path}/{VERSIONS}")
        if not system.exists(path):
            return 0
        names = [status.getPath().getName() for status in system.listStatus(path)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def lines(self, version: int) -> list[str]:
        if not version:
            return []
        return [row.value for row in self.spark.read.text(f"{self.path}/{VERSIONS}/{version}").collect() if row.value]

    def publish(self, version: int, lines: list[str]) -> None:
        """Makes ``version`` the newest, unless another writer has done so."""
        system, target = file_system(self.spark, f"{self.path}/{VERSIONS}/{version}")
        _, draft = file_system(self.spark, f"{self.path}/{VERSIONS}/.draft-{uuid.uuid4().hex}")
        stream = system.create(draft)
        stream.write(bytearray("".join(f"{line}\n" for line in lines).encode()))
        stream.close()
        if system.exists(target) or not system.rename(draft, target):
            raise RuntimeError(f"another writer has changed {self.path}")
