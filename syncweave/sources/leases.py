"""Who works on a run: small files that only one of several competitors can create.

A lease is a numbered file in the run's folder with its holder and the instant
until which it holds.  The highest number counts.  Creating a file fails where
one exists, so of two jobs that find a lease expired only one gets the next.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession


class InUse(RuntimeError):
    """Another job holds the lease."""


@dataclass(frozen=True)
class Lease:
    number: int
    holder: str
    until: datetime


class Folder:
    """The few file operations that leases need, on any store that Spark knows."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.path = spark.sparkContext._jvm, path.rstrip("/")
        self.files = self.at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def at(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self) -> list[str]:
        return sorted(s.getPath().getName() for s in self.files.listStatus(self.at(""))) if self.files.exists(self.at("")) else []

    def has(self, name: str) -> bool:
        return self.files.exists(self.at(name))

    def create(self, name: str, text: str) -> bool:
        """Write a new file; false if it exists already."""
        try:
            stream = self.files.create(self.at(name), False)
        except Exception:
            if self.has(name):
                return False
            raise
        stream.write(bytearray(text.encode()))
        stream.close()
        return True

    def read(self, name: str) -> str:
        stream = self.files.open(self.at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def current_lease(folder: Folder) -> Lease | None:
    numbers = [int(n.removeprefix("lease-")) for n in folder.names() if n.startswith("lease-")]
    if not numbers:
        return None
    holder, _, until = folder.read(f"lease-{max(numbers):06d}").rpartition(" ")
    if not until:  # its holder stopped while writing it
        return Lease(max(numbers), "", datetime.min)
    return Lease(max(numbers), holder, datetime.fromisoformat(until))


def take_lease(folder: Folder, holder: str, now: datetime, until: datetime) -> Lease:
    """Take or renew the lease of a run; raises :class:`InUse` while another job holds it."""
    held = current_lease(folder)
    if held and held.holder not in ("", holder) and held.until > now:
        raise InUse(f"{folder.path} is held by {held.holder} until {held.until.isoformat()}")
    number = held.number + 1 if held else 0
    if not folder.create(f"lease-{number:06d}", f"{holder} {until.isoformat()}"):
        raise InUse(f"{folder.path} was taken by another job just now")
    return Lease(number, holder, until)
