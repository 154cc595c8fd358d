"""Outbox runs on a live table: one owner at a time, claims that all can see, stopped runs finished first.

``<base>/outbox`` is the table and ``<base>/runs`` holds one folder per run.  A
run takes a lease, marks its rows as in progress in the table, delivers them and
writes their outcomes.  A run that stopped midway stays open; the next one
continues it under the same run id, so answered requests are not sent again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from syncweave import settings
from syncweave.operators.outbox import distinct_rows
from syncweave.plans.cycles import OutboxRun, outbox_cycle
from syncweave.sources.leases import Folder, take_lease
from syncweave.sources.tables import OUTBOX_COLUMNS, read_outbox, write_outbox

FINISHED = "finished"


@dataclass(frozen=True)
class LiveOutbox:
    """An outbox table that only the runs below change."""
    base: str

    @property
    def table(self) -> str:
        return f"{self.base}/outbox"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_outbox(spark, self.table)


def create_live_outbox(spark: SparkSession, rows: DataFrame, base: str) -> LiveOutbox:
    """Write a new live outbox with one row per row id."""
    live = LiveOutbox(base)
    write_outbox(distinct_rows(rows).select(*OUTBOX_COLUMNS), live.table)
    return live


def next_run(spark: SparkSession, live: LiveOutbox, owner: str, now: datetime,
             lease_minutes: int = settings.STALE_CLAIM_MINUTES) -> str:
    """The folder of the run that ``owner`` may work on: a stopped one if there is any, else a new one."""
    runs = [n for n in Folder(spark, f"{live.base}/runs").names() if n.startswith("run-")]
    number = int(runs[-1].removeprefix("run-")) if runs else 0
    if not runs or Folder(spark, f"{live.base}/runs/{runs[-1]}").has(FINISHED):
        number += 1
    folder = f"{live.base}/runs/run-{number:06d}"
    take_lease(Folder(spark, folder), owner, now, now + timedelta(minutes=lease_minutes))
    return folder


def run_live_cycle(spark: SparkSession, live: LiveOutbox, maps: DataFrame, destination, owner: str,
                   as_of: datetime = settings.DEFAULT_AS_OF, lease_minutes: int = settings.STALE_CLAIM_MINUTES,
                   **run_options) -> OutboxRun | None:
    """Finish the open run, or do a new one; returns it, or None when no row was eligible.

    A continued run keeps the rows, requests and options that it began with.
    Raises :class:`~syncweave.sources.leases.InUse` while another owner's lease holds.
    """
    folder = next_run(spark, live, owner, as_of, lease_minutes)
    run = OutboxRun(run_dir=folder, as_of=as_of, run_id=folder.rsplit("/", 1)[-1], **run_options)
    after = outbox_cycle(spark, live.read(spark), maps, destination, run, live.table, visible_claim=True)
    Folder(spark, folder).create(FINISHED, owner)
    return None if after is None else run
