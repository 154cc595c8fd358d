"""Delivering requests to a destination and logging every attempt.

Two destinations share one log format (the delivery log read by
:mod:`syncweave.operators.attempts`):

* :func:`deliver_requests` calls a caller-supplied ``send`` function from
  ``mapInPandas`` tasks.  The number of sending tasks is fixed and each gets an
  equal share of the per-minute quota; 429 and 5xx answers are retried with
  exponential backoff.  A stop between a call and the storing of its answer
  still repeats that one call, so ``send`` should accept a repeated request.
* :func:`table_delivery` applies the requests to a records table instead and
  writes the response each request would get, as joins, with no Python.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, StringType, StructField, StructType, TimestampType,
)

from syncweave import settings
from syncweave.functions.columns import ts
from syncweave.operators.targets import record_index
from syncweave.sources.answers import AnswerStore

LOG_SCHEMA = StructType([
    StructField("request_id", StringType(), False),
    StructField("run_id", StringType(), False),
    StructField("object_type", StringType(), False),
    StructField("attempt", IntegerType(), False),
    StructField("sent_at", TimestampType(), False),
    StructField("http_status", IntegerType(), True),
    StructField("retry_after", StringType(), True),
    StructField("error", StringType(), True),
    StructField("row_ids", ArrayType(StringType()), False),
    StructField("sent_ids", ArrayType(StringType()), False),
    StructField("response_body", StringType(), True),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

MINUTE_MS = 60_000
#: Slept beyond the end of a full minute, so that the oldest call has surely left it.
QUOTA_MARGIN_MS = 100

# send(object_type, body) -> (http_status, retry_after, response_body); raising means no answer.
Sender = Callable[[str, str], tuple]


def request_ids(requests: DataFrame, run_id: str) -> DataFrame:
    """Give each request a stable id: run, object type and batch number."""
    return requests.withColumn(
        "request_id", F.format_string("%s-%s-%05d", F.lit(run_id), F.col("object_type"), F.col("batch_no")))


class PacedSender:
    """Sends requests one after another within a call quota, and repeats those that may still succeed.

    A rate-limited call is repeated after the wait it asks for, a server error
    after a growing pause; other errors and missing answers are final.  Time is
    counted in whole milliseconds, so waits add up exactly.
    """

    def __init__(self, send: Sender, calls_per_minute: int, max_attempts: int = settings.MAX_ATTEMPTS,
                 sleep: Callable[[float], None] = time.sleep, clock: Callable[[], float] = time.time,
                 recent: Iterable[float] = ()):
        self.send, self.cap, self.max_attempts = send, calls_per_minute, max_attempts
        self.sleep, self.clock = sleep, clock
        self.recent = deque(round(1000 * t) for t in recent)

    def free_call(self) -> int:
        """Wait until the quota has room, and return the time of the call that takes it."""
        now = self.now()
        if len(self.recent) >= self.cap:
            self.sleep((MINUTE_MS - (now - self.recent[0]) + QUOTA_MARGIN_MS) / 1000)
            now = self.now()
        self.recent.append(now)
        return now

    def now(self) -> int:
        now = round(1000 * self.clock())
        while self.recent and now - self.recent[0] >= MINUTE_MS:
            self.recent.popleft()
        return now

    def attempts(self, object_type: str, body: str, made: int = 0) -> Iterator[dict]:
        """The calls for one request, each as soon as it is answered; ``made`` were made earlier."""
        for attempt in range(made + 1, self.max_attempts + 1):
            called = self.free_call()
            status = after = answer = error = None
            try:
                status, after, answer = self.send(object_type, body)
            except Exception as exc:
                error = str(exc)
            if status is not None and status not in (200, 207):
                error = f"HTTP {status}"
            yield {"attempt": attempt, "sent_at": called / 1000, "http_status": status, "retry_after": after,
                   "error": error, "response_body": answer}
            if status == 429:
                self.sleep(retry_after_s(after))
            if not may_retry(status) or attempt == self.max_attempts:
                return
            self.sleep(min(settings.BACKOFF_MIN_S * 2 ** (attempt - 1), settings.BACKOFF_MAX_S))


def may_retry(status: int | None) -> bool:
    return status is not None and (status == 429 or status >= 500)


def retry_after_s(value) -> float:
    """The wait that a rate limit asks for: whole seconds in plain digits, else the default."""
    text = "" if value is None else str(value)
    return float(text) if text.isascii() and text.isdigit() else settings.DEFAULT_RETRY_AFTER_S


def calls_since(log: DataFrame, start: float) -> list[float]:
    """When the calls of a log after ``start`` were made, in seconds; the call quota bounds their number."""
    seconds = F.unix_micros("sent_at") / 1e6
    return sorted(r[0] for r in log.select(seconds.alias("s")).where(F.col("s") > start).collect())


def deliver_requests(requests: DataFrame, send: Sender, run_id: str, senders: int = 4,
                     calls_per_minute: int = settings.CALLS_PER_MINUTE,
                     max_attempts: int = settings.MAX_ATTEMPTS, earlier: DataFrame | None = None,
                     sleep: Callable[[float], None] = time.sleep,
                     clock: Callable[[], float] = time.time, answers: str | None = None) -> DataFrame:
    """Send every request (one row per request) and return the attempt log.

    ``requests`` needs object_type, body, row_ids, sent_ids and either a
    request_id or a batch_no to derive one from.  The
    per-task loop is the network call itself; everything around it stays in
    Spark.  The caller persists the returned log before reading it twice.
    ``earlier`` is the log of the calls made so far; those of the last minute,
    at most ``calls_per_minute``, are dealt to the tasks and count against their
    shares.  With ``answers``, a shared folder, every answer is kept there as it
    arrives: a repeated task or a restarted run takes it from there and calls
    only for what was never answered.
    """
    senders = max(1, min(senders, calls_per_minute))
    framed = (requests if "request_id" in requests.columns else request_ids(requests, run_id)).select(
        "request_id", "object_type", "body", "row_ids", "sent_ids")
    past = calls_since(earlier, clock() - 60) if earlier is not None else []

    def run(batches):
        import pandas as pd

        kept = AnswerStore(answers) if answers else None
        sender = PacedSender(send, calls_per_minute // senders, max_attempts, sleep, clock,
                             past[TaskContext.get().partitionId() % senders::senders])
        for pdf in batches:
            out = []
            for req in pdf.itertuples(index=False):
                calls = kept.attempts(req.request_id) if kept else []
                if not calls or may_retry(calls[-1]["http_status"]):
                    for call in sender.attempts(req.object_type, req.body, made=len(calls)):
                        calls.append(call)
                        if kept:
                            kept.keep(req.request_id, calls)
                out += [call | {"request_id": req.request_id, "run_id": run_id, "object_type": req.object_type,
                                "sent_at": datetime.fromtimestamp(call["sent_at"], timezone.utc),
                                "row_ids": list(req.row_ids), "sent_ids": list(req.sent_ids)} for call in calls]
            frame = pd.DataFrame(out, columns=LOG_COLUMNS)
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("int32")
            yield frame

    return framed.repartition(senders, "request_id").mapInPandas(run, LOG_SCHEMA)


def table_delivery(requests: DataFrame, records: DataFrame, run_id: str,
                   as_of: datetime = settings.DEFAULT_AS_OF,
                   not_found: str = settings.NOT_FOUND_MESSAGE) -> DataFrame:
    """Attempt log of delivering requests to a records table: one attempt per request.

    A payload succeeds when exactly one record of its type matches its id
    (record id, or the named alternate key); otherwise its id is reported as
    an error.  The body has one entry per distinct sent id, so an id sent twice
    gets one outcome, which the later position takes.
    """
    framed = request_ids(requests, run_id)
    pos = framed.select("request_id", "object_type", F.posexplode(F.arrays_zip("sent_ids", "id_properties")).alias("_i", "_p"))
    ids = (pos.groupBy("request_id", "object_type", F.col("_p.sent_ids").alias("target_key"))
           .agg(F.max_by("_p", "_i").alias("_last"))
           .select("request_id", "object_type", "target_key", F.col("_last.id_properties").alias("id_property")))
    matches = record_index(records, ids)
    judged = (ids.withColumn("_idp", F.coalesce("id_property", F.lit("")))
              .join(matches, ["object_type", "target_key", "_idp"])
              .select("request_id", "target_key", (F.col("n_matches") == 1).alias("ok")))
    bodies = judged.groupBy("request_id").agg(
        F.collect_list(F.when(F.col("ok"), F.struct(F.col("target_key").alias("id")))).alias("results"),
        F.collect_list(F.when(~F.col("ok"), F.struct(F.col("target_key").alias("id"),
                                                    F.lit(not_found).alias("message")))).alias("errors"))
    logged = framed.join(bodies, "request_id", "left")
    has_errors = F.size(F.coalesce(F.col("errors"), F.array())) > 0
    return logged.select(
        "request_id", F.lit(run_id).alias("run_id"), "object_type", F.lit(1).cast("int").alias("attempt"),
        ts(as_of).alias("sent_at"), F.when(has_errors, F.lit(207)).otherwise(F.lit(200)).cast("int").alias("http_status"),
        F.lit(None).cast("string").alias("retry_after"), F.lit(None).cast("string").alias("error"),
        "row_ids", "sent_ids",
        F.to_json(F.struct(F.coalesce("results", F.array()).alias("results"),
                           F.coalesce("errors", F.array()).alias("errors"))).alias("response_body"))


def record_requests(plan: DataFrame, run_id: str, object_type: str = "deals",
                    audit_property: str = "audit_note") -> DataFrame:
    """One partial-update request per planned send: the property, its value and the audit note."""
    props = F.create_map(F.col("property"), F.col("value"), F.lit(audit_property), F.col("note"))
    return plan.select(
        F.format_string("%s-%s-%s", F.lit(run_id), F.col("entity_id"), F.col("transition")).alias("request_id"),
        F.lit(object_type).alias("object_type"),
        F.to_json(F.struct(F.col("target_id").alias("id"), props.alias("properties"))).alias("body"),
        F.array(F.col("entity_id")).alias("row_ids"), F.array(F.col("target_id")).alias("sent_ids"),
        "entity_id", "transition")


def record_outcomes(log: DataFrame) -> DataFrame:
    """Outcome of each record request from its attempts: only a 200 or 207 answer succeeds."""
    from syncweave.operators.attempts import resolve_attempts

    resolved = resolve_attempts(log)
    entity = log.select("request_id", F.col("row_ids")[0].alias("entity_id")).dropDuplicates(["request_id"])
    return resolved.join(entity, "request_id").select(
        "request_id", "entity_id", (F.col("final_outcome") == "delivered").alias("succeeded"),
        F.when(F.col("final_outcome") != "delivered", F.coalesce("error", F.lit("unfinished"))).alias("message"))


def table_record_delivery(requests: DataFrame, records: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                          not_found: str = settings.NOT_FOUND_MESSAGE) -> DataFrame:
    """Attempt log of record requests applied to a records table: 200 when the record exists, else 404."""
    exists = records.select(F.col("target_id").alias("_tid")).distinct().withColumn("_found", F.lit(True))
    judged = requests.join(exists, F.col("sent_ids")[0] == F.col("_tid"), "left")
    found = F.col("_found").isNotNull()
    return judged.select(
        "request_id", F.lit("transition").alias("run_id") if "run_id" not in requests.columns else "run_id",
        "object_type", F.lit(1).cast("int").alias("attempt"), ts(as_of).alias("sent_at"),
        F.when(found, F.lit(200)).otherwise(F.lit(404)).cast("int").alias("http_status"),
        F.lit(None).cast("string").alias("retry_after"),
        F.when(~found, F.lit(not_found)).alias("error"), "row_ids", "sent_ids",
        F.when(found, F.col("body")).otherwise(F.to_json(F.struct(F.lit(not_found).alias("message")))).alias("response_body"))
