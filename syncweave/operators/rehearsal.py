"""Replay logged delivery runs through the live sender, on a clock that only waits move."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.operators.attempts import call_outcome, distinct_calls
from syncweave.operators.delivery import PacedSender

CALLS = "cap int, request_id string, attempt int, run_id string, http_status int, offset_s double"


class ScriptedRun:
    """One run's destination and clock: calls get the logged answers, and sleeping only sets the clock forward."""

    def __init__(self, cap: int):
        self.ms = 0
        self.answers: list = []
        self.sender = PacedSender(self.send, cap, sleep=self.sleep, clock=lambda: self.ms / 1000)

    def sleep(self, seconds: float) -> None:
        self.ms += round(1000 * seconds)

    def send(self, object_type: str, body: str) -> tuple:
        status, after = self.answers.pop(0) if self.answers else (200, None)
        if status is None:
            raise TimeoutError("no answer was logged")
        return status, after, None

    def calls(self, answers: Sequence) -> Iterator[dict]:
        """All calls for one request, whose n-th is answered as the n-th logged attempt, if there was one."""
        logged = {a["attempt"]: (a["http_status"], a["retry_after"]) for a in answers}
        self.answers = [logged.get(n, (200, None)) for n in range(1, self.sender.max_attempts + 1)]
        return self.sender.attempts("", "")


def rehearse(log: DataFrame, quotas: Sequence[int] = settings.REHEARSED_QUOTAS) -> DataFrame:
    """(cap, request_id, attempt, run_id, outcome, offset_s) of every call that the logged runs would make.

    A run's requests go one after another, as its quota ties them together, so a
    run is replayed by one task; it streams through in order and only the last
    minute's calls are remembered.
    """
    requests = (distinct_calls(log).groupBy("request_id").agg(
        F.min("run_id").alias("run_id"), F.min("sent_at").alias("first_sent"),
        F.collect_list(F.struct("attempt", "http_status", "retry_after")).alias("answers"))
        .withColumn("cap", F.explode(F.array(*map(F.lit, quotas)))))

    def run(batches):
        import pandas as pd

        at, scripted = None, None
        for pdf in batches:
            out = []
            for req in pdf.itertuples(index=False):
                if (req.cap, req.run_id) != at:
                    at, scripted = (req.cap, req.run_id), ScriptedRun(int(req.cap))
                answers = [a | {"http_status": None if pd.isna(a["http_status"]) else int(a["http_status"])} for a in req.answers]
                out += [(req.cap, req.request_id, c["attempt"], req.run_id, c["http_status"], c["sent_at"])
                        for c in scripted.calls(answers)]
            frame = pd.DataFrame(out, columns=["cap", "request_id", "attempt", "run_id", "http_status", "offset_s"])
            yield frame.astype({"cap": "int32", "attempt": "int32", "http_status": "Int32", "offset_s": "float64"})

    calls = (requests.repartition("cap", "run_id").sortWithinPartitions("cap", "run_id", "first_sent", "request_id")
             .mapInPandas(run, CALLS))
    return calls.select("cap", "request_id", "attempt", "run_id", call_outcome(F.col("http_status")).alias("outcome"), "offset_s")
