"""Jobs that bring stranded work back, on hand-made rows and against reference SQL."""

from datetime import datetime, timedelta, timezone

import pytest

from syncweave.operators import recovery as rec
from syncweave.plans import recovery_jobs as jobs
from syncweave.sources.tables import DEAD_LETTER_SCHEMA, OUTBOX_SCHEMA, read_dead_letters, read_outbox
from tests.frames import diff, duck

AS_OF = datetime(2026, 4, 15, tzinfo=timezone.utc)
OUTBOX = OUTBOX_SCHEMA.removesuffix(", change_date date")
DEAD_LETTERS = DEAD_LETTER_SCHEMA.removesuffix(", dlq_date date")


def outbox_row(row_id, status, retries=0, attempted=None):
    return (row_id, "deals", "1", None, None, "{}", AS_OF, attempted, None, status, None, retries)


def dead_letter(row_id, error, inserted=AS_OF):
    return (row_id, "deals", "1", None, None, '{"a":1}', AS_OF, AS_OF, error, 5, inserted)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.stuck_claim_release, jobs.RELEASED_OUTBOX_SQL),
    (jobs.dead_letter_requeue, jobs.REQUEUED_OUTBOX_SQL),
    (jobs.transition_retry_report, jobs.FAILING_TRANSITIONS_SQL),
])
def test_job_matches_reference_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    problem = diff(job(spark, folder), duck(folder), sql)
    assert problem is None, problem


def test_only_claims_past_the_limit_are_released(spark):
    hour = timedelta(minutes=60)
    rows = [outbox_row("old", "IN_PROGRESS", 1, AS_OF - hour - timedelta(seconds=1)), outbox_row("edge", "IN_PROGRESS", 1, AS_OF - hour),
            outbox_row("unknown", "IN_PROGRESS"), outbox_row("done", "SUCCESS", 0, AS_OF - 2 * hour)]
    outbox = spark.createDataFrame(rows, OUTBOX)
    released = {r.row_id: (r.sync_status, r.retry_count) for r in rec.release_stale_claims(outbox, AS_OF).collect()}
    assert released == {"old": ("PENDING", 1), "edge": ("IN_PROGRESS", 1), "unknown": ("PENDING", 0), "done": ("SUCCESS", 0)}
    failed = {r.row_id: (r.sync_status, r.sync_error, r.retry_count)
              for r in rec.release_stale_claims(outbox, AS_OF, release_as="FAILED").collect()}
    assert failed["old"] == ("FAILED", "stale claim", 2)
    assert failed["edge"] == ("IN_PROGRESS", None, 1)


def test_requeue_moves_rows_once_and_a_rerun_changes_nothing(spark, scratch):
    bad = "Server error 502 Bad Gateway from upstream"
    outbox = spark.createDataFrame([outbox_row("spent", "FAILED", 5), outbox_row("live", "SUCCESS"), outbox_row("other", "FAILED", 5)], OUTBOX)
    letters = spark.createDataFrame([
        dead_letter("spent", bad), dead_letter("live", bad), dead_letter("gone", bad), dead_letter("other", "no such deal"),
        dead_letter("changed", bad, AS_OF - timedelta(days=1)), dead_letter("changed", "no such deal")], DEAD_LETTERS)
    for run in ("first", "second"):
        jobs.requeue_dead_letters(outbox, letters, f"{scratch}/{run}")
        outbox, letters = read_outbox(spark, f"{scratch}/{run}/outbox"), read_dead_letters(spark, f"{scratch}/{run}/dead_letters")
        assert {r.row_id: (r.sync_status, r.retry_count) for r in outbox.collect()} == {
            "spent": ("PENDING", 0), "gone": ("PENDING", 0), "live": ("SUCCESS", 0), "other": ("FAILED", 5)}
        assert sorted(r.row_id for r in letters.collect()) == ["changed", "changed", "other"]


def test_retries_count_from_the_last_success(spark):
    cycle = lambda n, outcome, error=None, transition="QO_TO_WO": (
        1, transition, f"run-{n}", AS_OF + timedelta(hours=n), None, outcome, error)
    rows = [cycle(0, "FAILED", "early"), cycle(1, "SUCCESS"), cycle(2, "FAILED", "first"), cycle(2, "FAILED", "first"),
            cycle(3, "SKIPPED"), cycle(4, "FAILED"), cycle(1, "FAILED", "x", "WO_TO_INV"), cycle(2, "SUCCESS", None, "WO_TO_INV")]
    log = spark.createDataFrame(rows, "id bigint, transition string, run_id string, run_at timestamp, target_id string, outcome string, error string")
    found = rec.failing_transitions(log).collect()
    assert [(r.id, r.transition, r.retries, r.last_error) for r in found] == [(1, "QO_TO_WO", 1, None)]
