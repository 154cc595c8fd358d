"""Recovery, compaction and rehearsal against the same rules in plain Python."""

import json
from collections import defaultdict

import pytest

from syncweave.plans import outbox_recovery, repair_jobs
from syncweave.sources.tables import Tables, read_outbox
from tests.frames import duck
from tests.plain_rules import AS_OF, Rules, bag, identity, outbox, same, table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def retryable(status):
    return status is not None and (status == 429 or status >= 500)


def requests(con):
    """Request id to its distinct logged attempts in order."""
    found = defaultdict(dict)
    for row in table(con, "send_attempts"):
        found[row["request_id"]][row["attempt"]] = row
    return {k: [v[n] for n in sorted(v)] for k, v in found.items()}


def answers(con):
    """Row id to its outcomes: (terminal time, request id, failed, -position, error), shadowed rows sharing their owner's."""
    found = defaultdict(list)
    for request, tries in requests(con).items():
        last = next((a for a in tries if not retryable(a["http_status"]) or a["attempt"] >= 4), None)
        if last is None:
            continue
        told, ids = {}, last["sent_ids"]
        if last["http_status"] in (200, 207):
            try:
                body = json.loads(last["response_body"])
            except (TypeError, ValueError):
                body = {}
            for item in body.get("results") or []:
                if item.get("id"):
                    told[item["id"]] = (False, None)
            failed = {}
            for item in body.get("errors") or []:
                name = item.get("id") or next(iter((item.get("context") or {}).get("id") or []), None)
                if name is not None:
                    failed.setdefault(name, (True, "unknown CRM error" if item.get("message") is None else item["message"]))
            told |= failed
        else:
            error = last["error"] or last["http_status"] and f"HTTP {last['http_status']}"
        for at, row_id in enumerate(last["row_ids"]):
            outcome = told.get(ids[at]) if last["http_status"] in (200, 207) else (True, error)
            if outcome:
                found[row_id].append((last["sent_at"], request, outcome[0], -at, outcome[1]))
    return found


def test_open_claims_are_closed_by_the_log_or_sent_again(spark, folder):
    con = duck(folder)
    rules, logged, rows = Rules(con), answers(con), outbox(con)
    ways = set()
    for row in rows.values():
        if row["sync_status"] != "IN_PROGRESS":
            continue
        known = [a for a in logged[row["row_id"]] if row["sync_attempted_at"] is None or a[0] >= row["sync_attempted_at"]]
        if known:
            _, _, failed, _, error = max(known, key=lambda a: a[:4])
            ways.add(("log", failed))
        elif error := rules.skip_reason(row):
            failed = True
            ways.add(("skip", failed))
        else:
            failed = len(rules.matches(row)) != 1
            error = "not found" if failed else None
            row["sync_attempted_at"] = AS_OF
            ways.add(("again", failed))
        row.update(sync_status="FAILED" if failed else "SUCCESS", sync_error=error and error[:1024])
        if failed:
            row["retry_count"] += 1
        else:
            row["sync_succeeded_at"] = AS_OF
    assert ways
    same(outbox_recovery.outbox_recovery(spark, folder), rows.values())


def test_waiting_changes_are_folded_into_one_row_a_record(spark, folder, scratch):
    con = duck(folder)
    rules, rows = Rules(con), outbox(con)
    records = defaultdict(list)
    for row in rows.values():
        waits = row["sync_status"] in ("PENDING", "FAILED") and row["retry_count"] < 5
        if (waits or row["sync_status"] == "SUCCESS") and not rules.skip_reason(row):
            records[row["object_type"], identity(row)].append((row["last_changed_at"], row["row_id"], waits))
    folded = 0
    for (kind, _), changes in records.items():
        values = {}
        for _, row_id, waits in sorted(changes):
            for key, value in bag(rows[row_id]["properties"]).items():
                if value is not None:
                    values[key] = value if waits else None
        open_rows = [r for _, r, waits in sorted(changes) if waits]
        left = {k: v for k, v in values.items() if v is not None}
        if open_rows and any((kind, k) in rules.maps for k in left):
            rows[open_rows.pop()]["properties"] = json.dumps(left)
        for row_id in open_rows:
            del rows[row_id]
            folded += 1
    assert folded
    after = repair_jobs.outbox_compaction(spark, folder)
    bags = lambda r: r | {"properties": json.dumps(b) if (b := bag(r["properties"])) is not None else json.dumps(r["properties"])}
    frame = spark.createDataFrame([tuple(bags(r.asDict()).values()) for r in after.collect()], after.schema)
    same(frame, map(bags, rows.values()), json_columns=["properties"])
    t = Tables(spark, folder)
    repair_jobs.compact_outbox(spark, after, t.property_maps, f"{scratch}/again")
    assert read_outbox(spark, f"{scratch}/again/outbox").count() == after.count()


def label(status):
    return ("timeout" if status is None else "rate_limited" if status == 429 else "server_error" if status >= 500
            else {200: "ok", 207: "partial"}.get(status, "client_error"))
