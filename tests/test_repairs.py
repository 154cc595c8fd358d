"""Repairs of record ids, record values and missed deal updates against the same rules in plain Python."""

import json
from collections import defaultdict
from datetime import timedelta, timezone

import pytest

from syncweave import settings
from syncweave.plans import catch_up_jobs, repair_jobs
from syncweave.sources.tables import Tables, read_outbox
from tests.frames import duck
from tests.plain_rules import AS_OF, OUTBOX, Rules, identity, outbox, same, table

FOLDERS = ["sf0.001", "odd"]
LATER = AS_OF + timedelta(hours=1)


def utc(value):
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_remote_ids_are_filled_where_one_record_matches(spark, folder):
    con = duck(folder)
    rules, rows = Rules(con), list(outbox(con).values())
    filled = 0
    for row in rows:
        if identity(row)[1] and len(found := rules.matches(row)) == 1:
            row["remote_id"] = next(iter(found))
            filled += 1
    assert filled
    same(repair_jobs.backfill_remote_ids(spark, folder), rows)


def text_of(value):
    return value if isinstance(value, str) else json.dumps(value)


def holds(record, dest, value):
    held = record.get(dest)
    if held is None:
        return False
    if isinstance(value, bool) or isinstance(value, str):
        return held == (value if isinstance(value, str) else json.dumps(value))
    try:
        return json.loads(held) == value and not isinstance(json.loads(held), bool)
    except ValueError:
        return False


def writes(con, start=None, end=None):
    """Per record and property, all rows that name it, the latest last."""
    rules, found = Rules(con), defaultdict(list)
    for row in outbox(con).values():
        if utc(row["last_changed_at"]) > AS_OF or rules.skip_reason(row) or len(hit := rules.matches(row)) != 1:
            continue
        delivered = row["sync_status"] == "SUCCESS"
        bad = bool(start and delivered and row["sync_succeeded_at"] and start <= utc(row["sync_succeeded_at"]) < end)
        for source, dest, value in rules.mapped(row):
            if row["object_type"] != "deals" or dest not in ("dealstage", "install_status", "audit_note"):
                found[row["object_type"], next(iter(hit)), dest].append(
                    (utc(row["last_changed_at"]), not delivered, row["row_id"], bad, source, value))
    return rules, {k: sorted(v, key=lambda w: w[:3]) for k, v in found.items()}


def queued(values):
    bags = defaultdict(dict)
    for kind, record, source, value in values:
        bags[kind, record][source] = value
    return [dict.fromkeys(OUTBOX) | {"object_type": k, "remote_id": r, "properties": json.dumps(b), "last_changed_at": AS_OF,
                                     "sync_status": "PENDING", "retry_count": 0} for (k, r), b in bags.items()]


def test_drifted_values_are_queued_once(spark, folder, scratch):
    rules, found = writes(duck(folder))
    held = {r["target_id"]: dict(r["properties"]) for r in rules.records}
    want = [(kind, record, rows[-1][4], rows[-1][5]) for (kind, record, dest), rows in found.items()
            if not rows[-1][1] and not holds(held[record], dest, rows[-1][5])]
    added = repair_jobs.resend_drifted_values(spark, folder)
    assert want
    same(added, queued(want), json_columns=["properties"], skip=["row_id"])
    t = Tables(spark, folder)
    repair_jobs.queue_drift_repairs(t.change_rows.unionByName(added), t.property_maps, t.crm_records, f"{scratch}/again")
    assert read_outbox(spark, f"{scratch}/again").count() == 0


def test_a_bad_day_is_rolled_back_once(spark, folder, scratch):
    start, end = settings.ROLLBACK_DAY, settings.ROLLBACK_DAY + timedelta(days=1)
    _, found = writes(duck(folder), start, end)
    want, lost = [], 0
    for (kind, record, dest), rows in found.items():
        good = [r for r in rows if not r[1] and not r[3]]
        if rows[-1][3] and good and good[-1][5] != rows[-1][5]:
            want.append((kind, record, good[-1][4], good[-1][5]))
        lost += rows[-1][3] and not good
    added = repair_jobs.delivery_rollback(spark, folder)
    assert want and lost
    same(added, queued(want), json_columns=["properties"], skip=["row_id"])
    t = Tables(spark, folder)
    repair_jobs.queue_rollback(t.change_rows.unionByName(added), t.property_maps, t.crm_records, f"{scratch}/again", start, end)
    assert read_outbox(spark, f"{scratch}/again/outbox").count() == 0
    assert spark.read.parquet(f"{scratch}/again/lost_values").count() == lost


class Deals:
    """Outcome of one deal update, decided against the records."""

    def __init__(self, con):
        self.records = {r["target_id"]: dict(r["properties"]) for r in table(con, "crm_records")}
        self.won = {r["pipeline"]: r["won_stage"] for r in table(con, "pipeline_stages")}
        self.by_ref = defaultdict(str)
        for r in table(con, "crm_records"):
            if r["object_type"] == "deals" and (ref := dict(r["properties"]).get("job_ref")):
                self.by_ref[ref] = max(self.by_ref[ref], r["target_id"])

    def deal(self, invoice, rows):
        return max((r["target_id"] or "" for r in rows), default="") or self.by_ref.get(invoice) or None

    def ordered(self, deal):
        if deal is None:
            return "no_target"
        if deal not in self.records:
            return "target_missing"
        return None if self.won.get(self.records[deal].get("pipeline")) else "unmapped_pipeline"

    def installed(self, deal):
        return "no_target" if deal is None else None if deal in self.records else "not found"


NOTES = {"WO": "WON (QO→WO) - 2026-04-15T00:00:00Z", "IN": "Install Completed - 2026-04-15T00:00:00Z"}


def by_invoice(con):
    states, shown = defaultdict(list), defaultdict(set)
    for r in table(con, "sync_state"):
        states[r["id"]].append(r)
    for r in table(con, "invoice_snapshot"):
        shown[str(r["id"])].add(r["status"])
    return states, shown


def test_missed_transitions_are_caught_up_in_order(spark, folder):
    con = duck(folder)
    deals, (states, shown) = Deals(con), by_invoice(con)
    caught = 0
    for invoice, rows in states.items():
        if not any(r["last_known_status"] == "QO" for r in rows) or shown.get(invoice) != {"IN"}:
            continue
        caught += 1
        deal = deals.deal(invoice, rows)
        status, error = ("WO", None) if not (reason := deals.ordered(deal)) else (None, reason)
        if status:
            reason = deals.installed(deal)
            status, error = (status, reason) if reason else ("IN", None)
        for r in rows:
            r.update(last_known_status=status or r["last_known_status"], last_updated_at=AS_OF, target_id=deal or r["target_id"],
                     last_sync_status="FAILED" if error else "SUCCESS", last_sync_error=error, audit_note=None if error else NOTES["IN"])
    assert caught or folder.endswith("sf0.001")
    same(catch_up_jobs.missed_transition_catch_up(spark, folder), [r for rows in states.values() for r in rows])


def test_seeded_deals_are_caught_up_and_failures_stay_open(spark, folder):
    con = duck(folder)
    deals, (states, shown) = Deals(con), by_invoice(con)
    caught = 0
    for invoice, rows in states.items():
        tracked = {r["last_known_status"] for r in rows}
        allowed = {"WO": {"WO", "IN"}, "IN": {"IN"}}.get(next(iter(tracked)), set())
        if any(r["last_sync_status"] for r in rows) or len(tracked) > 1 or not shown.get(invoice) or not shown[invoice] <= allowed:
            continue
        caught += 1
        deal, goal = deals.deal(invoice, rows), next(iter(tracked))
        error = deals.ordered(deal) or (deals.installed(deal) if goal == "IN" else None)
        for r in rows:
            r.update(last_updated_at=AS_OF, target_id=deal or r["target_id"], last_sync_status=None if error else "SUCCESS",
                     last_sync_error=error, audit_note=None if error else NOTES[goal])
    assert caught
    same(catch_up_jobs.seeded_deal_catch_up(spark, folder), [r for rows in states.values() for r in rows])
