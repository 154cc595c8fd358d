"""Jobs whose answer has no single exact SQL form: approximate statistics,
deliveries and the backfill loop, checked against exact values and invariants."""

import math

import pytest
from pyspark.sql import functions as F

from syncweave.operators import outbox as ob
from syncweave.plans import delivery_jobs, mapping_jobs, outbox_jobs
from syncweave.sources.tables import Tables
from tests.frames import duck

FOLDERS = ["sf0.01", "odd"]

EXACT_LATENCIES = """
WITH one AS (
    SELECT row_id, any_value(object_type) AS object_type,
           any_value(epoch_us(sync_succeeded_at) - epoch_us(last_changed_at)) / 1e6 AS latency_s
    FROM change_rows
    WHERE sync_status = 'SUCCESS' AND sync_succeeded_at IS NOT NULL
    GROUP BY row_id)
SELECT object_type, list(latency_s ORDER BY latency_s) FROM one GROUP BY object_type
"""

EXACT_TARGETS = """
WITH one AS (SELECT * FROM change_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
ident AS (
    SELECT object_type, CAST(timezone('UTC', last_changed_at) AS DATE) AS change_date,
           CASE WHEN remote_id IS NOT NULL AND remote_id <> '' THEN remote_id
                WHEN business_key IS NOT NULL AND business_key <> ''
                     AND business_key_property IS NOT NULL AND business_key_property <> '' THEN business_key END AS target_key,
           CASE WHEN remote_id IS NOT NULL AND remote_id <> '' THEN NULL ELSE business_key_property END AS id_property
    FROM one)
SELECT change_date, object_type, count(*) AS n_rows, count(DISTINCT (target_key, coalesce(id_property, ''))) AS n_targets
FROM ident WHERE target_key IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_latency_quantiles_within_one_percent_rank(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    exact = dict(duck(folder).execute(EXACT_LATENCIES).fetchall())
    got = outbox_jobs.sync_latency_quantiles(spark, folder).collect()
    assert {r.object_type for r in got} == set(exact)
    for r in got:
        values = exact[r.object_type]
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo - 1e-6 <= v <= hi + 1e-6, (r.object_type, q, v, lo, hi)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_distinct_targets_within_five_percent(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    exact = {(d, t): (n, k) for d, t, n, k in duck(folder).execute(EXACT_TARGETS).fetchall()}
    got = {(r.change_date, r.object_type): r for r in outbox_jobs.approx_distinct_targets(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (n, k) in exact.items():
        assert got[key].n_rows == n
        assert abs(got[key].approx_targets - k) <= 0.05 * k, (key, got[key].approx_targets, k)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_delivered_batches_carry_every_sendable_payload_once(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    log = delivery_jobs.deliver_batches(spark, folder)
    payloads = mapping_jobs.build_payloads(spark, folder).where(F.col("skip_reason").isNull())
    sent = log.select("request_id", F.explode("row_ids").alias("row_id"))
    assert log.select("request_id").distinct().count() == log.count()
    assert sorted(r.row_id for r in sent.collect()) == sorted(r.row_id for r in payloads.select("row_id").collect())
    assert log.where(F.size("row_ids") > 100).count() == 0
    assert log.where(~F.col("http_status").isin(200, 207)).count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_delivered_records_answer_by_existence(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    log = delivery_jobs.deliver_records(spark, folder)
    ids = {r.target_id for r in Tables(spark, folder).crm_records.select("target_id").collect()}
    rows = log.collect()
    assert len({r.request_id for r in rows}) == len(rows)
    for r in rows:
        assert len(r.sent_ids) == 1
        assert (r.http_status == 200) == (r.sent_ids[0] in ids)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_backfill_drains_and_keeps_every_row(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    before = ob.distinct_rows(Tables(spark, folder).change_rows)
    after = delivery_jobs.outbox_backfill(spark, folder)
    assert after.count() == before.count()
    assert after.select("row_id").distinct().count() == after.count()
    assert sorted(r.row_id for r in after.select("row_id").collect()) == \
        sorted(r.row_id for r in before.select("row_id").collect())
    assert ob.pending_filter(after, window_minutes=None).count() == 0
    # Rows that were never eligible are returned untouched.
    untouched = before.where(~ob.eligible(ob.settings.DEFAULT_AS_OF, None))
    final = {r.row_id: r for r in after.select(*untouched.columns).collect()}
    assert all(final[r.row_id] == r for r in untouched.collect())
    # A failure adds exactly one retry per cycle, so no row passes the limit.
    assert after.where(F.col("retry_count") > ob.settings.MAX_RETRIES).count() == \
        before.where(F.col("retry_count") > ob.settings.MAX_RETRIES).count()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_cycle_counters_add_up(spark, data_dir, folder_name, scratch):
    from syncweave.plans import cycles

    t = Tables(spark, f"{data_dir}/{folder_name}")
    run = cycles.OutboxRun(run_dir=f"{scratch}/run")
    after = cycles.outbox_cycle(spark, t.change_rows, t.property_maps, cycles.TableDestination(t.crm_records), run)
    stats = spark.read.parquet(run.path("stats")).collect()
    assert len(stats) == 1
    s = stats[0]
    fetched = spark.read.parquet(run.path("fetched"))
    assert s.fetched == fetched.count() > 0
    assert s.fetched == s.skipped + s.rows_sent
    assert s.rows_sent == s.successes + s.failures + s.unresolved + s.shadowed + s.unfinished
    assert after.count() == ob.distinct_rows(t.change_rows).count()
    closed = after.join(fetched.select("row_id"), "row_id").where(F.col("sync_status") == "SUCCESS").count()
    assert closed == s.successes


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_successful_transition_does_not_fire_again(spark, data_dir, folder_name, scratch):
    from syncweave.operators import transitions as tr
    from syncweave.plans import cycles

    t = Tables(spark, f"{data_dir}/{folder_name}")

    def cycle(state, name):
        run = cycles.TransitionRun(run_dir=f"{scratch}/{name}")
        after = cycles.transition_cycle(spark, t.invoice_snapshot, state, t.crm_records, t.pipeline_stages,
                                        cycles.TableDestination(t.crm_records), run)
        return after, run

    first, run = cycle(t.sync_state, "first")
    plan = spark.read.parquet(run.path("plan")).select(F.col("entity_id").alias("id"), "transition")
    succeeded = {(r.id, r.transition) for r in plan.join(
        first.where(F.col("last_sync_status") == "SUCCESS").select("id").distinct(), "id").collect()}
    # An invoice whose snapshot rows hold two statuses may fire the next rule; never the same one.
    again = {(r.entity_id, r.transition) for r in tr.detect_transitions(t.invoice_snapshot, first).collect()}
    assert succeeded and succeeded.isdisjoint(again)
    second, _ = cycle(first, "second")
    # Seeding added every untracked invoice once; the second run seeds nothing new.
    assert second.count() == first.count()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_repartitioned_input_gives_the_same_batches_and_ranks(spark, data_dir, folder_name):
    from syncweave.operators import batching as bt
    from syncweave.operators import mapping as mp

    t = Tables(spark, f"{data_dir}/{folder_name}")
    rows = ob.pending_filter(t.change_rows, window_minutes=None)
    for frame in (rows, rows.repartition(13)):
        payloads = mp.payload_frame(frame, t.property_maps).select(
            "row_id", "object_type", "last_changed_at", "target_key", "id_property", "payload", "skip_reason")
        got = sorted(tuple(r) for r in bt.assign_batches(payloads, 7).select("row_id", "batch_no", "seq").collect())
        ranks = sorted(tuple(r) for r in ob.pending_oldest_first(frame, window_minutes=None, max_rows=None)
                       .select("row_id", "fetch_rank").collect())
        if frame is rows:
            expected, expected_ranks = got, ranks
    assert got == expected and ranks == expected_ranks
    assert sorted(r for _, r in ranks) == list(range(1, len(ranks) + 1))
