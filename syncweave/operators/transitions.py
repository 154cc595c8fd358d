"""The invoice transition flow: from snapshot and tracked state to deal updates.

Rules are data: each names the (from, to) statuses it acts on, its label, the
deal property it writes, and whether the value is a constant or the won stage
of the deal's pipeline.  Status text compares exactly, so 'wo' and 'WO ' never
match 'WO'.  Invoice ids are compared as decimal text on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import blank_to_null, cut, ts


@dataclass(frozen=True)
class TransitionRule:
    """One status change that triggers a deal update."""
    from_status: str
    to_status: str
    label: str
    # 'won_stage' looks the value up from the deal's pipeline; 'constant' writes ``value``.
    value_source: str
    # Deal property written; None means the configurable install property.
    property: str | None
    value: str | None
    note_prefix: str


# The two status changes the flow acts on: quoted to work-ordered, work-ordered to installed.
DEFAULT_RULES = (
    TransitionRule("QO", "WO", "QO_TO_WO", "won_stage", "dealstage", None, "WON (QO→WO)"),
    TransitionRule("WO", "IN", "WO_TO_IN", "constant", None, settings.INSTALL_COMPLETED, "Install Completed"),
)

AUDIT_PROPERTY = "audit_note"


def iso_utc(value: datetime) -> str:
    """``yyyy-MM-ddTHH:mm:ssZ`` of an instant, fractions of a second dropped."""
    return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _snapshot_ids(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(F.col("id").cast("string").alias("entity_id"), F.col("status").alias("current_status"))


def _rule_label(prev: Column, cur: Column, rules) -> Column:
    label = None
    for r in rules:
        cond = (prev == r.from_status) & (cur == r.to_status)
        label = F.when(cond, F.lit(r.label)) if label is None else label.when(cond, F.lit(r.label))
    return label


def _rule_pairs(prev: Column, cur: Column, rules) -> Column:
    pred = F.lit(False)
    for r in rules:
        pred = pred | ((prev == r.from_status) & (cur == r.to_status))
    return pred


def detect_transitions(snapshot: DataFrame, state: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Listed status changes between the tracked and current status of each invoice.

    The rule predicate is pushed to both sides' scans as far as Catalyst can
    (``status IN (...)`` and ``last_known_status IN (...)``), so only candidate
    rows take part in the join.  The cached deal id is the greatest non-empty
    one over all of the invoice's state rows.
    """
    snap = _snapshot_ids(snapshot).where(F.col("current_status").isin(*{r.to_status for r in rules})).distinct()
    tracked = (state.where(F.col("last_known_status").isin(*{r.from_status for r in rules}))
               .select(F.col("id").alias("entity_id"), F.col("last_known_status").alias("previous_status"))
               .distinct())
    cached = (state.groupBy(F.col("id").alias("entity_id"))
              .agg(F.max(blank_to_null(F.col("target_id"))).alias("cached_target_id")))
    pairs = (snap.join(tracked, "entity_id")
             .where(_rule_pairs(F.col("previous_status"), F.col("current_status"), rules))
             .withColumn("transition", _rule_label(F.col("previous_status"), F.col("current_status"), rules)))
    return (pairs.join(cached, "entity_id", "left")
            .select("entity_id", "previous_status", "current_status", "transition", "cached_target_id"))


def missed_transitions(snapshot: DataFrame, state: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Status changes that no rule acts on, so the invoice's deal is never updated."""
    snap = _snapshot_ids(snapshot).where(F.col("current_status").isNotNull())
    tracked = state.select(F.col("id").alias("entity_id"), "last_known_status")
    pairs = snap.join(tracked, "entity_id")
    return (pairs.where((F.col("current_status") != F.col("last_known_status"))
                        & ~_rule_pairs(F.col("last_known_status"), F.col("current_status"), rules))
            .select("entity_id", "last_known_status", "current_status").distinct())


def seed_state(snapshot: DataFrame, state: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """State rows for invoices not tracked yet, at their current status; nothing is sent.

    Invoices whose snapshot rows disagree on a non-null status are left out.
    """
    current = (_snapshot_ids(snapshot).where(F.col("current_status").isNotNull())
               .groupBy("entity_id").agg(F.count_distinct("current_status").alias("_n"),
                                         F.max("current_status").alias("current_status"))
               .where(F.col("_n") == 1))
    known = state.select(F.col("id").alias("entity_id")).distinct()
    fresh = current.join(known, "entity_id", "left_anti")
    null_text = F.lit(None).cast("string")
    return fresh.select(
        F.col("entity_id").alias("id"), F.col("current_status").alias("last_known_status"),
        ts(as_of).alias("first_seen_at"), ts(as_of).alias("last_updated_at"),
        null_text.alias("target_id"), null_text.alias("last_sync_status"),
        null_text.alias("last_sync_error"), null_text.alias("audit_note"))


def deal_keys(records: DataFrame, key_property: str = settings.INVOICE_KEY_PROPERTY) -> DataFrame:
    """(key, target_id) of every deal whose key property is set and not empty."""
    key = F.try_element_at(F.col("properties"), F.lit(key_property))
    return (records.where(F.col("object_type") == "deals")
            .select(key.alias("job_ref"), "target_id")
            .where(F.col("job_ref").isNotNull() & (F.col("job_ref") != "")))


def search_targets(records: DataFrame, keys: DataFrame,
                   key_property: str = settings.INVOICE_KEY_PROPERTY) -> DataFrame:
    """For each key, the greatest matching deal id and the number of matches; misses are absent."""
    wanted = keys.select(F.col("entity_id").alias("job_ref")).distinct()
    return (deal_keys(records, key_property).join(wanted, "job_ref", "left_semi")
            .groupBy("job_ref").agg(F.max("target_id").alias("target_id"),
                                    F.count(F.lit(1)).alias("n_matches")))


def uncached_keys(transitions: DataFrame) -> DataFrame:
    return transitions.where(F.col("cached_target_id").isNull()).select("entity_id")


def with_target_ids(transitions: DataFrame, records: DataFrame,
                    key_property: str = settings.INVOICE_KEY_PROPERTY) -> DataFrame:
    """Add ``target_id`` and its ``source``: a cached deal id wins, others are looked up, misses stay null."""
    found = (deal_keys(records, key_property).groupBy("job_ref").agg(F.max("target_id").alias("found_id")))
    cached = F.col("cached_target_id")
    return (transitions.join(found, cached.isNull() & (F.col("entity_id") == F.col("job_ref")), "left")
            .withColumn("target_id", F.coalesce(cached, "found_id"))
            .withColumn("source", F.when(cached.isNotNull(), F.lit("cached"))
                        .when(F.col("found_id").isNotNull(), F.lit("found")))
            .drop("job_ref", "found_id"))


def resolve_target_ids(transitions: DataFrame, records: DataFrame,
                       key_property: str = settings.INVOICE_KEY_PROPERTY) -> DataFrame:
    """The deal id of each transition and where it comes from."""
    return with_target_ids(transitions, records, key_property).select("entity_id", "transition", "target_id", "source")


def with_target_state(resolved: DataFrame, records: DataFrame,
                      install_property: str = settings.INSTALL_PROPERTY) -> DataFrame:
    """Add the current pipeline, stage and install status of each row's record, if it exists."""
    props = F.col("properties")
    current = records.select(
        "target_id", F.lit(True).alias("_found"),
        F.try_element_at(props, F.lit("pipeline")).alias("pipeline"),
        F.try_element_at(props, F.lit("dealstage")).alias("dealstage"),
        F.try_element_at(props, F.lit(install_property)).alias("install_status"))
    return (resolved.join(current, "target_id", "left")
            .withColumn("target_found", F.coalesce("_found", F.lit(False))).drop("_found"))


def attach_target_state(resolved: DataFrame, records: DataFrame,
                        install_property: str = settings.INSTALL_PROPERTY) -> DataFrame:
    """The record state that each transition's update would meet."""
    return with_target_state(resolved, records, install_property).select(
        "entity_id", "transition", "target_id", "target_found", "pipeline", "dealstage", "install_status")


def with_won_stage(attached: DataFrame, stages: DataFrame) -> DataFrame:
    """Add the won stage of each record's current pipeline; unlisted or missing gives none.

    The stage table has one row per pipeline; Catalyst and adaptive execution
    broadcast it when it is small and fall back to a shuffle join when not.
    """
    return (attached.join(stages.select("pipeline", "won_stage"), "pipeline", "left")
            .withColumn("stage_mapped", F.col("won_stage").isNotNull()))


def lookup_stage(attached: DataFrame, stages: DataFrame) -> DataFrame:
    """The won stage that each transition's deal would move to."""
    return with_won_stage(attached, stages).select(
        "entity_id", "transition", "target_id", "pipeline", "won_stage", "stage_mapped")


def with_payload(staged: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                 install_property: str = settings.INSTALL_PROPERTY, rules=DEFAULT_RULES) -> DataFrame:
    """Add the property, value and audit note that each transition writes; never the pipeline.

    An unknown rule label raises an error instead of producing a row.
    """
    stamp = iso_utc(as_of)
    label = F.col("transition")
    prop = value = note = F
    for r in rules:
        prop = prop.when(label == r.label, F.lit(r.property or install_property))
        value = value.when(label == r.label, F.col("won_stage") if r.value_source == "won_stage" else F.lit(r.value))
        note = note.when(label == r.label, F.lit(f"{r.note_prefix} - {stamp}"))
    unknown = F.raise_error(F.concat(F.lit("unknown transition label: "), F.coalesce(label, F.lit("null"))))
    return staged.withColumns({"property": prop.otherwise(unknown).cast("string"), "value": value, "note": note})


def transition_payloads(staged: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                        install_property: str = settings.INSTALL_PROPERTY, rules=DEFAULT_RULES) -> DataFrame:
    """Property, value and audit note of each transition."""
    return with_payload(staged, as_of, install_property, rules).select("entity_id", "transition", "property", "value", "note")


def plan_transition_actions(staged: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                            install_property: str = settings.INSTALL_PROPERTY, rules=DEFAULT_RULES) -> DataFrame:
    """Route each transition to 'fail', 'noop' or 'send'; the first matching rule wins.

    ``staged`` carries target_id, target_found, won_stage and the record's current
    dealstage and install status.  A no-op means the record already holds the
    value; the note is not compared.
    """
    lookup_labels = [r.label for r in rules if r.value_source == "won_stage"]
    frame = with_payload(staged, as_of, install_property, rules)
    current = (F.when(F.col("property") == "dealstage", F.col("dealstage"))
               .when(F.col("property") == install_property, F.col("install_status")))
    is_lookup = F.col("transition").isin(*lookup_labels)
    action = (F.when(F.col("target_id").isNull(), F.lit("fail"))
              .when(is_lookup & ~F.col("target_found"), F.lit("fail"))
              .when(is_lookup & F.col("won_stage").isNull(), F.lit("fail"))
              .when(current == F.col("value"), F.lit("noop"))
              .otherwise(F.lit("send")))
    reason = (F.when(F.col("target_id").isNull(), F.lit("no_target"))
              .when(is_lookup & ~F.col("target_found"), F.lit("target_missing"))
              .when(is_lookup & F.col("won_stage").isNull(), F.lit("unmapped_pipeline")))
    return frame.select("entity_id", "transition", "target_id", action.alias("action"),
                        reason.alias("reason"), "property", "value", "note",
                        "target_found", "previous_status", "current_status")


def staged_transitions(snapshot: DataFrame, state: DataFrame, records: DataFrame, stages: DataFrame,
                       install_property: str = settings.INSTALL_PROPERTY,
                       key_property: str = settings.INVOICE_KEY_PROPERTY, rules=DEFAULT_RULES) -> DataFrame:
    """Detected transitions with their deal id, record state and won stage, one row each."""
    resolved = with_target_ids(detect_transitions(snapshot, state, rules), records, key_property)
    return with_won_stage(with_target_state(resolved, records, install_property), stages)


def already_applied(sends: DataFrame, records: DataFrame) -> DataFrame:
    """(entity_id, transition) of planned updates whose record holds the value by now."""
    held = records.select("target_id", "properties")
    return (sends.join(held, "target_id")
            .where(F.try_element_at("properties", F.col("property")) == F.col("value"))
            .select("entity_id", "transition").distinct())


def stand_in_outcomes(plan: DataFrame) -> DataFrame:
    """Outcomes against the records table: a send succeeds when its record exists."""
    ok = (F.col("action") == "noop") | ((F.col("action") == "send") & F.col("target_found"))
    message = (F.when(F.col("action") == "fail", F.col("reason"))
               .when((F.col("action") == "send") & ~F.col("target_found"), F.lit(settings.NOT_FOUND_MESSAGE)))
    return plan.select("entity_id", "transition", "target_id", "action", "current_status", "note",
                       ok.alias("succeeded"), F.when(~ok, message).alias("message"))


def merge_state(state: DataFrame, outcomes: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                error_limit: int = settings.ERROR_TEXT_LIMIT) -> DataFrame:
    """The state table after a run: success advances the status, failure holds it.

    Outcomes are first reduced to one per invoice (a failure wins, then the later
    rule label), so the join cannot multiply state rows.  Every state row of an
    invoice with an outcome is updated; no row is inserted.
    """
    ranked = outcomes.select("entity_id", F.struct(
        (~F.col("succeeded")).alias("failed"), F.col("transition"), F.col("succeeded"),
        F.col("target_id").alias("new_target_id"), F.col("current_status"), F.col("note"),
        F.col("message")).alias("o"))
    one = ranked.groupBy("entity_id").agg(F.max("o").alias("o")).select(
        F.col("entity_id").alias("id"), "o.*")
    joined = state.join(one.withColumn("_hit", F.lit(True)), "id", "left")
    hit = F.col("_hit").isNotNull()
    ok = hit & F.col("succeeded")
    bad = hit & ~F.col("succeeded")
    return joined.select(
        "id",
        F.when(ok, F.col("current_status")).otherwise(F.col("last_known_status")).alias("last_known_status"),
        "first_seen_at",
        F.when(hit, ts(as_of)).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        F.coalesce(F.col("new_target_id"), F.col("target_id")).alias("target_id"),
        F.when(ok, F.lit("SUCCESS")).when(bad, F.lit("FAILED")).otherwise(F.col("last_sync_status")).alias("last_sync_status"),
        F.when(ok, F.lit(None).cast("string")).when(bad, cut(F.col("message"), error_limit))
        .otherwise(F.col("last_sync_error")).alias("last_sync_error"),
        F.when(ok, F.col("note")).when(bad, F.lit(None).cast("string")).otherwise(F.col("audit_note")).alias("audit_note"))


def transition_run_stats(outcomes: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row: detected changes, successes per rule, no-ops, sends, successes, failures."""
    labels = [r.label for r in rules]
    aggs = [F.count(F.lit(1)).alias("transitions_detected")]
    aggs += [F.count_if(F.col("succeeded") & (F.col("transition") == lab)).alias(lab.lower()) for lab in labels]
    aggs += [F.count_if(F.col("succeeded")).alias("successes"),
             F.count_if(~F.col("succeeded")).alias("failures"),
             F.count_if(F.col("action") == "noop").alias("noops"),
             F.count_if(F.col("action") == "send").alias("sends")]
    return outcomes.agg(*aggs).select(*[F.col(c).cast("bigint") for c in
                                        ["transitions_detected", *[lab.lower() for lab in labels],
                                         "successes", "failures", "noops", "sends"]])
