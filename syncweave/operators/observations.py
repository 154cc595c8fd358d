"""Invoice status observations: late readings and the state they leave.

Observations of one invoice are taken in (received_at, observed_at, status)
order.  A reading with a status is late when an earlier taken reading was
observed after it; late and status-less readings are skipped.  The first taken
reading sets the state, and only the listed changes move it.  Because the
listed changes form a chain (QO to WO to IN), the state each invoice ends in is
found with grouped minima and joins on the invoice id, with no per-invoice
sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.columns import seconds_between
from syncweave.functions.ordinals import prefix_max_before
from syncweave.operators.transitions import DEFAULT_RULES

ORDER = ["received_at", "observed_at", "status"]


def with_lateness(observations: DataFrame) -> DataFrame:
    """Add ``ahead_at`` (latest observed_at taken before the row) and ``taken``."""
    obs = observations.select("id", "status", "observed_at", "received_at").withColumn(
        "_seen", F.when(F.col("status").isNotNull(), F.col("observed_at")))
    marked = prefix_max_before(obs, ["id"], ORDER, "_seen", "ahead_at")
    late = F.col("status").isNotNull() & (F.col("observed_at") < F.col("ahead_at"))
    return (marked.withColumn("late", F.coalesce(late, F.lit(False)))
            .withColumn("taken", F.col("status").isNotNull() & ~F.col("late"))
            .drop("_seen"))


def late_observations(observations: DataFrame) -> DataFrame:
    """Readings skipped because a later reading of the same invoice was already taken."""
    return (with_lateness(observations).where(F.col("late"))
            .select("id", "status", "observed_at", "received_at",
                    seconds_between(F.col("observed_at"), F.col("ahead_at")).alias("behind_s")))


def _rule_chain(rules):
    """The listed changes as a chain of statuses, e.g. ['QO', 'WO', 'IN']."""
    chain = [rules[0].from_status]
    for r in rules:
        if r.from_status != chain[-1]:
            raise ValueError("the transition rules do not form a single chain")
        chain.append(r.to_status)
    return chain


def taken_observations(observations: DataFrame) -> DataFrame:
    """The readings that move or set state: a status, and not late."""
    return with_lateness(observations).where(F.col("taken")).select("id", "status", "observed_at", "received_at")


def _fired(taken: DataFrame, rules) -> DataFrame:
    key = F.struct("received_at", "observed_at", "status")
    first = taken.groupBy("id").agg(F.min(key).alias("_k")).select(
        "id", F.col("_k.status").alias("first_status"), F.col("_k").alias("_at"))
    _rule_chain(rules)
    fired, reached = [], None
    for i, rule in enumerate(rules):
        entering = first.where(F.col("first_status") == rule.from_status).select("id", "_at")
        frontier = entering if reached is None else entering.unionByName(reached)
        step = (taken.where(F.col("status") == rule.to_status).join(frontier, "id")
                .where(key > F.col("_at"))
                .groupBy("id").agg(F.min(key).alias("_k")))
        fired.append(step.select("id", F.lit(rule.from_status).alias("previous_status"),
                                 F.col("_k.status").alias("current_status"), F.lit(rule.label).alias("transition"),
                                 F.col("_k.observed_at").alias("observed_at"), F.lit(i).alias("_step")))
        reached = step.select("id", F.col("_k").alias("_at"))
    out = fired[0]
    for f in fired[1:]:
        out = out.unionByName(f)
    return out


def emitted_transitions(observations: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Each listed transition an invoice's observations fire, once, with the firing reading.

    Step k of the chain fires at the first taken reading of status k+1 after
    the reading that reached status k; an invoice enters the chain at the status
    of its first taken reading.
    """
    return _fired(taken_observations(observations), rules).drop("_step")


def carried_readings(states: DataFrame) -> DataFrame:
    """Tracked states as the first reading of each invoice, so that new readings go on from there."""
    return states.select("id", "status", F.col("ahead_at").alias("observed_at"),
                         F.lit("0001-01-01 00:00:00").cast("timestamp").alias("received_at"))


def fired_transitions(taken: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The listed transitions that taken readings fire, with their place in the chain as ``step``."""
    return _fired(taken, rules).withColumnRenamed("_step", "step")


def states_after(taken: DataFrame, fired: DataFrame) -> DataFrame:
    """(id, status, ahead_at): where each invoice stands after its taken readings, and the latest time observed."""
    first = taken.groupBy("id").agg(F.min(F.struct(*ORDER))["status"].alias("first_status"), F.max("observed_at").alias("ahead_at"))
    last = fired.groupBy("id").agg(F.max_by("current_status", "step").alias("last_status"))
    return first.join(last, "id", "left").select("id", F.coalesce("last_status", "first_status").alias("status"), "ahead_at")


def state_rebuild_from_observations(observations: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Each invoice's tracked status after its whole observation history."""
    taken = taken_observations(observations)
    key = F.struct("received_at", "observed_at", "status")
    first = taken.groupBy("id").agg(F.min(key).alias("_k")).select(
        "id", F.col("_k.status").alias("first_status"), F.col("_k.observed_at").alias("first_seen_at"))
    fired = _fired(taken, rules)
    last = fired.groupBy("id").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.max_by(F.struct("current_status", "observed_at"), F.col("_step")).alias("_l"))
    joined = first.join(last, "id", "left")
    return joined.select(
        F.col("id").cast("string").alias("id"),
        F.coalesce(F.col("_l.current_status"), F.col("first_status")).alias("last_known_status"),
        "first_seen_at",
        F.coalesce(F.col("_l.observed_at"), F.col("first_seen_at")).alias("last_updated_at"),
        F.coalesce(F.col("transitions"), F.lit(0)).cast("bigint").alias("transitions"))
