"""The delivery log: one row per HTTP attempt of a batch or record request.

Log lines may repeat; a call is a distinct (request_id, attempt).  These
operators label attempts, reduce them to each request's final outcome, and
measure the request rate the destination's per-minute cap allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_minute

CALL_KEY = ["request_id", "attempt"]


def distinct_calls(log: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); repeated lines are identical copies."""
    return log.dropDuplicates(CALL_KEY)


def call_outcome(status):
    """Label of an HTTP status; no status means that no answer came."""
    return (F.when(status.isNull(), F.lit("timeout"))
            .when(status == 429, F.lit("rate_limited"))
            .when(status >= 500, F.lit("server_error"))
            .when(status == 200, F.lit("ok"))
            .when(status == 207, F.lit("partial"))
            .otherwise(F.lit("client_error")))


def with_classification(calls: DataFrame, default_wait_s: float = settings.DEFAULT_RETRY_AFTER_S) -> DataFrame:
    """Add outcome, wait_s (rate limits only) and retryable to each call."""
    status = F.col("http_status")
    outcome = call_outcome(status)
    after = F.col("retry_after")
    wait = F.when(after.rlike("^[0-9]+$"), after.try_cast("double")).otherwise(F.lit(default_wait_s))
    return (calls.withColumn("outcome", outcome)
            .withColumn("wait_s", F.when(outcome == "rate_limited", F.coalesce(wait, F.lit(default_wait_s))))
            .withColumn("retryable", outcome.isin("rate_limited", "server_error")))


def classify_responses(log: DataFrame) -> DataFrame:
    """Label each distinct call by its HTTP outcome, with the wait a rate limit asks for."""
    return (with_classification(distinct_calls(log.select(
        "request_id", "attempt", "http_status", "retry_after")))
        .select("request_id", "attempt", "http_status", "outcome", "wait_s", "retryable"))


def backoff_s(attempt, base: float = settings.BACKOFF_MIN_S, low: float = settings.BACKOFF_MIN_S,
              high: float = settings.BACKOFF_MAX_S):
    """Exponential backoff after attempt n: base * 2^(n-1), clamped to [low, high]."""
    return F.least(F.greatest(F.lit(base) * F.pow(F.lit(2.0), attempt - 1), F.lit(low)), F.lit(high))


def resolve_attempts(log: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS,
                     with_content: bool = False) -> DataFrame:
    """Each request's final outcome, attempts used, total wait and final error.

    The log is grouped once; repeated lines collapse before the exchange.  A
    request has at most ``max_attempts`` attempts, so collecting its attempts
    into one array is bounded; the terminal attempt is the first that is not
    retryable or is the last allowed, else the last logged (then 'unfinished').
    ``with_content`` adds the ids that were sent and the final response.
    """
    content = ["response_body", "row_ids", "sent_ids"] if with_content else []
    calls = with_classification(log.select("request_id", "run_id", "object_type", "attempt", "sent_at", "http_status",
                                           "retry_after", "error", *content))
    grouped = calls.groupBy("request_id").agg(
        F.first("run_id").alias("run_id"), F.first("object_type").alias("object_type"),
        F.array_sort(F.collect_set(F.struct("attempt", "http_status", "error", "retryable", "wait_s", "sent_at", *content))).alias("_a"))
    stops = F.filter("_a", lambda x: ~x["retryable"] | (x["attempt"] >= max_attempts))
    is_finished = F.size(stops) > 0
    terminal = F.when(is_finished, stops[0]).otherwise(F.element_at("_a", -1))
    framed = grouped.withColumn("_t", terminal).withColumn("_finished", is_finished)
    t = F.col("_t")
    before = F.filter("_a", lambda x: x["attempt"] < t["attempt"])
    upto = F.filter("_a", lambda x: x["attempt"] <= t["attempt"])
    backoff_total = F.aggregate(before, F.lit(0.0), lambda acc, x: acc + backoff_s(x["attempt"]))
    limit_total = F.aggregate(upto, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["wait_s"], F.lit(0.0)))
    delivered = t["http_status"].isin(200, 207)
    final = (F.when(~F.col("_finished"), F.lit("unfinished"))
             .when(delivered, F.lit("delivered")).otherwise(F.lit("failed")))
    error = F.when(final == "delivered", F.lit(None).cast("string")).otherwise(
        F.coalesce(t["error"], F.concat(F.lit("HTTP "), t["http_status"].cast("string"))))
    sent = [t["response_body"].alias("response_body"), F.col("_a")[0]["row_ids"].alias("row_ids"),
            F.col("_a")[0]["sent_ids"].alias("sent_ids")] if with_content else []
    return framed.select(
        "request_id", "run_id", "object_type", final.alias("final_outcome"),
        t["http_status"].alias("final_status"), t["attempt"].cast("int").alias("attempts_used"),
        (backoff_total + limit_total).alias("total_wait_s"), error.alias("error"),
        t["sent_at"].alias("terminal_sent_at"), *sent)


def request_rate_window(log: DataFrame, limit: int = settings.CALLS_PER_MINUTE) -> DataFrame:
    """For each call, the same run's calls in the 60 s before it, the cap flag and wait.

    A run may hold most of the log, so the window is not partitioned by run
    alone: each call is placed in its UTC minute and copied, as context only,
    into the next minute; a window over (run, minute) then sees every call of
    the preceding 60 s.  Each task holds two minutes of one run.
    """
    calls = distinct_calls(log.select("request_id", "attempt", "run_id", "sent_at"))
    micros = F.unix_micros(F.col("sent_at"))
    minute = F.floor(micros / MICROS_PER_MINUTE)
    own = calls.withColumn("_us", micros).withColumn("_bucket", minute).withColumn("_own", F.lit(True))
    context = own.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    frame = (Window.partitionBy("run_id", "_bucket").orderBy("_us")
             .rangeBetween(-(60 * MICROS_PER_SECOND - 1), -1))
    counted = (own.unionByName(context)
               .withColumn("recent_calls", F.count(F.lit(1)).over(frame))
               .withColumn("_oldest", F.min("_us").over(frame))
               .where(F.col("_own")))
    at_cap = F.col("recent_calls") >= limit
    wait = F.when(at_cap, F.lit(60.0) - (F.col("_us") - F.col("_oldest")) / MICROS_PER_SECOND + F.lit(0.1)) \
        .otherwise(F.lit(0.0))
    return counted.select("request_id", "attempt", "run_id", "sent_at",
                          F.col("recent_calls").cast("bigint"), at_cap.alias("at_cap"), wait.alias("wait_s"))


def request_rate_per_minute(log: DataFrame) -> DataFrame:
    """Calls per run and UTC minute, with rate-limit, server-error and timeout counts."""
    calls = distinct_calls(log.select("request_id", "attempt", "run_id", "sent_at", "http_status"))
    s = F.col("http_status")
    return (calls.withColumn("minute_start", utc_minute(F.col("sent_at")))
            .groupBy("run_id", "minute_start").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_distinct("request_id").alias("requests"),
                F.count_if(s == 429).alias("rate_limited"),
                F.count_if(s >= 500).alias("server_errors"),
                F.count_if(s.isNull()).alias("timeouts")))


def retry_budget_per_run(log: DataFrame, limit: int = settings.CALLS_PER_MINUTE) -> DataFrame:
    """Per run: retried, failed and unfinished requests, backoff and throttle waits."""
    resolved = resolve_attempts(log).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts_used") > 1).alias("retried_requests"),
        F.count_if(F.col("final_outcome") == "failed").alias("failed_requests"),
        F.count_if(F.col("final_outcome") == "unfinished").alias("unfinished_requests"),
        F.sum("total_wait_s").alias("backoff_wait_s"))
    throttled = request_rate_window(log, limit).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("at_cap")).alias("capped_calls"),
        F.sum("wait_s").alias("throttle_wait_s"))
    return resolved.join(throttled, "run_id").select(
        "run_id", "requests", "calls", "retried_requests", "failed_requests", "unfinished_requests",
        "backoff_wait_s", "capped_calls", "throttle_wait_s")


def requests_once(log: DataFrame) -> DataFrame:
    """One row per request: its run, type, row and id arrays, and attempt 1's send time."""
    return log.groupBy("request_id").agg(
        F.first("run_id").alias("run_id"), F.first("object_type").alias("object_type"),
        F.min_by(F.struct("row_ids", "sent_ids"), F.col("attempt")).alias("_ids"),
        F.min(F.when(F.col("attempt") == 1, F.col("sent_at"))).alias("first_sent_at")
    ).select("request_id", "run_id", "object_type", "_ids.row_ids", "_ids.sent_ids", "first_sent_at")


def positions(requests: DataFrame) -> DataFrame:
    """One row per (request, position): row_id and sent_id, with whether a later position repeats the id."""
    exploded = requests.select("request_id", "run_id", "object_type",
                               F.posexplode(F.arrays_zip("row_ids", "sent_ids")).alias("position", "_p"))
    flat = exploded.select("request_id", "run_id", "object_type", F.col("position").cast("int"),
                           F.col("_p.row_ids").alias("row_id"), F.col("_p.sent_ids").alias("sent_id"))
    same = Window.partitionBy("request_id", "sent_id")
    last = F.max("position").over(same)
    return (flat.withColumn("_last", F.when(F.col("sent_id").isNotNull(), last))
            .withColumn("shadowed_by", F.when(F.col("position") < F.col("_last"),
                                              F.max_by("row_id", "position").over(same)))
            .withColumn("is_shadowed", F.col("shadowed_by").isNotNull())
            .drop("_last"))


def shadowed_rows(log: DataFrame) -> DataFrame:
    """Positions whose sent id appears again later in the same request, and the row that wins."""
    return (positions(requests_once(log)).where(F.col("is_shadowed"))
            .select("request_id", "position", "row_id", "sent_id", "shadowed_by"))


def repeated_deliveries(log: DataFrame) -> DataFrame:
    """Outbox rows listed in two or more distinct requests."""
    reqs = requests_once(log)
    rows = reqs.select("request_id", "run_id", "first_sent_at", F.explode(F.array_distinct("row_ids")).alias("row_id"))
    return (rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("run_id").alias("n_runs"),
        F.min("first_sent_at").alias("first_sent_at"), F.max("first_sent_at").alias("last_sent_at"))
        .where(F.col("n_requests") >= 2))
