"""Decide from its URL alone whether to fetch or keep a page.

Listed rules come first: a host with a path prefix, the longest that fits.  For
the rest, association rules are mined from labelled URLs: FP-growth finds the
combinations of URL tokens that occur with blocked pages, and those with enough
support and confidence become rules.  Each is indexed under its rarest token, so
a URL is compared only with the few rules that it can meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host followed by path prefix)
LISTED_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                ("block", "net/es/"), ("block", "net/fr/"))
#: Labelled pages that a rule must rest on, however many there are in all.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
BLOCKED = "label:blocked"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path, both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits the host or a parent domain and the path's start; else null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, prefix = rule.split("/", 1)
        fit = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        fits.append(F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def url_tokens(url: Column) -> Column:
    """Distinct tokens: domains, words of the host name, folders, file kind and query fields; numbers as one."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    tag = lambda kind, values: F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(kind), v))
    query = F.regexp_extract_all(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), F.lit(r"([^=&]+)=?[^&]*"), 1)
    return F.array_distinct(F.concat(
        tag("host:", F.array(host)), tag("word:", F.flatten(F.transform(labels, lambda x: F.split(x, "-")))),
        tag("folder:", F.transform(F.split(path, "/"), lambda x: F.regexp_replace(x, r"\d+", "0"))), tag("field:", query)))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark blocked URLs: (groups, key), where key is a token of the rarest group.

    ``labelled`` has ``url`` and a boolean ``blocked``.  A combination counts if
    at least ``min_pages`` blocked URLs hold it.  A URL meets it with one token of
    each group.

    Two things keep long URLs from giving a rule for each of their countless
    combinations.  A token that is a rule by itself is left out of the mining,
    since a longer rule with it blocks nothing more.  Tokens that occur on the same
    labelled pages stand for each other, so they form a group and are mined as one.
    """
    url_pages = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url", "blocked").agg(F.count(F.lit(1)).alias("n"))
    held = url_pages.select("url", "blocked", "n", F.explode(url_tokens(F.col("url"))).alias("token"))
    frequent = held.groupBy("token").agg(
        F.sum("n").alias("pages"), F.sum(F.when(F.col("blocked"), F.col("n")).otherwise(0)).alias("blocked_pages"),
        F.sum(F.xxhash64("url", "blocked").cast("decimal(20,0)")).alias("places")).where(F.col("blocked_pages") >= min_pages)
    alone = F.col("blocked_pages") / F.col("pages") >= min_confidence
    groups = (frequent.where(~alone).groupBy("pages", "blocked_pages", "places")
              .agg(F.sort_array(F.collect_list("token")).alias("group"))  # all on one URL, so never many
              .select("pages", "group", F.get("group", F.lit(0)).alias("item")))
    baskets = (held.join(groups.select("item", F.explode("group").alias("token")), "token")
               .groupBy("url", "blocked", "n").agg(F.collect_set("item").alias("items")).where(F.size("items") > 1)
               .select(F.when(F.col("blocked"), F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items"),
                       F.explode(F.sequence(F.lit(1), F.col("n")))).select("items"))
    # FP-growth takes a share and rounds the pages up; half a page less keeps rounding errors from adding one
    count = max(baskets.count(), min_pages)
    model = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / count, minConfidence=min_confidence).fit(baskets)
    combined = (model.associationRules.where((F.col("consequent") == F.array(F.lit(BLOCKED))) & (F.size("antecedent") > 1))
                .select("antecedent", F.explode("antecedent").alias("item")).join(groups, "item")
                .groupBy("antecedent").agg(F.collect_list("group").alias("groups"), F.min_by("group", F.struct("pages", "item")).alias("rarest"))
                .select("groups", F.explode("rarest").alias("key")))
    return frequent.where(alone).select(F.array(F.array("token")).alias("groups"), F.col("token").alias("key")).unionAll(combined)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = LISTED_RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for every page.

    ``rule`` is the listed rule that decided, or null.  Without one, a URL that
    holds all tokens of a mined rule is blocked, any other allowed; so is a null
    URL.  Repeated rows are kept, other columns ignored.  An empty ``labelled``
    mines no rules.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"))
              .select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)))
    open_urls = judged.where("listed IS NULL AND url IS NOT NULL").select("url").distinct()
    tokens = open_urls.withColumn("held", url_tokens(F.col("url")))
    met = (tokens.withColumn("key", F.explode("held")).join(mine_rules(labelled), "key")
           .where(F.forall("groups", lambda group: F.arrays_overlap(group, F.col("held"))))
           .select(F.col("url").alias("blocked_url")).distinct())
    return judged.join(met, judged.url == met.blocked_url, "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce(F.col("listed.verdict"), F.when(F.col("blocked_url").isNotNull(), F.lit("block")), F.lit("allow")).alias("verdict"))
