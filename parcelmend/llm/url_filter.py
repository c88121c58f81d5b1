"""Judge URLs by rules and, where none fits, by the company they keep.

Each host's paths form a tree of segments. Going down from the root, a branch keeps its name only
if it is frequent and its labelled URLs differ from those beside it; numbers, names and branches
that behave alike become one wildcard. What is left are templates such as /en/*. A template is
rejected if enough of its labelled URLs are blocked, smoothed by its host and by all URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm.common import ascii_lower, packed, unpacked
from parcelmend.sources.storage import written

# Verdicts that hold for a host, its subdomains and the paths that start like the rule's.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# Labelled URLs' worth of belief that a template is like its host, and a host like all.
PRIOR = 10.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without a `://`."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.position(F.lit("://"), url) + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def path_templates(urls: DataFrame, depth: int = 8, min_share: float = 0.02, min_z: float = 3.0) -> DataFrame:
    """Adds `template` to rows with host, path and blocked (1, 0, or null if not labelled).

    A segment keeps its name if it has at least `min_share` of the URLs at its place and its
    blocked share lies `min_z` standard errors or more from that of the others there. Segments
    below `depth` count as one. Counts cover all rows and are summed before they are shuffled.
    """
    segments = F.filter(F.split("path", "/", depth + 1), lambda s: s != "")
    rows = written(urls.select("*", segments.alias("segments"), F.lit("").alias("template")))
    levels = rows.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(levels):
        here = rows.withColumn("segment", F.get("segments", F.lit(level)))
        children = here.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
            F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.sum("blocked").alias("bad"))
        totals = children.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
        others = F.col("all_labelled") - F.col("labelled")
        pooled = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("bad") / F.col("labelled") - (F.col("all_bad") - F.col("bad")) / others) >= min_z * error
        named = written(children.join(totals, ["host", "template"]).where(
            (F.col("n") >= min_share * F.col("all_n")) & (F.col("labelled") > 0) & (others > 0)
        ).where((pooled > 0) & (pooled < 1) & apart).select("host", "template", "segment", F.col("segment").alias("name")))
        rows = here.join(named, ["host", "template", "segment"], "left").select(
            *[c for c in rows.columns if c != "template"],
            F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))).alias("template"))
        rows = written(rows)
    return rows.drop("segments")


def judged_urls(pages: DataFrame, url: str = "url", rules=RULES, max_blocked: float = 0.5) -> DataFrame:
    """The pages with host, path, rule, template, blocked_share and verdict (allow or block).

    Rules decide where they fit, and label URLs for the rest: a template is blocked if its
    smoothed share of blocked labels is above `max_blocked`. Null URLs have an empty host and
    path. Every row gives one row; columns named like an added one are replaced.
    """
    host, path = url_parts(F.col("row")[url])
    parts = packed(pages).select("row", host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    labelled = parts.select("row", "host", "path", rule.alias("rule"), says.alias("says")).withColumn(
        "blocked", (F.col("says") == "block").cast("int"))
    distinct = labelled.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.first("blocked").alias("blocked"))
    templates = path_templates(distinct)

    sums = [F.coalesce(F.sum(F.col("blocked") * F.col("pages")), F.lit(0)).alias("bad"),
            F.coalesce(F.sum(F.when(F.col("blocked").isNotNull(), F.col("pages"))), F.lit(0)).alias("n")]
    by_template = templates.groupBy("host", "template").agg(*sums)
    by_host = by_template.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n"))
    everywhere = by_host.agg(F.sum("host_bad").alias("bad"), F.sum("host_n").alias("n")).first()
    overall = ((everywhere.bad or 0) + 1) / ((everywhere.n or 0) + 2)
    of_host = (F.col("host_bad") + PRIOR * overall) / (F.col("host_n") + PRIOR)
    shares = by_template.join(by_host, "host").select(
        "host", "template", ((F.col("bad") + PRIOR * of_host) / (F.col("n") + PRIOR)).alias("share"))
    verdicts = written(templates.select("host", "path", "template").join(shares, ["host", "template"]))
    joined = labelled.join(verdicts, ["host", "path"])
    return unpacked(joined, {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "template": F.col("template"),
        "blocked_share": F.col("share"),
        "verdict": F.coalesce("says", F.when(F.col("share") > max_blocked, "block").otherwise("allow")),
    }, pages.columns)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")
