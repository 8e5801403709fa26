"""URL filter: fixed rules first, learned path templates for the rest.

Rules name a host, with all its subdomains, and the start of a path. They
decide the URLs they fit, and these decisions teach the filter about others.

The paths of each host form a tree. Segments that vary, such as article
numbers, become one wildcard; sibling branches whose share of allowed URLs
does not differ significantly are merged. A template is rejected if less than
half of its labelled URLs are allowed, after smoothing towards the same
template on all hosts and towards all URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.work import attached, stored, table

#: Host and path together, with the verdict. The longest rule that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Levels of the path tree; deeper segments share the last level.
LEVELS = 4
#: A segment is constant if so many URLs of its parent have it, in number and as a share; others are a wildcard.
LEAST_URLS, LEAST_SHARE = 5, 0.02
#: Standard errors by which two branches must differ to stay apart.
DIFFERENT = 1.96
#: Labelled URLs that the next wider template counts for.
SMOOTHING = 5.0
PURE = 0.5


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else NULL."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
    return F.coalesce(F.lit(None).cast("string"),
                      *(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))))


def with_templates(rows: DataFrame) -> DataFrame:
    """``rows`` (``host``, ``path``) with the ``parent`` and ``template`` of each path in its host's tree."""
    rows = rows.withColumns({"segments": F.filter(F.split("path", "/"), lambda s: s != ""),
                             "parent": F.lit(""), "template": F.lit("")})
    for level in range(LEVELS):
        segment = (F.array_join(F.slice("segments", level + 1, 2 ** 30), "/") if level == LEVELS - 1
                   else F.get("segments", F.lit(level)))
        # Segments with digits number things, so they vary even where one of them is frequent.
        plain = F.when(~F.coalesce(segment, F.lit("")).rlike("[0-9]"), segment)
        rows = stored(rows.withColumn("segment", F.coalesce(plain, F.lit(""))), "url-tree")
        counts = rows.groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("urls"))
        counts = stored(counts, "url-segments")
        totals = stored(counts.groupBy("host", "template").agg(F.sum("urls").alias("all_urls")), "url-parents")
        constant = (attached(counts.where((F.col("urls") >= LEAST_URLS) & (F.col("segment") != "")), totals, ["host", "template"])
                    .where(F.col("urls") >= LEAST_SHARE * F.col("all_urls"))
                    .select("host", "template", "segment", F.lit(True).alias("constant")))
        rows = attached(rows, stored(constant, "url-constants"), ["host", "template", "segment"])
        deeper = F.size("segments") > level
        step = F.concat("template", F.lit("/"), F.when(F.col("constant"), F.col("segment")).otherwise("*"))
        rows = rows.select("page_id", "host", "path", "rule", "good", "segments",
                           F.when(deeper, F.col("template")).otherwise(F.col("parent")).alias("parent"),
                           F.when(deeper, step).otherwise(F.col("template")).alias("template"))
    return rows.drop("segments")


def smoothed(good: str, labelled: str, wider: Column) -> Column:
    return ((F.coalesce(good, F.lit(0)) + SMOOTHING * wider) / (F.coalesce(labelled, F.lit(0)) + SMOOTHING))


def template_purity(rows: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity``: the smoothed share of allowed URLs in the merged branch."""
    own = stored(rows.groupBy("host", "parent", "template").agg(
        F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")), "url-templates")
    everywhere = own.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
    overall = own.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("overall"))
    # A parent has few constant children, so siblings are few.
    share = F.col("good") / F.col("labelled")
    siblings = Window.partitionBy("host", "parent").orderBy("share", "template")
    before, size = F.lag("share").over(siblings), F.lag("labelled").over(siblings)
    pooled = (F.col("share") * F.col("labelled") + before * size) / (F.col("labelled") + size)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / size))
    apart = F.coalesce(F.col("share") - before > DIFFERENT * error, F.lit(False)).cast("int")
    known = (own.where("labelled > 0").withColumn("share", share).withColumn("apart", apart)
             .withColumn("branch", F.sum("apart").over(siblings)))
    branch = Window.partitionBy("host", "parent", "branch")
    merged = known.select("host", "template", F.sum("good").over(branch).alias("branch_good"),
                          F.sum("labelled").over(branch).alias("branch_labelled"))
    wider = smoothed("all_good", "all_labelled", F.col("overall"))
    return (own.join(merged, ["host", "template"], "left")
            .join(stored(everywhere, "url-everywhere"), "template", "left").join(F.broadcast(overall), F.lit(True))
            .select("host", "template", smoothed("branch_good", "branch_labelled", wider).alias("purity")))


def url_verdicts(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict, rule and template for every row of ``pages`` (``page_id``, ``url``).

    A NULL URL, or one without ``://``, has an empty host and path. Without any
    URL that a rule fits, everything is allowed. Repeated rows are judged once
    each; other columns are ignored.
    """
    url = F.col("url").cast("string")
    ruled = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("rule") == rule, F.lit(verdict))
                                                       for rule, verdict in rules.items()))
    rows = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
            .withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
            .withColumn("good", (ruled == "allow").cast("int")))
    rows = stored(with_templates(rows), "urls")
    found = attached(rows, stored(template_purity(rows), "url-purity"), ["host", "template"])
    learned = F.when(F.col("purity") >= PURE, "allow").otherwise("block")
    return found.select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "template", "purity")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_verdicts(table(spark, folder, "pages"))
