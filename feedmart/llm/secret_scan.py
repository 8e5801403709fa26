"""Credentials in texts, with parts linked that only together are worth a report.

Assignments to secret-like names, cloud access keys and long hexadecimal
strings are always reported. Other parts prove little alone: an account name,
a service address, a random-looking token. An interval join within each
document links a secret with an identifier or endpoint that stands close by
without overlapping it; only linked parts are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.spans import SPANS, how_many, listed, located, no_spans
from feedmart.llm.work import stored, table

BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("account", "endpoint", "opaque")
KINDS = BASE_KINDS + WEAK_KINDS

#: What each kind contributes to a complete credential.
ROLES = {"access": "identifier", "account": "identifier", "assign": "secret", "hex": "secret", "opaque": "secret",
         "endpoint": "endpoint"}
#: Most characters between the end of one part of a credential and the start of the next.
SCOPE = 400

SECRET_NAMES = "(password|passwd|secret|token|api_?key)"
ASSIGN = rf"(?i){SECRET_NAMES}[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
MIN_SECRET = 6
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

ACCOUNT = r"(?i)(?<![a-z])(?:user(?:_?name)?|login|client_?id|account(?:_?name)?)[\"']?\x20?[:=]\x20?[\"']?[a-z0-9._@-]{3,}+"
ENDPOINT = (r"(?i)(?<![a-z])(?:(?:https?|ftp|ssh|amqp|redis|mongodb|postgres(?:ql)?|mysql)://[^\s\"'<>]{4,}+"
            r"|(?:host|endpoint|server)[\"']?\x20?[:=]\x20?[\"']?[a-z0-9.-]{4,}+(?::[0-9]{2,5})?)")
#: Letters of both cases and digits without a break, as random tokens have them.
OPAQUE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,40}[0-9])(?=[a-z0-9+/_-]{0,40}[A-Z])(?=[A-Z0-9+/_-]{0,40}[a-z])"
          r"[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9])")


def secret_spans(text: Column) -> Column:
    """All candidate parts of credentials, certain ones and weak ones."""
    gated = lambda gate, spans: F.when(gate, spans).otherwise(no_spans())
    assigned = text.contains("=") | text.contains(":")
    assign = F.filter(gated(assigned, located(text, ASSIGN, "assign")),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_SECRET)
    return F.concat(assign, gated(text.contains("AKIA"), located(text, ACCESS, "access")),
                    gated(text.rlike("[0-9a-f]{24}"), located(text, HEX, "hex")),
                    gated(assigned, located(text, ACCOUNT, "account")),
                    gated(assigned, located(text, ENDPOINT, "endpoint")),
                    gated(text.rlike("[A-Za-z0-9+/_-]{32}"), located(text, OPAQUE, "opaque")))


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak rows of ``parts`` (``doc``, ``span``) that complete a credential.

    A secret and a part of another role complete one if neither overlaps the
    other and at most ``scope`` characters lie between them. Each part looks
    for the end of an earlier one in the interval before its start, and for the
    start of a later one in the interval after its end. Documents are divided
    into sections of ``scope`` characters, so that only parts of neighbouring
    sections meet, of which each holds a few.
    """
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.col("span.kind")]
    rows = parts.select("doc", "span", role.alias("role"))
    section = lambda place: F.floor(place / F.lit(scope))
    edges = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"span.{edge}").alias("edge"))
                      for side, edge in (("before", "end"), ("after", "start"))))
    found = (rows.select(F.col("doc").alias("other_doc"), F.col("role").alias("other_role"), F.explode(edges).alias("e"))
             .select("other_doc", "other_role", F.col("e.side").alias("other_side"), "e.edge")
             .withColumn("other_section", section(F.col("edge"))))
    # Many equal parts may stand in one section; one of each role and place is enough.
    intervals = F.array(F.struct(F.lit("before").alias("side"), (F.col("span.start") - scope).alias("low"), F.col("span.start").alias("high")),
                        F.struct(F.lit("after").alias("side"), F.col("span.end").alias("low"), (F.col("span.end") + scope).alias("high")))
    looking = (rows.where(F.col("span.kind").isin(*WEAK_KINDS)).select("doc", "span", "role", F.explode(intervals).alias("i"))
               .select("doc", "span", "role", "i.*")
               .withColumn("section", F.explode(F.sequence(section(F.col("low")), section(F.col("high"))))))
    meets = ((F.col("doc") == F.col("other_doc")) & (F.col("side") == F.col("other_side"))
             & (F.col("section") == F.col("other_section")) & F.col("edge").between(F.col("low"), F.col("high"))
             & (F.col("role") != F.col("other_role")) & ((F.col("role") == "secret") | (F.col("other_role") == "secret")))
    return looking.join(found.distinct(), meets, "left_semi").select("doc", "span").distinct()


def secrets_report(docs: DataFrame) -> DataFrame:
    """Credentials in every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have none. Spans of different kinds may overlap.
    Repeated rows are reported once each; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id",
                              secret_spans(text).cast(SPANS).alias("spans")), "secrets")
    weak = lambda s: s["kind"].isin(*WEAK_KINDS)
    # Only documents with a weak part can have a link.
    parts = rows.where(F.exists("spans", weak)).select("doc", F.explode("spans").alias("span"))
    extra = linked(parts).groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("span").alias("linked"))
    base = F.filter("spans", lambda s: ~weak(s))
    found = (rows.join(extra, F.col("doc") == F.col("_doc"), "left")
             .select("doc_id", base.alias("base"), F.coalesce("linked", no_spans()).alias("linked")))
    return found.select("doc_id", *(how_many(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(listed(F.col("base"), BASE_KINDS), 256).alias("base_sha256"),
                        listed(F.concat("base", "linked"), KINDS).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets_report(table(spark, folder, "documents"))
