"""Search of stored files for secrets, each content once.

A file's history repeats itself: most versions are copies, moves or reverts of
others.  Every version is therefore addressed by the hash of its content, its
blob.  A ledger lists the rules that each blob was searched with and what they
found.  A scan searches a blob only with rules that the ledger lacks for it,
adds the result to the ledger, and joins the findings back to every path that
holds the blob.  A rule's version follows from its pattern, so an edited rule
searches all blobs anew, and only with that rule.

The ledger is a Parquet folder that only grows.  A scan that stops before its
findings are committed leaves it as it was, and can be run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.context import fresh_location


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like; ``group`` of a match must have ``least`` characters or more."""

    pattern: str
    group: int = 0
    least: int = 1


# Matches never overlap others of their kind, so a short match also uses up its
# characters.  Patterns take time in proportion to the text, whatever it holds.
RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=12
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", least=18),
    "hex": Rule(r"[0-9a-f]{16,}"),
    "private_key": Rule(r"-----BEGIN [A-Z0-9\x20]{0,40}PRIVATE KEY-----[^-]*-----END [A-Z0-9\x20]{0,40}PRIVATE KEY-----"),
    "github": Rule(r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    "slack": Rule(r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    "google": Rule(r"AIza[A-Za-z0-9_-]{35}"),
    "jwt": Rule(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    "url": Rule(r"://[^\s:/@]{1,200}:[^\s:/@]{1,200}@"),
}

LEDGER = "blob string, rules array<string>, spans array<struct<start: bigint, end: bigint, rule: string>>"


def rule_id(name: str, rule: Rule) -> str:
    """The rule's name and version; the version changes with anything the rule looks for."""
    return f"{name}-{hashlib.sha256(repr(rule).encode()).hexdigest()[:12]}"


def _matches(text: Column, name: str, rule: Rule) -> Column:
    """Per match, the characters before it since the last one, its own, and those of the group; NULL without any."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    group = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole))
    lengths = [F.transform(part, F.length) for part in (gaps, whole, group)]
    row = F.arrays_zip(*[part.alias(label) for part, label in zip(lengths, ("gap", "n", "held"))])
    return F.when(text.rlike(rule.pattern), F.struct(F.lit(rule_id(name, rule)).alias("rule"), row.alias("matches")))


def search(blobs: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Ledger rows for ``blobs``: ``blob``, each once, its ``text``, and the ids of ``rules`` to search it with."""
    found = [
        F.when(F.array_contains("rules", rule_id(name, rule)), _matches(F.col("text"), name, rule)) for name, rule in rules.items()
    ]
    hits = blobs.select("blob", "rules", F.explode_outer(F.array_compact(F.array(*found))).alias("hit"))
    each = hits.select("blob", "rules", "hit.rule", F.posexplode_outer("hit.matches").alias("at", "match"))
    # A match starts after all gaps and matches before it and its own gap.
    upto = "sum(match.gap + match.n) OVER (PARTITION BY blob, rule ORDER BY at)"
    least = F.coalesce(*[F.when(F.col("rule") == rule_id(name, rule), rule.least) for name, rule in rules.items()])
    span = F.struct((F.col("upto") - F.col("match.n")).alias("start"), F.col("upto").alias("end"), "rule")
    placed = each.withColumn("upto", F.expr(upto)).withColumn("span", F.when(F.col("match.held") >= least, span))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list("span").alias("spans"))


def scan(
    versions: DataFrame, ledger: str, rules: Mapping[str, Rule] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find secrets in every version of every file.

    ``versions`` has a row for each, with its path (or any other ``key``) and
    whole text; ``ledger`` is a folder shared by all runs, made if absent.
    Returns the key, ``blob`` and ``spans`` for each row: start, kind and end
    of each secret in code points, the end exclusive, by start and then in the
    order of ``rules``.  A null text is an empty one; keys may be null and rows
    may repeat.  Other columns are ignored.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    ids = [rule_id(name, rule) for name, rule in rules.items()]
    wanted = F.array(*map(F.lit, ids))

    content = F.coalesce(versions[f"`{text}`"], F.lit(""))
    addressed = versions.select(versions[f"`{key}`"].alias(key), F.sha2(content, 256).alias("blob"), content.alias("text"))
    searched = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("searched"))
    # Copies go before the shuffle, so a text that many paths share is sent once by each task.
    unseen = (
        addressed.select("blob", "text").dropDuplicates(["blob"])
        .join(searched, "blob", "left")
        .select("blob", "text", F.array_except(wanted, F.coalesce("searched", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    search(unseen, rules).write.mode("append").parquet(ledger)

    order = lambda span: F.array_position(wanted, span["rule"])
    current = F.transform(
        F.filter(F.flatten(F.collect_list("spans")), lambda span: order(span) > 0),
        lambda span: F.struct(
            span["start"].alias("start"), order(span).alias("order"),
            F.element_at(F.array(*map(F.lit, rules)), order(span).cast("int")).alias("kind"), span["end"].alias("end"),
        ),
    )
    spark.catalog.refreshByPath(ledger)
    found = spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0)
    # Stored, so that Spark can split the join where many paths hold one blob.
    place = fresh_location(spark, "secrets")
    found.groupBy("blob").agg(F.array_sort(F.array_distinct(current)).alias("spans")).write.parquet(place)
    spans = spark.read.parquet(place)
    none = F.array().cast(spans.schema["spans"].dataType)
    return addressed.select(key, "blob").join(spans, "blob", "left").select(key, "blob", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def summarize(found: DataFrame, kinds: list[str], key: str = "doc_id") -> DataFrame:
    """Per row of ``scan``, the number of each of ``kinds``, a hash of these spans and the text of all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    chosen = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return found.select(
        key,
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(span_text(chosen), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
