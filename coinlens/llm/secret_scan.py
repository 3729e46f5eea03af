"""Secret scan over every version of every file, through a ledger of contents.

Versions are addressed by the SHA-256 of their text. The ledger remembers which contents
were scanned under which version of which rule, so a run scans only pairs it has not seen:
new contents under all rules, old contents under rules that are new or have changed. A text
that stands at a thousand paths is scanned once, and findings are joined back to every path.

Null texts count as empty. Repeated rows and versions without an id each get their findings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.staging import staged, table
from coinlens.operators.storage import exists
from coinlens.session import new_workspace


class Rule(NamedTuple):
    kind: str
    version: int
    pattern: str
    # Matches whose group is shorter are dropped; what they span is not searched again.
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", 1, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
)
LEDGER = "blob string, rule string, spans array<struct<start:int,end:int>>"


def _versioned(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def address(column: str) -> Column:
    return F.sha2(F.coalesce(F.col(column), F.lit("")), 256)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(LEDGER).parquet(path)
    return spark.createDataFrame([], LEDGER)


def _spans(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, rule, spans) of contents (blob, text, done) under the rules not yet done.

    Splitting a text by a pattern gives the stretches between its matches. Adding up their
    lengths and those of the matches gives each match's place.
    """
    def matches(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        found = F.struct(
            F.lit(_versioned(rule)).alias("rule"),
            F.transform(F.split("text", rule.pattern), F.length).alias("gaps"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("lengths"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)),
                        lambda value: F.length(value) >= rule.least).alias("holds"))
        new = ~F.array_contains("done", _versioned(rule))
        return F.when(new & F.col("text").rlike(rule.pattern), found)

    found = contents.select("blob", F.explode(F.array_compact(F.array(*map(matches, rules))))
                            .alias("m")).select("blob", "m.*")
    # A repeated row would bring its matches again and move the places of all that follow.
    found = found.dropDuplicates(["blob", "rule"])
    each = found.select("blob", "rule", F.posexplode(F.arrays_zip("gaps", "lengths", "holds"))
                        .alias("at", "m")).where("m.lengths is not null")
    so_far = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gaps") + F.col("m.lengths")).over(so_far).cast("int")
    placed = each.select("blob", "rule", "m.holds", (end - F.col("m.lengths")).alias("start"),
                         end.alias("end"))
    return placed.where("holds").groupBy("blob", "rule").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder has not seen, record it there, and return the addresses of
    ``versions`` (id, text) as (id, blob).

    An entry without spans says that the content was scanned and is clean. Entries are written
    in one commit at the end, so a run that fails leaves the ledger as it was.
    """
    spark = versions.sparkSession
    current = [_versioned(rule) for rule in rules]
    addressed = staged(versions.select("id", address("text").alias("blob")), "secret-versions")
    done = (_read_ledger(spark, ledger).where(F.col("rule").isin(current))
            .groupBy("blob").agg(F.collect_set("rule").alias("done")))
    known = F.coalesce("done", F.array().cast("array<string>"))
    pending = (addressed.groupBy("blob").agg(F.min("id").alias("id")).join(done, "blob", "left")
               .select("id", "blob", known.alias("done")).where(F.size("done") < len(rules)))
    pending = staged(pending, "secret-pending")
    texts = versions.select(F.col("id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    contents = (texts.join(pending, F.col("_id").eqNullSafe(F.col("id")))
                .where(address("text") == F.col("blob")).select("blob", "text", "done"))
    found = _spans(contents, rules)
    scanned = pending.select("blob", F.explode(F.array_except(
        F.array(*map(F.lit, current)), "done")).alias("rule"))
    scanned.join(found, ["blob", "rule"], "left").distinct().write.mode("append").parquet(ledger)
    return addressed


def known_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, found) for every content with a secret: its spans (start, place, kind, end, covered),
    by start and then by place, the rule's place in ``rules``. Starts and ends count code points
    from 0; ends are exclusive. Earlier spans reach up to ``covered``."""
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (_versioned(rule), i)])
    entries = _read_ledger(spark, ledger).where(
        F.col("rule").isin([_versioned(rule) for rule in rules]) & (F.size("spans") > 0))
    spans = entries.select("blob", "rule", F.explode("spans").alias("s")).distinct().select(
        "blob", "s.start", order[F.col("rule")].alias("place"),
        F.substring_index("rule", "@", 1).alias("kind"), "s.end")
    before = Window.partitionBy("blob").orderBy("start", "place").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        "start", "place", "kind", "end", "covered"))).alias("found"))


def findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, blob, found) for every version, scanning what the ledger has not seen."""
    addressed = update_ledger(versions, ledger, rules)
    by_blob = known_findings(versions.sparkSession, ledger, rules)
    empty = F.array().cast(by_blob.schema["found"].dataType)
    return addressed.join(by_blob, "blob", "left").select(
        "id", "blob", F.coalesce("found", empty).alias("found"))


def redact(column: str, found: str, mask: str = "[secret]") -> Column:
    """The text with every stretch covered by spans of ``found`` replaced by ``mask``.

    The text is cut in UTF-32, where each character takes four bytes, so that no piece has to
    be looked for from the start of the text.
    """
    def masked(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            return F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")

        apart = F.filter(found, lambda span: span["start"] >= span["covered"])
        pieces = F.transform(apart, lambda span: cut(span["covered"], span["start"]))
        end = F.coalesce(F.array_max(F.transform(found, lambda span: span["end"])), F.lit(0))
        rest = cut(end, (F.length(wide) / 4).cast("int"))
        return F.array_join(F.concat(pieces, F.array(rest)), mask)

    # A lambda's argument is computed once, not anew for each span.
    return F.when(F.col(column).isNotNull(), F.get(
        F.transform(F.array(F.encode(F.col(column), "UTF-32")), masked), 0))


def without_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret in their text masked."""
    update_ledger(docs.select(F.col("doc_id").alias("id"), "text"), ledger)
    found = known_findings(docs.sparkSession, ledger)
    rows = docs.select(F.struct("*").alias("row"), address("text").alias("blob"), "text")
    masked = rows.join(found, "blob", "left").withColumn(
        "text", F.when(F.col("found").isNull(), F.col("text")).otherwise(redact("text", "found")))
    return masked.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    docs = table(spark, data_dir, "documents")
    found = findings(docs.select(F.col("doc_id").alias("id"), "text"),
                     new_workspace(spark, "secret-ledger"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    named = [rule.kind for rule in RULES[:3]]

    def only(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in named]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(listed(only(*named)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
