"""Secret scanning of versioned texts with an incremental ledger of scanned contents.

A repository's history repeats itself: most versions of most files hold text that was scanned
before. Every version is therefore addressed by its content hash (its blob). The ledger holds
one row for each blob and rule version scanned so far; only pairs that it lacks are scanned,
each blob once however many paths hold it; and findings are joined back to all paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specnorm.llm.frames import numbered, quoted, stored


class Rule(NamedTuple):
    """A kind of secret: Java pattern, the group whose length counts, and its least length.

    Raise the version when the pattern changes: contents are then scanned again for this rule.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start:bigint,end:bigint>>"


def blob_id(text: str) -> Column:
    """SHA-256 of the text; a null text counts as empty."""
    return F.sha2(F.coalesce(quoted(text), F.lit("")), 256)


def unseen_pairs(blobs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each blob with `pending`, the rules whose current version it has not been scanned for."""
    current = F.array(*(F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    seen = ledger.groupBy(F.col("blob").alias("seen_blob")).agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    rows = blobs.join(seen, F.col("blob") == F.col("seen_blob"), "left").withColumn(
        "pending", F.array_except(current, F.coalesce("seen", F.array().cast("array<struct<rule:string,version:int>>"))).getField("rule"))
    return rows.where(F.size("pending") > 0).drop("seen", "seen_blob")


def scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for texts of (blob, pending, text): where each pending rule matches.

    Spans count code points. The text between matches gives their places: each starts where
    all earlier pieces and matches end. A pair without a match gets a row with no spans; a blob
    that comes twice counts once.
    """
    found = []
    for rule in rules:
        wanted = F.array_contains("pending", rule.kind)
        hit = wanted & F.col("text").rlike(rule.pattern)
        pattern = F.lit(rule.pattern)
        gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
        whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
        counted = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length)
        parts = F.when(hit, F.arrays_zip(gaps.alias("gap"), whole.alias("size"), counted.alias("counted")))
        found.append(F.when(wanted, F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.version).alias("version"), parts.alias("parts"))))
    pieces = (texts.select("blob", F.explode(F.filter(F.array(*found), lambda x: x.isNotNull())).alias("pair"))
              .select("blob", "pair.rule", "pair.version", F.posexplode_outer("pair.parts").alias("at", "part"))
              .repartition("blob", "rule").groupBy("blob", "rule", "version", "at").agg(F.first("part").alias("part")))
    order = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(order).cast("long")
    least = F.element_at(F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.least))), F.col("rule"))
    span = F.when(F.col("part.counted") >= least, F.struct((F.col("end") - F.col("part.size")).alias("start"), F.col("end").alias("end")))
    return (pieces.withColumn("end", end).groupBy("blob", "rule", "version")
            .agg(F.array_sort(F.collect_list(span)).alias("spans")))


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the contents of `versions` that `ledger` lacks; append them to it.

    One version stands for each new blob: the one with the smallest row hash. Its text is the
    only one that moves between tasks and the only one scanned.
    """
    rows = versions.select(blob_id(text).alias("blob"), F.coalesce(quoted(text), F.lit("")).alias("text"),
                           F.xxhash64(*(quoted(c) for c in versions.columns if c != text), F.lit(0)).alias("row"))
    ledger = ledger if ledger is not None else versions.sparkSession.createDataFrame([], LEDGER_SCHEMA)
    first = unseen_pairs(rows.groupBy("blob").agg(F.min("row").alias("row")), ledger, rules)
    texts = rows.join(first.hint("shuffle_hash"), ["blob", "row"]).select("blob", "pending", "text")
    return scan(texts, rules).select("blob", "rule", "version", "spans")


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace each version's text by its blob and the spans of every rule's current version.

    `findings` is an array of (rule, start, end) by start, then in the order of the rules. Every
    path that holds a blob gets its findings. Null and empty texts have none, an empty table gives
    an empty result, and columns already named blob or findings are replaced.
    """
    versions_now = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    place = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.element_at(place, F.col("rule")).alias("place"),
                                                    s["end"].alias("end"), F.col("rule").alias("rule")))
    found = (ledger.where((F.size("spans") > 0) & (F.col("version") == F.element_at(versions_now, F.col("rule"))))
             .dropDuplicates(["blob", "rule"]).groupBy(F.col("blob").alias("found_blob"))
             .agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("spans")))
    listed = F.transform(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)),
                         lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    kept = [c for c in versions.columns if c not in (text, "blob", "findings")]
    paths, names = numbered(versions.select(*map(quoted, kept), blob_id(text).alias("blob")))
    joined = paths.join(found, F.col(names["blob"]) == F.col("found_blob"), "left")
    return joined.select(*paths.columns, listed.alias("findings")).toDF(*kept, "blob", "findings")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = findings_by_path(documents, stored(update_ledger(documents)))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["rule"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
