"""Report queries over the cleaned result table and the raw inputs.

Every report is an aggregation with partial (map-side) combine; groups are
product, attribute, category or unit keys.  Where a report ranks or samples,
it uses the salted top-k and distributed ranking of ``plans.common``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import grammar as G
from ..functions.numbers import with_fraction_text
from ..functions.text import lower_strip, strip
from ..operators.engine import CleanOptions, run_engine
from ..operators.units import MAX_BROADCAST_ROWS, bounded_broadcast, resolve_unit_dictionary
from ..schema import INVALID_UNIT, MOD, PASSED, REMAIN, STEPS
from .common import cut_lineage, global_rank, label, signed, top_k_per_group

NUMERIC_STEPS = ["quantity", "thread", "dimension", "range"]

# Dictionary spellings that an unknown one is compared with at a time.
SPELLING_BLOCK = 1000

# Python's white-space set: the characters stripped from labels before they compare.
_WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# Reference SQL (DuckDB dialect, over a view named attribute_values) stating what
# top_raw_values_per_attribute (k = 10) and category_label_variants return; the
# tests compare the Spark jobs against it.
TOP_RAW_VALUES_PER_ATTRIBUTE_SQL = f"""
SELECT attribute_name, rank, attribute_value, rows
FROM (SELECT attribute_name, attribute_value, count(*) AS rows,
             row_number() OVER (PARTITION BY attribute_name
                                ORDER BY count(*) DESC, attribute_value) AS rank
      FROM (SELECT trim(lower(attribute_name), '{_WHITESPACE}') AS attribute_name,
                   attribute_value
            FROM attribute_values WHERE attribute_value IS NOT NULL) AS a
      GROUP BY attribute_name, attribute_value) AS c
WHERE rank <= 10
"""

CATEGORY_LABEL_VARIANTS_SQL = f"""
SELECT label_kind, label_key, spellings, rows
FROM (SELECT 'category' AS label_kind, trim(lower(l3_name), '{_WHITESPACE}') AS label_key,
             list_sort(list(DISTINCT l3_name)) AS spellings, count(*) AS rows
      FROM attribute_values WHERE l3_name IS NOT NULL GROUP BY 1, 2
      UNION ALL
      SELECT 'attribute', trim(lower(attribute_name), '{_WHITESPACE}'),
             list_sort(list(DISTINCT attribute_name)), count(*)
      FROM attribute_values WHERE attribute_name IS NOT NULL GROUP BY 1, 2) AS v
WHERE len(spellings) >= 2
"""


def mod_reason_summary(results: DataFrame) -> DataFrame:
    """Rejected and unprocessed rows by step, status and reason, with products touched."""
    return (results.where(F.col("status").isin(MOD, REMAIN))
            .groupBy("step", "status", "mod_reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ext_pid").alias("products")))


def unit_usage_by_category(results: DataFrame) -> DataFrame:
    """Canonical units per category and attribute among passed rows, with their share."""
    counts = (results.where((F.col("status") == PASSED) & F.col("unit1").isNotNull())
              .groupBy(label("l3_name").alias("l3_name"), label("attribute_name").alias("attribute_name"),
                       "unit1")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("l3_name", "attribute_name")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def conflicting_attribute_values(results: DataFrame) -> DataFrame:
    """Products with two or more different display values for one attribute."""
    rows = results.where((F.col("status") == PASSED) & (F.col("part_index") == 0)
                         & F.col("attribute_name").isNotNull())
    g = rows.groupBy("ext_pid", label("attribute_name").alias("attribute_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("display_value")).alias("display_values"))
    return g.where(F.size("display_values") >= 2).select(
        "ext_pid", "attribute_name", "display_values", "rows")


def duplicate_attribute_rows(prepared: DataFrame) -> DataFrame:
    """Groups of export rows with equal product, labels and value (nulls equal)."""
    keys = ["ext_pid", "l3_name", "attribute_name", "attribute_value"]
    g = prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_row_id"),
        F.sort_array(F.collect_list("row_id")).alias("row_ids"))
    return g.where(F.col("copies") > 1)


def value_spelling_variants(prepared: DataFrame) -> DataFrame:
    """Raw values of one attribute that differ only in case or blanks."""
    rows = prepared.where(F.col("attribute_value").isNotNull() & F.col("attribute_name").isNotNull())
    key = F.regexp_replace(strip(F.lower(F.col("attribute_value"))), f"{G.WS}+", " ")
    per_value = rows.groupBy("attribute_name", key.alias("variant_key"), "attribute_value").agg(
        F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy("attribute_name", "variant_key").agg(
        F.sort_array(F.collect_list("attribute_value")).alias("spellings"),
        F.sum("n").alias("rows"))
    return g.where(F.size("spellings") >= 2)


def _quantity_values(results: DataFrame) -> DataFrame:
    return (results.where((F.col("status") == PASSED) & (F.col("step") == "quantity")
                          & F.col("magnitude1").isNotNull())
            .select("row_id", label("l3_name").alias("l3_name"),
                    label("attribute_name").alias("attribute_name"), "unit1",
                    signed("magnitude1", "polarity1").alias("value")))


def magnitude_stats_by_attribute(results: DataFrame) -> DataFrame:
    """Count, min, max and mean of signed quantity values per category, attribute, unit."""
    return _quantity_values(results).groupBy("l3_name", "attribute_name", "unit1").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


def magnitude_quantiles_by_attribute(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile (rank error <= n / accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (_quantity_values(results).groupBy("l3_name", "attribute_name", "unit1")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("l3_name", "attribute_name", "unit1", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def magnitude_outliers(results: DataFrame, min_rows: int = 20, fence: float = 3.0) -> DataFrame:
    """Values beyond ``fence`` inter-quartile ranges of their group's nearest-rank quartiles.

    Quartiles are exact: values are counted per group and value first, then a
    running count per group finds the value at rank ceil(q * n).
    """
    vals = _quantity_values(results)
    keys = ["l3_name", "attribute_name", "unit1"]
    counts = vals.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy(*keys)))
    cum = cum.where(F.col("n") >= min_rows)
    r1, r3 = F.ceil(F.col("n") * 0.25), F.ceil(F.col("n") * 0.75)
    quart = cum.groupBy(*keys).agg(
        F.min_by("value", F.when(F.col("cum") >= r1, F.col("value"))).alias("q1"),
        F.min_by("value", F.when(F.col("cum") >= r3, F.col("value"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    # One row per group: a small side, joined on renamed keys (null-safe).
    quart = quart.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "q1", "q3")
    out = vals.join(quart, [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys])
    out = out.where((F.col("value") < F.col("q1") - fence * iqr) | (F.col("value") > F.col("q3") + fence * iqr))
    return out.select("row_id", *keys, "value", "q1", "q3")


def thread_size_catalog(results: DataFrame) -> DataFrame:
    """Distinct thread sizes per category, with diameter, pitch or threads per inch."""
    t = results.where(F.col("step") == "thread")
    per_row = t.groupBy("row_id").agg(
        F.first("ext_pid").alias("ext_pid"), F.first("l3_name").alias("l3_name"),
        F.max(F.when(F.col("part_index") == 0, F.col("display_value"))).alias("thread"),
        F.bool_and(F.col("status") == PASSED).alias("ok"),
        F.bool_or(F.col("child_attribute") == "thread pitch").alias("metric"),
        F.max(F.when(F.col("part_index") == 0, F.col("value1"))).alias("diameter"),
        F.max(F.when(F.col("part_index") == 1, F.col("value1"))).alias("per_unit"))
    per_row = per_row.where("ok")
    return per_row.groupBy(label("l3_name").alias("l3_name"), "thread").agg(
        F.min(F.when(F.col("metric"), "pitch").otherwise("tpi")).alias("kind"),
        F.min("diameter").alias("diameter"), F.min("per_unit").alias("per_unit"),
        F.countDistinct("ext_pid").alias("products"))


def dimension_components_wide(results: DataFrame) -> DataFrame:
    """Each dimension value on one row with its components side by side."""
    d = results.where(F.col("step") == "dimension")
    ok = F.col("status") == PASSED

    def part(i: int, c: str):
        return F.max(F.when((F.col("part_index") == i) & ok, F.col(c))).alias(f"{c[0]}{i + 1}")

    return d.groupBy("row_id").agg(
        F.first("ext_pid").alias("ext_pid"), F.first("attribute_value").alias("attribute_value"),
        F.count(F.lit(1)).cast("int").alias("parts"),
        part(0, "value1"), part(0, "unit1"), part(1, "value1"), part(1, "unit1"),
        part(2, "value1"), part(2, "unit1"),
        F.bool_and(ok).alias("all_passed"),
    ).select("row_id", "ext_pid", "attribute_value", "parts", "v1", "u1", "v2", "u2", "v3", "u3",
             "all_passed")


def fraction_display_error(internal: DataFrame) -> DataFrame:
    """How far fraction-style displays of passed quantities drift from the value.

    ``internal`` is the engine output with working columns kept.
    """
    d = internal.where((F.col("_step") == "quantity") & (F.col("_status") == PASSED)
                       & F.coalesce(F.col("_frac"), F.lit(False)) & F.col("_m1").isNotNull())
    d = d.select("row_id", F.col("_u1").alias("unit1"), F.col("_m1").alias("magnitude1"))
    d = with_fraction_text(d, "magnitude1", "fraction_text")
    parts = F.split("fraction_text", "/")
    shown = F.when(F.size(parts) == 2, F.get(parts, 0).cast("double") / F.get(parts, 1).cast("double")) \
        .otherwise(F.col("fraction_text").cast("double"))
    d = d.withColumn("shown", shown).where(F.col("shown") != F.col("magnitude1"))
    err = F.abs(F.col("shown") - F.col("magnitude1"))
    return d.select("row_id", "unit1", "magnitude1", "fraction_text", err.alias("abs_error"),
                    F.when(F.col("magnitude1") != 0, err / F.col("magnitude1")).alias("rel_error"))


def top_raw_values_per_attribute(attributes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw values of each attribute (ties by value, code point order)."""
    counts = (attributes.where(F.col("attribute_value").isNotNull())
              .groupBy(label("attribute_name").alias("attribute_name"), "attribute_value")
              .agg(F.count(F.lit(1)).alias("rows")))
    top = top_k_per_group(counts, ["attribute_name"], [F.desc("rows"), F.asc("attribute_value")], k,
                          salt_on=F.col("attribute_value"))
    return top.select("attribute_name", "rank", "attribute_value", "rows")


def category_label_variants(attributes: DataFrame) -> DataFrame:
    """Labels equal after lower-casing and trimming but spelled differently in the export."""
    def variants(col: str, kind: str) -> DataFrame:
        per = (attributes.where(F.col(col).isNotNull())
               .groupBy(lower_strip(F.col(col)).alias("label_key"), F.col(col).alias("spelling"))
               .agg(F.count(F.lit(1)).alias("n")))
        g = per.groupBy("label_key").agg(F.sort_array(F.collect_list("spelling")).alias("spellings"),
                                         F.sum("n").alias("rows"))
        return g.where(F.size("spellings") >= 2).select(F.lit(kind).alias("label_kind"), "label_key",
                                                        "spellings", "rows")
    return variants("l3_name", "category").unionByName(variants("attribute_name", "attribute"))


def unit_dictionary_conflicts(units: DataFrame) -> DataFrame:
    """Spellings mapped twice, canonical units with conflicting rules, unusable rows."""
    u = units.select("ordinal", strip(F.col("units")).alias("units"),
                     strip(F.col("display")).alias("display"), "type", "space")
    usable = (F.col("units").isNotNull() & (F.col("units") != "")
              & F.col("display").isNotNull() & (F.col("display") != ""))
    good = u.where(usable)
    spell = (good.groupBy("units").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("display").alias("d"),
        F.sort_array(F.collect_list(F.col("ordinal").cast("int"))).alias("ordinals"),
        F.max_by("display", "ordinal").alias("winner"))
        .where((F.col("n") >= 2) & (F.col("d") > 1))
        .select(F.lit("spelling").alias("kind"), F.col("units").alias("subject"), "ordinals", "winner"))
    rule = F.struct(F.lower("type").alias("t"), F.lower(strip(F.col("space"))).alias("s"))
    disp = (good.groupBy("display").agg(
        F.countDistinct(F.coalesce(rule["t"], F.lit("\u0000")),
                        F.coalesce(rule["s"], F.lit("\u0000"))).alias("d2"),
        F.sort_array(F.collect_list(F.col("ordinal").cast("int"))).alias("ordinals"),
        F.min_by(F.concat_ws("/", F.coalesce("type", F.lit("")), F.coalesce("space", F.lit(""))),
                 "ordinal").alias("winner"))
        .where(F.col("d2") > 1)
        .select(F.lit("display").alias("kind"), F.col("display").alias("subject"), "ordinals", "winner"))
    bad = u.where(~usable | F.col("units").isNull() | F.col("display").isNull()).select(
        F.lit("unusable").alias("kind"), F.col("ordinal").cast("string").alias("subject"),
        F.array(F.col("ordinal").cast("int")).alias("ordinals"), F.lit(None).cast("string").alias("winner"))
    return spell.unionByName(disp).unionByName(bad)


def _invalid_unit_rows(results: DataFrame, units: DataFrame) -> DataFrame:
    """Rows rejected for an unknown unit, with the unknown spelling as ``written``."""
    accepted = bounded_broadcast(resolve_unit_dictionary(units).select(F.col("spelling").alias("_acc")))
    rows = results.where(F.col("mod_reason") == INVALID_UNIT)
    rows = rows.join(accepted, rows["unit1"] == accepted["_acc"], "left")
    first_fine = F.col("unit1").isNull() | F.col("_acc").isNotNull()
    written = F.when((F.col("step") == "range") & first_fine, F.col("unit2")) \
        .otherwise(F.col("unit1"))
    return rows.withColumn("written", written).drop("_acc")


def unknown_unit_report(results: DataFrame, units: DataFrame) -> DataFrame:
    """Unknown unit spellings ranked by the rows they reject, with their attributes."""
    g = _invalid_unit_rows(results, units).groupBy("written").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ext_pid").alias("products"),
        F.sort_array(F.collect_set(label("attribute_name"))).alias("attributes"))
    return global_rank(g, [F.desc("rows"), F.asc("written")]).select(
        "written", "rows", "products", "attributes", "rank")


def unit_spelling_suggestions(results: DataFrame, units: DataFrame) -> DataFrame:
    """Nearest dictionary spelling (Levenshtein, lower-cased) for each unknown spelling.

    Every unknown spelling is compared with the whole dictionary, in blocks of bounded size.
    The blocks are broadcast only if all of them together are small.
    """
    subjects = _invalid_unit_rows(results, units).select("written").distinct()
    most = 2 * units.count()  # a dictionary row gives at most two spellings
    n_blocks = most // SPELLING_BLOCK + 1
    blocks = resolve_unit_dictionary(units).groupBy(F.pmod(F.xxhash64("spelling"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct(F.col("spelling").alias("s"), F.col("canonical").alias("c"))).alias("cands"))
    asked = subjects.select("written", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))
    scored = F.transform("cands", lambda x: F.struct(
        F.levenshtein(F.lower(F.col("written")), F.lower(x["s"])).alias("d"), x["s"].alias("s"), x["c"].alias("c")))
    nearest = (asked.join(F.broadcast(blocks) if most <= MAX_BROADCAST_ROWS else blocks, "block")
               .groupBy("written").agg(F.min(F.array_min(scored)).alias("best")))
    return nearest.select("written", F.col("best.s").alias("nearest"), F.col("best.c").alias("canonical"),
                          F.col("best.d").cast("int").alias("distance"))


def input_quality_report(attributes: DataFrame) -> DataFrame:
    """Nulls, blanks, padding, guard prefixes, overlong values and foreign digits per column."""
    cols = ["ext_pid", "l3_name", "attribute_name", "attribute_value"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v.isNotNull() & (strip(v) == "")).alias(f"{c}__blanks"),
            F.count_if(v.isNotNull() & (strip(v) != v)).alias(f"{c}__padded"),
            F.count_if(F.lower(v).startswith("rp_")).alias(f"{c}__guarded"),
            F.count_if(F.length(v) > 200).alias(f"{c}__overlong"),
            F.count_if(v.rlike(G.FOREIGN_DIGIT)).alias(f"{c}__foreign"),
            F.max(F.length(v)).alias(f"{c}__maxlen"),
        ]
    wide = attributes.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                     F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks"),
                     F.col(f"{c}__padded").alias("padded"), F.col(f"{c}__guarded").alias("guarded"),
                     F.col(f"{c}__overlong").alias("overlong"),
                     F.col(f"{c}__foreign").alias("foreign_digits"),
                     F.col(f"{c}__maxlen").cast("int").alias("max_length")) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def infer_missing_units(results: DataFrame) -> DataFrame:
    """Suggest the most common unit of the same category and attribute for unitless values.

    The quantities serve as evidence and as candidates, so they are stored and cleaned only once.
    """
    keys = [label("l3_name").alias("l3"), label("attribute_name").alias("an")]
    q = cut_lineage(results.where((F.col("status") == PASSED) & (F.col("step") == "quantity"))
                    .select("row_id", "value1", "unit1", "data_type", *keys).where("l3 is not null and an is not null"))
    ev = q.where(F.col("unit1").isNotNull()).groupBy("l3", "an", "unit1").agg(F.count(F.lit(1)).alias("c"))
    best = ev.groupBy("l3", "an").agg(
        F.min_by(F.struct(F.col("unit1"), F.col("c")), F.struct(-F.col("c"), F.col("unit1"))).alias("b"),
        F.sum("c").alias("total"))
    cand = q.where(F.col("data_type") == "numerical_without_unit").select("row_id", "value1", "l3", "an")
    j = cand.join(best, ["l3", "an"])
    return j.select("row_id", "value1", F.col("b.unit1").alias("suggested"),
                    F.col("b.c").alias("support"), (F.col("b.c") / F.col("total")).alias("share"))


def product_review_priority(results: DataFrame, k: int = 1000) -> DataFrame:
    """Products ranked by rows needing review (mod or unprocessed), top ``k``."""
    g = (results.where(F.col("part_index") == 0).groupBy("ext_pid").agg(
        F.count_if(F.col("status") == MOD).alias("mod_rows"),
        F.count_if(F.col("status") == REMAIN).alias("remain_rows"),
        F.count(F.lit(1)).alias("total_rows"))
        .where(F.col("mod_rows") + F.col("remain_rows") > 0))
    order = [F.desc(F.col("mod_rows") + F.col("remain_rows")), F.desc("total_rows"), F.asc("ext_pid")]
    top = g.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_sets(results: DataFrame) -> DataFrame:
    """Per product: the sorted distinct (attribute, display) pairs of its passed rows."""
    pairs = (results.where((F.col("status") == PASSED) & F.col("attribute_name").isNotNull())
             .select("ext_pid", F.struct(label("attribute_name").alias("a"),
                                         F.col("display_value").alias("d")).alias("p"))
             .distinct())
    return pairs.groupBy("ext_pid").agg(F.sort_array(F.collect_list("p")).alias("pairs"))


def duplicate_product_groups(results: DataFrame) -> DataFrame:
    """Products whose passed attribute sets are identical, grouped as likely duplicates."""
    sets = product_sets(results).withColumn("_h", F.xxhash64("pairs"))
    groups = sets.groupBy("_h", "pairs").agg(F.count(F.lit(1)).alias("group_size"),
                                             F.min("ext_pid").alias("group_id"))
    groups = groups.where(F.col("group_size") >= 2)
    j = sets.join(groups, ["_h", "pairs"])
    return j.select("ext_pid", "group_id", "group_size", F.size("pairs").cast("long").alias("pairs"))


def product_numeric_profile(results: DataFrame) -> DataFrame:
    """Per product: numeric rows, passed and review counts, units used, review reasons."""
    n = results.where(F.col("step").isin(*NUMERIC_STEPS))
    ok, bad = F.col("status") == PASSED, F.col("status") == MOD
    return n.groupBy("ext_pid").agg(
        F.count(F.lit(1)).alias("numeric_rows"), F.count_if(ok).alias("passed_rows"),
        F.count_if(bad).alias("review_rows"),
        F.sort_array(F.collect_set(F.when(ok, F.col("unit1")))).alias("units"),
        F.sort_array(F.collect_set(F.when(bad, F.col("mod_reason")))).alias("review_reasons"))


def product_attribute_sheet(results: DataFrame) -> DataFrame:
    """One map per product from attribute name (with part) to display string."""
    p = results.where((F.col("status") == PASSED) & F.col("attribute_name").isNotNull())
    name = label("attribute_name")
    key = (F.when(F.col("step") == "thread", F.concat(name, F.lit(" / "), F.col("child_attribute")))
           .when(F.col("step") == "dimension",
                 F.concat(name, F.lit(" #"), (F.col("part_index") + 1).cast("string")))
           .otherwise(name))
    kv = p.groupBy("ext_pid", key.alias("k")).agg(
        F.max_by("display_value", F.struct("row_id", "part_index")).alias("v"))
    return kv.groupBy("ext_pid").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("attributes"))


def category_attribute_coverage(results: DataFrame) -> DataFrame:
    """Passed, rejected and unprocessed result rows per category and attribute."""
    g = results.groupBy(label("l3_name").alias("l3_name"), label("attribute_name").alias("attribute_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == PASSED).alias("passed"),
        F.count_if(F.col("status") == MOD).alias("mod"), F.count_if(F.col("status") == REMAIN).alias("remain"))
    return g.withColumn("passed_share", F.col("passed") / F.col("rows"))


def approx_distinct_values_per_attribute(attributes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and estimate of distinct raw values per attribute, exact for small numbers.

    A HyperLogLog++ sketch estimates every attribute; those with few values are then
    counted exactly, which moves no more than those few values per task.
    """
    rows = attributes.where(F.col("attribute_value").isNotNull()).select(
        label("attribute_name").alias("attribute_name"), "attribute_value")
    estimates = rows.groupBy("attribute_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("attribute_value", rsd).cast("double").alias("estimate"))
    few = estimates.where(F.col("estimate") < 150).select(F.col("attribute_name").alias("few_name"))
    exact = (rows.join(few, F.col("attribute_name").eqNullSafe(F.col("few_name")), "left_semi")
             .groupBy(F.col("attribute_name").alias("exact_name")).agg(F.countDistinct("attribute_value").alias("exact")))
    return estimates.join(exact, F.col("attribute_name").eqNullSafe(F.col("exact_name")), "left").select(
        "attribute_name", "rows", F.coalesce(F.col("exact").cast("double"), "estimate").alias("distinct_estimate"))


def sample_review_rows(results: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """``k`` rows per reason chosen uniformly by a seeded hash, the same for the same seed."""
    rows = results.where(F.col("status").isin(MOD, REMAIN))
    rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), "row_id", "part_index", "ext_pid",
                                            "attribute_value", "step"))
    top = top_k_per_group(rows, ["mod_reason"], [F.asc("_h"), F.asc("row_id"), F.asc("part_index")],
                          k, rank_col="_rank", salt_on=F.col("_h"))
    return top.drop("_h", "_rank")


def cleaning_stability_check(results: DataFrame, units: DataFrame,
                             opts: CleanOptions | None = None) -> DataFrame:
    """Rows whose display string, cleaned again, gives another display or status.

    The passed quantity and range rows are fed back with their display as the
    value; the original display rides along as an extra column, so the check
    is one narrow pass with no join.
    """
    first = results.where((F.col("status") == PASSED) & F.col("step").isin("quantity", "range"))
    again = cut_lineage(first.select("ext_pid", "l3_name", "attribute_name",
                                     F.col("display_value").alias("attribute_value"), "row_id",
                                     F.col("part_index").alias("first_part"),
                                     F.col("display_value").alias("first_display")))
    out = run_engine(again, resolve_unit_dictionary(units), opts or CleanOptions(), keep_internal=True)
    out = out.where(F.col("part_index") == 0)
    second = F.when((F.col("_status") == PASSED) | (F.col("_step") == "thread"), F.col("_display"))
    out = out.select("row_id", F.col("first_part").alias("part_index"), "first_display",
                     second.alias("second_display"), F.col("_status").alias("second_status"))
    # Filtering the stored strings keeps the optimizer from rendering them again for the filter.
    return cut_lineage(out).where(~F.col("second_display").eqNullSafe(F.col("first_display"))
                     | (F.col("second_status") != PASSED))


def step_metrics_by_category(results: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Step counts per category (labels lower-cased and trimmed; null its own group)."""
    from ..operators.cleaners import step_metrics
    r = results.withColumn("l3_name", label("l3_name"))
    return step_metrics(r, steps or STEPS, by=["l3_name"]).drop("step_order")
