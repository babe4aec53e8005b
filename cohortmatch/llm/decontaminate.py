"""Find benchmark items in documents, also with other numbers and names.

Texts are brought to a template: numbers, units after numbers and names inside
sentences become typed slots.  Windows of template tokens, and of the plain
words in lower case, are joined by hash with those of the benchmark in two steps:

1. Seeds: the hashes of all windows of each document against those of the
   benchmark.
2. All windows of the documents that have a seed.  Along each alignment of an
   item, every slot value of the item must stand for one value in the document,
   or the likeness is one of templates only.

A document holds an item when consistent alignments cover enough of its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortmatch.llm.columns import let
from cohortmatch.llm.storage import stored

WIDTH = 8
#: Windows with fewer distinct tokens (slots of one type count as one) say too little as a template and are matched word by word.
LEAST_DISTINCT = 5
UNITS = ("percent|km|cm|mm|m|kmh|mph|kg|mg|g|lbs?|oz|ml|l|lit(?:re|er)s?|miles?|feet|ft|inch(?:es)?|hours?|hrs?|minutes?|mins?|"
         "seconds?|days?|weeks?|months?|years?|dollars?|euros?|pounds?|cents?|usd|eur|gbp")
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = "0n", "0u", "0p"
_EDGE = r"[^\p{L}\p{M}\p{N}]+"
_END = r"(?![\p{L}\p{M}\p{N}])"
CAPITAL_FIRST = r"^[^\p{L}\p{M}\p{N}]*\p{Lu}[\p{Ll}\p{M}]+" + _END


def _prepared(text: Column) -> Column:
    """The text with every number one token and every unit a token of its own."""
    numbers = F.regexp_replace(F.regexp_replace(text, "%", " percent"), r"(?<=\d)[.,:/](?=\d)", "x")
    apart = F.regexp_replace(numbers, rf"(?i)(?<=\d)({UNITS}){_END}", " $1")
    return F.when(text.rlike(r"\d"), apart).otherwise(text)


def _template(prepared: Column) -> Column:
    """Slots in place of names, numbers and units, one token for one."""
    names = F.regexp_replace(prepared, r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{Ll}\p{M}]+" + _END, NAME_SLOT)
    numbers = F.regexp_replace(names, rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?!0[nup]{_END})\d[\dx]*{_END}", NUMBER_SLOT)
    units = F.regexp_replace(numbers, rf"(?i)(?<={NUMBER_SLOT} )(?:{UNITS}){_END}", UNIT_SLOT)
    return F.when(prepared.rlike(r"\d"), units).otherwise(names)


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, _EDGE), lambda t: t != "")


def _both_forms(text: Column) -> Column:
    """The tokens as template and as lower-case words; they correspond one to one."""
    return let(_prepared(text), lambda p: F.struct(_tokens(F.lower(_template(p))).alias("template"), _tokens(F.lower(p)).alias("words")))


def _seeds(text: Column, width: int) -> Column:
    """Hashes of all windows, as template and as words."""

    def hashes(tokens: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.xxhash64(F.slice(tokens, i, width)))

    return let(_both_forms(text), lambda b: F.when(F.size(b["template"]) >= width, F.array_union(hashes(b["template"]), hashes(b["words"]))))


def _placed_windows(text: Column, width: Column) -> Column:
    """All windows with their place, template and words."""
    return let(_both_forms(text), lambda b: F.when(F.size(b["template"]) >= width, F.transform(
        F.sequence(F.lit(1), F.size(b["template"]) - width + 1), lambda i: F.struct(
            i.alias("at"), F.slice(b["template"], i, width).alias("template"), F.slice(b["words"], i, width).alias("words")))))


def _slot_values(window: Column) -> Column:
    values = F.transform(window["template"], lambda t, j: F.when(t.isin(NUMBER_SLOT, UNIT_SLOT, NAME_SLOT), F.get(window["words"], j)))
    return F.filter(values, lambda v: v.isNotNull())


def _form(tokens: Column, values: Column | None = None) -> Column:
    """One way to match a window: its hash and the values of its slots."""
    return F.struct(F.xxhash64(tokens).alias("hash"), (F.array().cast("array<string>") if values is None else values).alias("values"))


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of document key and item with ``coverage`` and ``exact`` (no slot differs).

    ``least`` is the share of an item's windows that must be found: of all, or
    of those that say enough as a template.  Items shorter than a window are
    looked for as a whole.  Null and empty texts match nothing; repeated
    documents and items are found once per key.
    """
    size = F.size(_tokens(F.lower(_template(_prepared(F.col("text"))))))
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct().withColumn("n", size).where("n > 0")
    w, values = F.col("w"), F.col("values")
    telling = F.size(F.array_distinct(w["template"])) >= F.least(F.col("width"), F.lit(LEAST_DISTINCT))
    # Within a sentence a capital first word looks like a name; it must then be the same word.
    inside = F.when(F.col("telling") & F.col("capital") & (w["at"] == 1) & (w["template"][0] != NAME_SLOT), _form(
        F.concat(F.array(F.lit(NAME_SLOT)), F.slice(w["template"], 2, WIDTH)), F.concat(F.slice(w["words"], 1, 1), values)))
    forms = F.array_compact(F.array(F.when(F.col("telling"), _form(w["template"], values)), inside,
                                    F.when(~F.col("telling") | (F.size(values) > 0), _form(w["words"]))))
    known = stored(items.withColumn("width", F.least(F.col("n"), F.lit(WIDTH))).withColumn("capital", F.col("text").rlike(CAPITAL_FIRST))
                   .select("item", "width", "capital", F.explode(_placed_windows(F.col("text"), F.col("width"))).alias("w"))
                   .withColumn("telling", telling).withColumn("values", _slot_values(w))
                   .select("item", "width", "telling", w["at"].alias("at"), F.size(values).alias("slots"), F.explode(forms).alias("form"))
                   .select("item", "width", "telling", "at", (F.size("form.values") > F.col("slots")).alias("first_is_slot"), "form.*"), "benchmark-windows")
    widths = sorted(r["width"] for r in known.select("width").distinct().collect()) or [WIDTH]

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    seeds = F.concat(*[F.coalesce(_seeds(F.col("text"), n), F.array().cast("array<bigint>")) for n in widths])
    touched = stored(texts.select("key", F.explode(seeds).alias("hash")).join(known.select("hash").distinct(), "hash", "left_semi")
                     .select("key").distinct(), "seeded-documents")

    suspects = texts.join(touched.withColumnRenamed("key", "__key"), F.col("key").eqNullSafe(F.col("__key")), "left_semi")
    placed = (suspects.select("key", "text", F.explode(F.array(*[F.lit(n) for n in widths])).alias("width"))
              .select("key", "width", F.explode(_placed_windows(F.col("text"), F.col("width"))).alias("w")).withColumn("values", _slot_values(w))
              .select("key", "width", w["at"].alias("at"), F.explode(F.array_compact(F.array(
                  _form(w["template"], values), F.when(F.size(values) > 0, _form(w["words"]))))).alias("d")))
    other = known.select("item", F.col("width").alias("item_width"), F.col("at").alias("item_at"), F.col("hash").alias("item_hash"),
                         F.col("values").alias("item_values"), "telling", "first_is_slot")
    hits = placed.join(other, (F.col("d.hash") == F.col("item_hash")) & (F.col("width") == F.col("item_width")))
    hits = hits.where(~F.col("first_is_slot") | (F.get("item_values", F.lit(0)) == F.get("d.values", F.lit(0))))
    slots = F.zip_with("item_values", F.col("d.values"), lambda theirs, ours: F.struct(theirs.alias("theirs"), ours.alias("ours")))
    aligned = (hits.select("key", "item", (F.col("at") - F.col("item_at")).alias("shift"), F.struct("item_at", "telling").alias("place"), slots.alias("slots"))
               .withColumn("same", F.when(F.forall("slots", lambda s: s["theirs"] == s["ours"]), F.col("place")))
               .groupBy("key", "item", "shift").agg(F.collect_set("place").alias("places"), F.collect_set("same").alias("same"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")))
    one_value_each = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["theirs"])))
    # Where one value became several, only the windows that are the same word for word count.
    judged = aligned.withColumn("places", F.when(one_value_each, F.col("places")).otherwise(F.col("same"))).where("size(places) > 0")
    found = (judged.groupBy("key", "item")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                  F.min(~F.exists("slots", lambda s: s["theirs"] != s["ours"])).alias("exact")))
    totals = known.groupBy(F.col("item").alias("__item")).agg(F.countDistinct("at").alias("total"), F.countDistinct(F.when(F.col("telling"), F.col("at"))).alias("total_telling"))
    told = F.size(F.filter("places", lambda p: p["telling"]))
    coverage = F.greatest(F.size("places") / F.col("total"), told / F.nullif(F.col("total_telling"), F.lit(0)))
    return (found.join(totals, F.col("item").eqNullSafe(F.col("__item"))).withColumn("coverage", coverage)
            .where(F.col("coverage") >= least)
            .select(F.col("key").alias(key), F.col("item").alias(item), "coverage", "exact"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    found = stored(find_items(docs, benchmark, least, key=key, text=text).select(F.col(key).alias("__key")).distinct(), "contaminated")
    return docs.join(found, docs[key].eqNullSafe(F.col("__key")), "left_anti")
