"""Benchmark decontamination that also catches questions with changed parameters.

Texts become templates: numbers, names (capitalised words inside a sentence)
and units after a number turn into typed placeholders. Windows of template
words are joined by hash between benchmark and corpus. Where a document meets
an item, both are laid side by side, once for each place where they meet: the
document is contaminated if at one of them enough of the item's template is
there and every name and number of the item is replaced by the same value
throughout. Words missing at a place, as after an insertion, are taken from the
nearest other one. Changed values must not outnumber the words that are the
same, or any list of numbers would pass for any other.

NULL and empty texts match nothing, on either side. Short items that are nothing
but placeholders are found by their own words. Repeated documents are reported once for each id. Other columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage

WINDOW = 8  # words; items with fewer are looked up by windows of their own length
COVERAGE = 0.6
CONSISTENCY = 0.9

UNITS = (
    "mm cm m km in ft yd mi inches feet miles meters metres kilometers kilometres mg g kg lb lbs oz grams kilograms pounds ounces "
    "ml cl l liters litres gallons s sec min h hr seconds minutes hours days weeks months years km/h mph kmh % percent "
    "usd eur gbp dollars cents euros pounds degrees °c °f c f k pa kpa w kw kwh v a hz khz mhz ghz b kb mb gb tb"
).split()

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"


def words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def template(text: Column) -> Column:
    """``text`` with placeholders; each replaces one word, so words keep their places."""
    # Each pattern tries its first character before it looks behind, which keeps the scan fast.
    numbers = F.regexp_replace(text, r"[\d$€£](?<!\S\S)[$€£]?[\d.,:/]*\d*(?=\W|$)\S*", NUMBER)
    unit_words = "|".join(sorted({u.replace("/", r"\/") for u in UNITS}, key=lambda u: (-len(u), u)))
    units = F.regexp_replace(numbers, rf"(?i){NUMBER}(\s+)(?:{unit_words})(?=[\s.,;:!?)]|$)\S*", f"{NUMBER}$1{UNIT}")
    names = F.regexp_replace(units, r"\p{Lu}(?<=[^\s.!?:;|>]\s\p{Lu})\S*", NAME)
    return F.lower(names)


def windows(tokens: Column, raw: Column, width: Column | int) -> Column:
    """Place and hash of every run of ``width`` template words."""
    width = F.lit(width) if isinstance(width, int) else width

    def hashed(i: Column) -> Column:
        run = F.slice(tokens, i + 1, width)
        # A few placeholders alone would match any number or name.
        bare = (width < WINDOW) & F.forall(run, lambda t: t.isin(NUMBER, UNIT, NAME))
        return F.struct(i.alias("place"), F.when(bare, F.xxhash64(F.slice(raw, i + 1, width))).otherwise(F.xxhash64(run)).alias("hash"))

    return F.when(F.size(tokens) >= width, F.transform(F.sequence(F.lit(0), F.size(tokens) - width), hashed))


def item_windows(items: DataFrame) -> DataFrame:
    """``item_place`` and ``hash`` of the windows of every item."""
    # Inside a document, a capitalised first word can look like a name.
    inside = F.slice(words(template(F.concat(F.lit("x "), "text"))), 2, 2**31 - 1)
    split = items.select("item_id", words(template(F.col("text"))).alias("tokens"), inside.alias("inside"), words(F.lower("text")).alias("raw"))
    width = F.least(F.size("tokens"), F.lit(WINDOW))
    both = F.array_distinct(F.concat(*(windows(F.col(c), F.col("raw"), width) for c in ("tokens", "inside"))))
    return split.select("item_id", F.explode(both).alias("w")).select("item_id", F.col("w.place").alias("item_place"), "w.hash")


def document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """``place`` and ``hash`` of the windows of every document, for each of ``widths``; texts are named by their hash."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", words(template(F.col("text"))).alias("tokens"))
    if min(widths, default=WINDOW) < WINDOW:
        split = split.withColumn("raw", words(F.lower("text")))
    else:
        split = split.withColumn("raw", F.col("tokens"))  # not looked at
    each = [F.coalesce(windows(F.col("tokens"), F.col("raw"), w), F.array().cast("array<struct<place:int,hash:bigint>>")) for w in widths]
    # The outer form keeps Spark from adding a filter on the array, which would work out every template twice.
    exploded = split.select("doc_id", "text_hash", F.concat(*each).alias("all")).select("doc_id", "text_hash", F.explode_outer("all").alias("w"))
    return exploded.select("doc_id", "text_hash", "w.place", "w.hash")


def meetings(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents and items that share a template window, with the ``shifts`` between their places; no text takes part."""
    width = F.least(F.size(words(F.col("text"))), F.lit(WINDOW))
    widths = items.agg(F.collect_set(width).alias("widths")).first().widths
    # Written out, so that Spark knows the size of the benchmark's windows and broadcasts them only if they are few.
    places = cut_lineage(item_windows(items), "benchmark-windows")
    met = document_windows(docs, sorted(widths) or [WINDOW]).join(places, "hash")
    return met.groupBy("doc_id", "text_hash", "item_id").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))


def alignments(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents and items that share a template window: the words of both and the ``shifts`` between them."""
    items = benchmark.select("item_id", "text").filter(F.size(words(F.col("text"))) > 0)
    met = cut_lineage(meetings(docs, items), "meetings")
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
    return (
        met.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        .dropDuplicates(["doc_id", "text_hash", "item_id"])
        .join(items.withColumnRenamed("text", "item_text"), "item_id")
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            "shifts",
            words(F.col("text")).alias("raw"),
            words(template(F.col("text"))).alias("tokens"),
            words(F.col("item_text")).alias("item_raw"),
            words(template(F.col("item_text"))).alias("item_tokens"),
        )
    )


def _same(j: Column, at: Column) -> Column:
    """Whether the item's word ``j`` stands at ``at`` in the document, as template or as it is."""
    return (F.get("item_tokens", j) == F.get("tokens", at)) | (F.lower(F.get("item_raw", j)) == F.lower(F.get("raw", at)))


def laid_out(aligned: DataFrame) -> DataFrame:
    """For each shift the document's words (``values``) at the places of the item that match, NULL at the others."""
    places = F.sequence(F.lit(0), F.size("item_tokens") - 1)

    def values(shift: Column) -> Column:
        return F.transform(places, lambda j: F.when(_same(j, j + shift), F.get("raw", j + shift)))

    laid = F.transform("shifts", lambda s: F.struct(s.alias("shift"), values(s).alias("values")))
    return aligned.select("doc_id", "text_hash", "item_id", "item_raw", "item_tokens", laid.alias("laid"))


def occurrences(laid: DataFrame) -> DataFrame:
    """One row for each shift, with ``values`` that are missing there taken from the nearest shift that has them."""
    places = F.sequence(F.lit(0), F.size("item_tokens") - 1)

    def held(j: Column) -> Column:
        values = F.transform("laid", lambda o: F.struct(o["shift"].alias("shift"), F.get(o["values"], j).alias("value")))
        return F.filter(values, lambda v: v["value"].isNotNull())

    # Written out, so that each shift only looks at those that have the word it misses.
    by_place = cut_lineage(laid.withColumn("by_place", F.transform(places, held)), "words-by-place")

    def nearest(j: Column) -> Column:
        far = F.transform(F.get("by_place", j), lambda v: F.struct(F.abs(v["shift"] - F.col("o.shift")).alias("far"), v["value"].alias("value")))
        return F.array_min(far)["value"]

    each = by_place.select("doc_id", "item_id", "item_raw", "item_tokens", "by_place", F.explode("laid").alias("o"))
    filled = F.transform(places, lambda j: F.coalesce(F.get("o.values", j), nearest(j)))
    return each.select("doc_id", "item_id", "item_raw", "item_tokens", filled.alias("values"))


def compared(found: DataFrame) -> DataFrame:
    """How much of the item's template each occurrence holds, and how consistently its slots are filled."""
    words_there = F.filter(F.arrays_zip("item_tokens", "item_raw", "values"), lambda w: w["values"].isNotNull())
    slots = F.transform(
        F.filter("there", lambda w: w["item_tokens"].rlike(f"^({NUMBER}|{NAME})")),
        lambda w: F.struct(w["item_raw"].alias("item_value"), w["values"].alias("value")),
    )
    changed = F.size(F.filter("slots", lambda s: s["item_value"] != s["value"]))
    return (
        found.select("doc_id", "item_id", F.size("item_tokens").alias("n"), words_there.alias("there"))
        .select("doc_id", "item_id", "n", F.size("there").alias("equal"), slots.alias("slots"))
        .select("doc_id", "item_id", "n", "equal", "slots", changed.alias("changed"))
        .filter(2 * F.col("changed") <= F.col("equal"))
        .select(
            "doc_id",
            "item_id",
            (F.col("equal") / F.col("n")).alias("coverage"),
            # One value for each of the item's values: as many distinct pairs as distinct item values.
            F.when(F.size("slots") == 0, 1.0)
            .otherwise(F.size(F.array_distinct("slots.item_value")) / F.size(F.array_distinct("slots")))
            .alias("consistency"),
            (F.col("changed") > 0).alias("reparameterised"),
        )
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, consistency: float = CONSISTENCY) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    # Written out, so that the word arrays aren't worked out anew inside each comparison.
    return (
        compared(occurrences(laid_out(cut_lineage(alignments(docs, benchmark), "template-matches"))))
        .filter((F.col("coverage") >= coverage) & (F.col("consistency") >= consistency))
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"), F.min("reparameterised").alias("reparameterised"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    found = cut_lineage(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
