"""Benchmark questions that leak into texts, found even with other numbers, names or units.

Texts and benchmark items are brought into one template form: numbers, names
and units become typed placeholders. Hashed windows of template words are then
joined, and so are windows of the plain lower-cased words, since names cannot
be told from other words in a copy in capitals. A match counts only if its
placeholders are filled consistently, so that a question with new values is
caught and a chance match is not. Everything here is DataFrame code without
Python functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.llm.joins import broadcast_if_few
from tokenpulse.session import checkpoint_root

UNITS = ("mm cm m km kg g mg lb lbs oz l ml s sec second seconds minute minutes min hour hours day days week weeks "
         "month months year years percent dollar dollars euro euros cent cents mile miles meter meters metre metres "
         "foot feet inch inches liter liters litre litres gram grams kilogram kilograms").split()

# Placeholder characters from Unicode's private area; they cannot come from ordinary text.
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"

# Up to this many benchmark windows or hits are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 200_000
# Items with all their words are larger, so fewer of them are.
BROADCAST_ITEMS = 20_000
# Parts of one copy are shifted against each other by at most this many inserted or missing words.
INSERTED = 10


def _words(text: str) -> str:
    """SQL for a text's lower-cased words, parted by single spaces; names keep a leading mark.

    A name is a capitalised word inside a sentence, after a letter, digit or comma.
    """
    marked = rf"regexp_replace({text}, ' (?=\\p{{Lu}})(?<=[\\p{{L}}\\p{{N}},] )', ' {NAME}')"
    return rf"trim(lower(regexp_replace({marked}, '[^\\p{{L}}\\p{{N}}{NAME}]+', ' ')))"


def _template(words: str) -> str:
    """SQL for the template of such words: one word or placeholder for each word."""
    named = f"regexp_replace({words}, '{NAME}[^ ]*', '{NAME}')"
    counted = f"regexp_replace({named}, '(?<![^ ])[0-9][^ ]*', '{NUMBER}')"
    return f"regexp_replace({counted}, '(?<={NUMBER} )({'|'.join(UNITS)})(?![^ ])', '{UNIT}')"


def _plain(words: str) -> str:
    """SQL for such words without the marks of names."""
    return f"replace({words}, '{NAME}', '')"


def _windows(template: str, size: int) -> str:
    """SQL for the hashes of all windows of ``size`` words of a template.

    The outer ``transform`` names the array of word hashes, so that it is computed only once.
    """
    hashes = f"transform(split({template}, ' '), w -> xxhash64(w))"
    window = ", ".join(["x", *(f"get(t, i + {k})" for k in range(1, size))])
    return (f"flatten(transform(array({hashes}), t -> "
            f"slice(transform(t, (x, i) -> xxhash64({window})), 1, greatest(0, size(t) - {size - 1}))))")


def _short_leaks(texts: DataFrame, benchmark: DataFrame, size: int) -> DataFrame | None:
    """Word for word copies of items of fewer than ``size`` words; None if there are no such items.

    Texts are cut into windows only for the lengths that such items have.
    """
    plain = F.expr(_plain(_words("body")))
    items = benchmark.select("item", plain.alias("words")).where("words <> ''") \
        .withColumn("n", F.size(F.split("words", " "))).where(F.col("n") < size)
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    if not lengths:
        return None
    windows = ", ".join(f"transform(slice(w, 1, greatest(0, size(w) - {n - 1})), (x, i) -> array_join(slice(w, i + 1, {n}), ' '))" for n in lengths)
    found = texts.select("doc", F.split(plain, " ").alias("w")).select("doc", F.explode(F.expr(f"array_distinct(concat({windows}))")).alias("words"))
    return found.join(broadcast_if_few(items, BROADCAST_ROWS), "words") \
        .select("doc", "item", F.lit(1).cast("long").alias("matched_windows"), F.lit(1).cast("long").alias("item_windows"), F.lit(0).alias("changed_slots"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 5, percent: int = 50) -> DataFrame:
    """Texts that hold a benchmark item, one row per text and item.

    An item leaks into a text that has at least ``percent`` percent of the
    item's distinct template windows of ``size`` words, provided that the item's
    numbers, names and units are each replaced by one value throughout. Where a
    text holds several variants of an item, one consistent variant is enough.
    Returns ``(id_col, item_col, matched_windows, item_windows, changed_slots)``;
    ``changed_slots`` counts the values that differ from the item's, in the
    variant with the fewest.

    Items of fewer than ``size`` words are one window and leak only word for
    word, in any case. Null and empty texts and items match nothing.
    Repeated items each give their rows; repeated passages in a text count
    once. Extra columns are ignored, and empty tables give an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("body"))
    short = _short_leaks(texts, benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("body")), size)
    # An item in capitals shows no names: all its words count as they are.
    items = benchmark.select(F.col(item_col).alias("item"), F.expr(_words(f"`{item_text_col}`")).alias("w"), F.col(item_text_col).alias("raw")) \
        .select("item", F.expr(f"split(if(raw = upper(raw), {_plain('w')}, w), ' ')").alias("item_words")) \
        .withColumn("template", F.split(F.expr(_template("array_join(item_words, ' ')")), " "))
    both = F.arrays_zip(F.expr(_windows(_template("array_join(item_words, ' ')"), size)).alias("t"),
                        F.expr(_windows(_plain("array_join(item_words, ' ')"), size)).alias("p"))
    # Equal template windows of an item count once, at their first place.
    places = items.select("item", F.posexplode(both).alias("item_at", "w")) \
        .groupBy("item", F.col("w.t").alias("t")).agg(F.min(F.struct("item_at", F.col("w.p").alias("p"))).alias("first"))
    totals = places.groupBy("item").agg(F.count("*").alias("item_windows"))
    item_windows = broadcast_if_few(places.select("item", "first.item_at", F.explode(F.array_distinct(F.array("t", "first.p"))).alias("window")),
                                    BROADCAST_ROWS)

    # The inner name keeps a text's words, so that they are computed only once.
    windows = texts.select("doc", F.explode(F.expr(
        f"flatten(transform(array({_words('body')}), b -> array_union({_windows(_template('b'), size)}, {_windows(_plain('b'), size)})))")).alias("window"))
    hits = windows.join(item_windows, "window").select("doc", "item", "item_at").distinct() \
        .groupBy("doc", "item").agg(F.count("*").alias("matched_windows")) \
        .join(totals, "item").where(f"100 * matched_windows >= {percent} * item_windows").checkpoint()

    # Align each text with its items: a shift is a place where the item may stand.
    leaking = texts.join(broadcast_if_few(hits.select("doc").distinct(), BROADCAST_ROWS), "doc", "left_semi") \
        .select("doc", F.expr(_words("body")).alias("words")).checkpoint()
    at = [leaking.select("doc", F.posexplode(F.expr(_windows(form("words"), size))).alias("at", "window")) for form in (_template, _plain)]
    pair = Window.partitionBy("doc", "item")
    near = pair.orderBy("shift").rangeBetween(-INSERTED, INSERTED)
    shifts = at[0].union(at[1]).join(item_windows, "window").join(hits, ["doc", "item"]) \
        .select("doc", "item", "item_windows", "item_at", (F.col("at") - F.col("item_at")).cast("long").alias("shift")).distinct() \
        .groupBy("doc", "item", "item_windows", "shift").agg(F.count("*").alias("n")) \
        .withColumns({"around": F.sum("n").over(near), "most": F.max("n").over(near), "best": F.max(F.struct("n", "shift")).over(pair)}) \
        .where(f"100 * if(n = most, around, n) >= {percent} * item_windows OR shift = best.shift") \
        .groupBy("doc", "item").agg(F.collect_list(F.col("shift").cast("int")).alias("shifts"))

    # Fill the placeholders: the words of text and item that stand in the same place.
    found = leaking.join(hits.join(shifts, ["doc", "item"]).checkpoint(), "doc").join(broadcast_if_few(items, BROADCAST_ITEMS), "item") \
        .withColumn("words", F.split("words", " ")) \
        .withColumn("slots", F.expr(
            "transform(shifts, shift -> array_distinct(filter(transform(template, (t, i) -> struct(t AS kind, item_words[i] AS old, "
            f"if(i + shift < 0, NULL, if(t = '{UNIT}', replace(get(words, i + shift), '{NAME}', ''), get(words, i + shift))) AS new)), "
            f"s -> s.kind IN ('{NAME}', '{NUMBER}', '{UNIT}') AND s.new IS NOT NULL "
            f"AND (s.kind <> '{NAME}' OR startswith(s.new, '{NAME}')) AND (s.kind <> '{NUMBER}' OR s.new RLIKE '^[0-9]'))))")) \
        .withColumn("slots", F.expr("filter(slots, v -> size(v) = size(array_distinct(transform(v, s -> struct(s.kind, s.old)))))")) \
        .where("size(slots) > 0")
    found = found.select("doc", "item", "matched_windows", "item_windows",
                         F.expr("array_min(transform(slots, v -> size(filter(v, s -> s.old <> s.new))))").alias("changed_slots"))
    return (found.union(short) if short else found).withColumnsRenamed({"doc": id_col, "item": item_col})
