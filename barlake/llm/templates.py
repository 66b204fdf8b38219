"""Benchmark passages in documents, also with other numbers, names or units filled in.

Texts are made canonical by putting a typed placeholder for every number, unit and name.
Windows of canonical words are then joined by hash, those with little besides placeholders by
their own words. Copies in other letters, small or capital, are found as well. Where windows of a benchmark item line up in a document, the passage is compared
with the item word by word: a re-used question may fill its slots anew, but it must fill equal
slots equally. Any capitalised word may be a name. One that only ever begins sentences may also be
an ordinary word, so where such words differ, just these words count as different.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words in a window
MOST_SLOTS = 3  # placeholders in a window looked up by its form; one with more is looked up by its own words
ENOUGH_WINDOWS = 6  # windows in line that show a leak: 13 words in a row
ENOUGH_SHARE = 0.5  # or this share of a short item's windows
BROADCAST_WINDOWS = 200_000  # about 8 MB; more benchmark windows than this are joined by a shuffle

NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
SLOT = r"[\x01-\x03]"
UNITS = (
    "mm cm m km in ft yd mi miles meters metres kilometers kilometres inches feet g kg mg lb oz grams kilograms pounds ounces "
    "ml l litres liters gallons s sec min h hr seconds minutes hours days weeks months years percent dollars euros cents usd eur "
    "degrees watts volts joules newtons"
)


def spaced(text: Column) -> Column:
    """A text with single blanks between its words and none around them."""
    return F.trim(F.regexp_replace(text, r"[\s\x01-\x03]+", " "))


def canonical(text: Column) -> Column:
    """A spaced text in lower case with placeholders, word for word."""
    text = F.regexp_replace(text, r"(?<![^ ])(?=[^ 0-9]*+[0-9])[^ ]++", NUMBER)
    text = F.regexp_replace(text, r"(?<![^ ])\p{Lu}\p{Ll}++(?=[ ,;:.?!]|$)", NAME)
    text = F.regexp_replace(text, rf"(?<=\x01 )(?:{UNITS.replace(' ', '|')})(?=[ ,;:.?!]|$)", UNIT)
    return F.lower(text)


def _joined(a: Column, b: Column) -> Column:
    """One hash for two neighbours; its last four bits add up their placeholders."""
    count = a.bitwiseAND(F.lit(15)) + b.bitwiseAND(F.lit(15))
    return F.xxhash64(a, b).bitwiseAND(F.lit(-16)).bitwiseOR(count)


def _hashed_windows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace spaced texts by the hashes of every run of eight words, each with its number of placeholders in the last four bits.

    Neighbours are combined in pairs, then the pairs, then the fours, so each word is touched three times and not eight.
    """
    def word(w: Column) -> Column:
        return F.xxhash64(w).bitwiseAND(F.lit(-16)).bitwiseOR(F.when(F.ascii(w) <= ord(NAME), F.lit(1)).otherwise(F.lit(0)).cast("long"))

    rows = rows.withColumns({c: F.transform(F.split(c, " "), word) for c in columns})
    for step in (1, 2, 4):
        rows = rows.withColumns({c: F.zip_with(c, F.slice(c, F.lit(step + 1), F.size(c)), _joined) for c in columns})
    return rows.withColumns({c: F.slice(c, F.lit(1), F.greatest(F.size(c) - (WINDOW - 1), F.lit(0))) for c in columns})


def _crowded(form: Column) -> Column:
    return form.bitwiseAND(F.lit(15)) > MOST_SLOTS


def _keyed_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, and for each window its word number ``at`` and its ``hash``: by its form, or by its own words if it is crowded with placeholders."""
    rows = docs.select("doc_id", canonical(F.col("doc")).alias("form"), F.lower("doc").alias("own"))
    rows = _hashed_windows(rows, ["form", "own"])
    chosen = F.zip_with("form", "own", lambda form, own: F.when(_crowded(form), own).otherwise(form))
    return rows.select("doc_id", F.posexplode(chosen).alias("at", "hash"))


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id, item, place, crowded, hashes``: every window of an item in each way a document may have it.

    Besides its form, that is the form with names left as they are, which a copy without capitals or all in capitals
    has, and its own words, by which windows with many placeholders are looked up.
    """
    ways = {"form": canonical(F.col("item")), "nameless": canonical(F.lower("item")), "own": F.lower("item")}
    rows = _hashed_windows(items.select("item_id", "item", *[text.alias(name) for name, text in ways.items()]), list(ways))
    rows = rows.select("item_id", "item", F.posexplode(F.arrays_zip(*ways)).alias("place", "window"))
    crowded = _crowded(F.col("window.form"))
    first = F.when(crowded, F.col("window.own")).otherwise(F.col("window.form"))
    return rows.select("item_id", "item", "place", crowded.alias("crowded"), F.array_distinct(F.array(first, "window.nameless", "window.own")).alias("hashes"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, also where ``use`` needs it for every word."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    """The words of a spaced text without the punctuation around them."""
    return F.split(F.regexp_replace(text, r"""(?<![^ ])["'(]++|["'),;:.?!]++(?![^ ])""", ""), " ")


def _firm(item: Column) -> Column:
    """The words of an item that are slots for certain: numbers, units, and names that also stand inside a sentence."""
    inside = F.regexp_replace(item, r"(?<![\p{L}0-9,;:] )(?<![^ ])\p{Lu}(?=\p{Ll})", "x")
    marked = F.filter(F.arrays_zip(_words(item).alias("own"), F.split(canonical(inside), " ").alias("form")), lambda w: w["form"].rlike(SLOT))
    return F.array_distinct(F.transform(marked, lambda w: w["own"]))


def _compared(runs: DataFrame) -> DataFrame:
    """Each run with ``n_windows``, the item's windows that the document has at that place; runs that fill equal slots differently go."""
    skipped = F.greatest(-F.col("word"), F.lit(0))  # words of the item before the document begins
    passage = F.array_join(F.slice(F.split("doc", " "), F.greatest("word", F.lit(0)) + 1, F.size(F.split("item", " "))), " ")
    runs = runs.withColumn("passage", passage)
    sides = {"own": _words(F.col("item")), "form": F.split("form", " ")}
    runs = runs.withColumns({name: F.slice(words, skipped + 1, F.size(words)) for name, words in sides.items()})
    runs = runs.withColumns({"other": _words(F.col("passage")), "other_form": F.split(canonical(F.col("passage")), " ")})
    runs = runs.withColumn("words", F.arrays_zip("own", "form", "other", "other_form"))

    slots = F.filter("words", lambda w: (w["form"] == w["other_form"]) & w["form"].rlike(SLOT))
    filled = F.transform(F.array_distinct(F.transform(slots, lambda w: F.struct(w["own"], w["other"]))), lambda w: w["own"])
    unequal = _bound(filled, lambda f: F.filter(f, lambda own: F.size(F.array_remove(f, own)) < F.size(f) - 1))
    runs = runs.withColumn("unequal", unequal).where(~F.arrays_overlap("unequal", "firm"))

    def marks(unequal: Column) -> Column:
        def alike(w: Column) -> Column:
            return (F.lower(w["own"]) == F.lower(w["other"])) | (w["form"] == w["other_form"]) & ~F.array_contains(unequal, w["own"])

        return F.transform("words", lambda w: F.when(alike(w), "1").otherwise("0"))

    same = F.array_join(_bound(F.col("unequal"), marks), "")
    return runs.withColumn("n_windows", F.regexp_count(same, F.lit(f"1(?=1{{{WINDOW - 1}}})")))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item in it: ``doc_id``, ``item_id``, ``n_windows``, ``share``, ``word``.

    ``n_windows`` of the item's windows line up in the document, which is ``share`` of them all,
    and the item would begin at its word number ``word``. Null and empty texts hold nothing.
    Items under eight words are too short to tell a leak by. Repeated rows count once.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), spaced(F.col(item_text_col)).alias("item")).distinct()
    known = _item_windows(items)
    sizes = known.groupBy("item_id", "item").agg(F.count("*").alias("item_windows"), F.count_if(~F.col("crowded")).alias("open_windows"))
    known = known.join(sizes, ["item_id", "item"]).select("item_id", "open_windows", "place", F.explode("hashes").alias("hash"))
    if known.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)

    docs = docs.select(F.col(id_col).alias("doc_id"), spaced(F.col(text_col)).alias("doc"))
    seen = _keyed_windows(docs)
    runs = seen.join(known, "hash").groupBy("doc_id", "item_id", (F.col("at") - F.col("place")).alias("word"))
    runs = runs.agg(F.count_distinct("place").alias("n_found"), F.first("open_windows").alias("open_windows"))
    # A refilled copy shows only in the windows that are looked up by their form.
    runs = runs.where((F.col("n_found") >= ENOUGH_WINDOWS) | (F.col("n_found") >= F.col("open_windows") * ENOUGH_SHARE))

    runs = runs.join(sizes.withColumns({"form": canonical(F.col("item")), "firm": _firm(F.col("item"))}).drop("open_windows"), "item_id").join(docs, "doc_id")
    found = _compared(runs).where((F.col("n_windows") >= ENOUGH_WINDOWS) | (F.col("n_windows") >= F.col("item_windows") * ENOUGH_SHARE))
    found = found.select("doc_id", "item_id", "n_windows", (F.col("n_windows") / F.col("item_windows")).alias("share"), "word")
    best = F.max_by(F.struct("n_windows", "share", "word"), F.struct("n_windows", -F.col("word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
