"""Documents that contain benchmark items, also with other numbers, names or units.

Texts are reduced to templates: words in lower case, with numbers, names and
units replaced by a placeholder of their type.  Windows of five template words
are joined by hash.  Where a window has placeholders, what fills them must
correspond: one value of the item always stands for the same value of the
document, and the other way round.  Windows are also joined by their plain words
in lower case, which need nothing else.

A window of placeholders alone fits any list of numbers, so it is joined only by
what fills it.  It counts only for items that mostly consist of such windows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

WINDOW_WORDS = 5
#: Share of an item's windows that a document must hold.
SIMILARITY = 0.8
#: Item windows up to which they are sent to every executor: 32 MB of them.
BROADCAST_WINDOWS = 1_000_000
#: Documents that are likely to hold an item, up to which their ids are sent to every executor.
BROADCAST_IDS = 2_000_000

#: Placeholders.  Numbers in templates are all 0, and the signs count as letters.
NAME, NUMBER, UNIT = "¤", "0", "°"
SLOTS = (NAME, NUMBER, UNIT, NUMBER + UNIT)
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres "
    "liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()
#: ASCII, Latin and general punctuation, and white space.
_BREAKS = r"[\x00-/:-@\[-`{-£¥-©«-¯±-´¶-¸»¿\u2000-\u206f\u3000-\u303f]+"


def _marked(text: Column) -> Column:
    """The text in lower case, with a mark before each name: a capitalised word.
    At the start of a sentence other words have capitals too; taken for names,
    they stand for themselves."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}{UNIT}])", NAME))


def _words(marked: Column) -> Column:
    return F.array_remove(F.split(marked, _BREAKS), "")


def _values(text: Column) -> Column:
    """The words that the template's words stand for, one for each."""
    plain = F.regexp_replace(_marked(text), rf"{NAME}(?=\p{{L}})", "")
    return _words(F.regexp_replace(plain, r"([0-9])[.,](?=[0-9])", "$1"))


def _template(text: Column) -> Column:
    names = F.regexp_replace(_marked(text), rf"{NAME}\p{{L}}+", NAME)
    numbers = F.regexp_replace(names, r"[0-9]+(?:[.,][0-9]+)*", NUMBER)
    return _words(F.regexp_replace(numbers, rf"({NUMBER} ?)(?:{'|'.join(UNITS)})(?!\p{{L}})", f"$1{UNIT}"))


def _is_slot(word: Column) -> Column:
    return word.isin(*SLOTS)


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """(key, at, own, bare, window, plain) for each window of five words, once as
    a template and once with its plain words, if they differ; at counts from 0, and
    own is the template's window.  Bare ones, of placeholders alone, come with
    their plain words only."""
    hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    words = texts.select(key, hashes(_template(F.col("text"))).alias("t0"), hashes(_values(F.col("text"))).alias("v0"))
    # The words beside their successors, so that each row of the zipped arrays is a window.
    later = [F.slice(f"{c}0", k + 1, F.greatest(F.size(f"{c}0") - k, F.lit(0))).alias(f"{c}{k}") for c in "tv" for k in range(1, WINDOW_WORDS)]
    zipped = words.select(key, "t0", "v0", *later).select(key, F.arrays_zip(*[f"{c}{k}" for c in "tv" for k in range(WINDOW_WORDS)]).alias("z"))
    # The outer form, as the plain one adds a filter that works the template out again, once for each array.
    rows = zipped.select(key, F.posexplode_outer("z").alias("at", "w")).filter(F.col(f"w.t{WINDOW_WORDS - 1}").isNotNull())
    template, value = [F.xxhash64(*[f"w.{c}{k}" for k in range(WINDOW_WORDS)]) for c in "tv"]
    slots = [F.xxhash64(F.lit(s)) for s in SLOTS]
    bare = reduce(and_, [F.col(f"w.t{k}").isin(*slots) for k in range(WINDOW_WORDS)])
    form = lambda window, plain: F.struct(window.alias("window"), F.lit(plain).alias("plain"))
    both = rows.select(key, "at", F.when(bare, value).otherwise(template).alias("own"), value.alias("value"), bare.alias("bare"))
    forms = F.when(F.col("own") == F.col("value"), F.array(form(F.col("own"), True))).otherwise(F.array(form(F.col("own"), False), form(F.col("value"), True)))
    return both.select(key, "at", "own", "bare", F.explode(forms).alias("f")).select(key, "at", "own", "bare", "f.*")


def _item_windows(items: DataFrame) -> DataFrame:
    """The windows that count for each item."""
    windows = cut_lineage(_windows(items, "item_id").withColumnRenamed("at", "item_at"))
    # Each place has one plain window.
    mostly = F.count_if(F.col("plain") & F.col("bare")) * 2 > F.count_if("plain")
    kinds = windows.groupBy("item_id").agg(mostly.alias("mostly_bare"))
    return cut_lineage(windows.join(kinds, "item_id").filter("mostly_bare OR NOT bare").drop("mostly_bare", "bare"))


def _having(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of ``ids``.  The ids are moved, not the texts, unless they are very many."""
    ids = cut_lineage(ids.select("doc_id").distinct())
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _crossed_slots(matches: DataFrame, documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, shift, crossed): the item's places whose values don't
    correspond, for alignments that have any.

    Only documents with a match that needs its placeholders are read.
    """
    both = F.struct(_values(F.col("text")).alias("w"), _template(F.col("text")).alias("t"))
    where = ["doc_id", "item_id", "shift"]
    wanted = matches.filter("NOT plain").groupBy(*where).agg(F.collect_set("item_at").alias("ats")).join(items.select("item_id", both.alias("i")), "item_id")
    found = _having(documents, matches.filter("NOT plain")).select("doc_id", both.alias("d")).join(wanted, "doc_id")
    places = F.array_distinct(F.flatten(F.transform("ats", lambda at: F.sequence(at, at + WINDOW_WORDS - 1))))
    pairs = cut_lineage(
        found.select(*where, "i", "d", F.explode(places).alias("at"))
        .filter(_is_slot(F.get("i.t", F.col("at"))))
        .select(*where, "at", F.get("i.w", F.col("at")).alias("theirs"), F.get("d.w", F.col("at") + F.col("shift")).alias("ours"))
        .distinct()
    )
    split = []
    for side, other in (("theirs", "ours"), ("ours", "theirs")):
        several = pairs.groupBy(*where, side).agg(F.min(other).alias("a"), F.max(other).alias("b")).filter("a != b")
        split.append(pairs.join(several.select(*where, side), [*where, side], "left_semi").select(*where, "at"))
    return split[0].unionByName(split[1]).groupBy(*where).agg(F.collect_set("at").alias("crossed"))


def contaminated_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity) for each document that holds a benchmark item.

    ``similarity`` is the share of the item's windows of five template words
    that the document has, 0.8 or more.  A window counts if its plain words are
    there, in any case, or if its numbers, names and units correspond to those of
    the document.  Windows of numbers, names and units alone must be the same, and
    are left out unless they are most of the item's.

    Items of fewer than five words, and null or empty texts on either side,
    match nothing.  Rows of ``items`` that repeat an item_id count as one
    item.  Documents without a doc_id are not judged.  Rows that repeat a
    document give one row.  Other columns are ignored.
    """
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    theirs = _item_windows(items)
    totals = theirs.groupBy("item_id").agg(F.count_distinct("own").alias("n"))
    known = F.broadcast(theirs) if theirs.count() <= BROADCAST_WINDOWS else theirs
    ours = _windows(documents.filter("doc_id IS NOT NULL"), "doc_id").select("doc_id", "at", "window", F.col("plain").alias("ours_plain"))
    plain, shift = F.col("plain") & F.col("ours_plain"), F.col("at") - F.col("item_at")
    matches = ours.join(known, "window").select("doc_id", "item_id", "own", "item_at", shift.alias("shift"), plain.alias("plain"))
    matches = cut_lineage(matches)
    enough = F.col("found") >= SIMILARITY * F.col("n")
    held = matches.groupBy("doc_id", "item_id").agg(F.count_distinct("own").alias("found")).join(totals, "item_id").filter(enough)
    likely = cut_lineage(matches.join(held.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi"))
    crossed = _crossed_slots(likely, documents, items)
    covers = F.exists("crossed", lambda at: at.between(F.col("item_at"), F.col("item_at") + WINDOW_WORDS - 1))
    straight = likely.join(crossed, ["doc_id", "item_id", "shift"], "left").filter(F.col("plain") | F.col("crossed").isNull() | ~covers)
    return (
        straight.groupBy("doc_id", "item_id")
        .agg(F.count_distinct("own").alias("found"))
        .join(totals, "item_id")
        .filter(enough)
        .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("similarity"))
    )


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; see
    ``contaminated_documents``."""
    held = cut_lineage(contaminated_documents(documents, items).select("doc_id").distinct())
    return documents.join(held, "doc_id", "left_anti")
