"""Finding benchmark passages in training documents with a positional index.

The index lists where training texts hold the two rarest words of each benchmark
passage. A passage is looked up by its rarest word; that list is intersected with
the list of the next rarest one, each moved by the word's offset in the passage.
Where both meet, the words around the rarest one, which its posting holds, tell
whether the passage stands there word for word, or with its words near each other
in another order. So frequent words are never listed unless a passage has no
others. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import store_for

#: Words of one looked-up window.
WINDOW_WORDS = 10
#: Bits of the filter that picks words to index; more indexed words only let more others through.
FILTER_BITS = 1 << 20
#: Positions of a text are intersected in stretches of so many.
STRETCH = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased. NULL has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def word_filter(words: DataFrame):
    """A test for membership in ``words`` (one column, ``word``) that may also pass a few others.

    Returns a function of a word column. What is fetched and sent out is a bit
    table of fixed size, whatever the number of words.
    """
    slots = words.select(F.pmod(F.hash("word"), F.lit(FILTER_BITS)).alias("slot"))
    bits = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
    table = [0] * (FILTER_BITS // 64)
    for row in bits.collect():
        table[row["at"]] = row["bits"]
    held = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")

    def passes(word: Column) -> Column:
        place = F.pmod(F.hash(word), F.lit(FILTER_BITS))
        return F.getbit(F.get(held, (place / 64).cast("int")), place % 64) == 1

    return passes


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of consecutive item words: (window, items), with the ids of the items that hold each.

    An item of fewer words than ``width``, but not none, is one window. Items
    without an id have windows too, but are not listed.
    """
    split = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = split.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, F.lit(width)))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def with_rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the two words of each window that the documents hold least often: (…, word, offset, next_word, next_offset).

    A window of one word has it twice. Windows with a word that no document
    holds are dropped: they occur nowhere.
    """
    placed = windows.select("window", F.posexplode("window").alias("offset", "word"))
    asked = placed.select("word").distinct()
    passes = word_filter(asked)
    met = documents.select(F.explode(F.filter(words_of(F.col("text")), passes)).alias("word")).groupBy("word").agg(F.count("*").alias("times"))
    counted = placed.join(asked.join(met, "word"), "word", "left")
    rare = F.sort_array(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "word", "offset")))
    chosen = counted.groupBy("window").agg(rare.alias("rare")).where(F.col("rare")[0]["times"] > 0)
    first, following = F.col("rare")[0], F.coalesce(F.get("rare", F.lit(1)), F.get("rare", F.lit(0)))
    return windows.join(chosen, "window").select(
        "window", "items", first["word"].alias("word"), first["offset"].alias("offset"), following["word"].alias("next_word"), following["offset"].alias("next_offset")
    )


def index_documents(documents: DataFrame, windows: DataFrame, reach: int = WINDOW_WORDS - 1) -> DataFrame:
    """Postings of the windows' rarest words, held per document: (doc_id, print, n_words, postings, next_postings).

    A posting has the word and its position. Those of the rarest words also hold
    the words up to ``reach`` before and after, and how many of them come before.
    ``print`` tells apart texts under one id.
    """
    is_first, is_next = word_filter(windows.select("word")), word_filter(windows.select(F.col("next_word").alias("word")))
    split = documents.select("doc_id", F.xxhash64("text").alias("print"), words_of(F.col("text")).alias("words"))

    def places(passes):
        return F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: passes(F.get("words", at)))

    def posting(at: Column) -> Column:
        before = F.least(at, F.lit(reach))
        around = F.slice("words", at - before + 1, before + reach + 1)
        return F.struct(F.get("words", at).alias("word"), at.alias("position"), before.alias("before"), around.alias("around"))

    postings = F.when(F.size("words") > 0, F.transform(places(is_first), posting))
    # Only texts with a passage's rarest word are ever asked for the next one.
    following = F.transform(places(is_next), lambda at: F.struct(F.get("words", at).alias("word"), at.alias("position")))
    listed = split.select("doc_id", "print", "words", F.size("words").cast("long").alias("n_words"), postings.alias("postings"))
    return listed.select("doc_id", "print", "n_words", "postings", F.when(F.size("postings") > 0, following).alias("next_postings"))


def intersect_lists(index: DataFrame, windows: DataFrame, reach: int = WINDOW_WORDS - 1) -> DataFrame:
    """Places where a window's two rarest words stand within ``reach`` of each other.

    Columns: doc_id, print, position, before and around of the rarest word's
    posting, those of its window, and ``in_step``: whether the words are as far
    apart as in the window.
    """
    # Both lists are cut into stretches, so a text that repeats a word is not compared with itself as a whole.
    position = F.col("position")
    ends = F.array_distinct(F.array(F.floor((position - reach) / STRETCH), F.floor((position + reach) / STRETCH)))
    first = index.select("doc_id", "print", F.explode("postings").alias("at")).select("doc_id", "print", "at.*").join(windows, "word")
    first = first.withColumn("stretch", F.explode(ends))
    following = index.select(F.col("doc_id").alias("next_id"), "print", F.explode("next_postings").alias("at"))
    following = following.select("next_id", "print", F.col("at.word").alias("next_word"), F.col("at.position").alias("next_position"))
    following = following.groupBy("next_id", "print", "next_word", F.floor(F.col("next_position") / STRETCH).alias("stretch")).agg(F.collect_set("next_position").alias("places"))
    same = F.col("doc_id").eqNullSafe(F.col("next_id"))
    keys = ["print", "next_word", "stretch"]
    met = first.alias("a").join(following.alias("b"), [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [same]).select("a.*", "places")
    step = position - F.col("offset") + F.col("next_offset")
    near = F.exists("places", lambda at: F.abs(at - position) <= reach)
    return met.where(near).withColumn("in_step", F.array_contains("places", step)).drop("places", "stretch")


def find_windows(index: DataFrame, windows: DataFrame, reach: int = WINDOW_WORDS - 1) -> DataFrame:
    """Occurrences of windows: (doc_id, print, start, length, items, is_exact).

    Exact ones have the window's words in a row. In the others all of them stand
    within ``reach`` of the rarest one, in any order; such an occurrence goes from
    the first to the last of them.
    """
    met = intersect_lists(index, windows, reach)
    length = F.size("window")
    in_place = F.slice("around", F.greatest(F.col("before") - F.col("offset") + 1, F.lit(1)), length) == F.col("window")
    checked = met.withColumn("is_exact", F.col("in_step") & (F.col("offset") <= F.col("before")) & in_place)
    offsets = F.sequence(F.lit(0), F.size("around") - 1)
    held = F.filter(offsets, lambda at: F.array_contains("window", F.get("around", at)))
    near = checked.where(F.col("is_exact") | (F.size(F.array_except("window", "around")) == 0)).withColumn("held", F.when(~F.col("is_exact"), held))
    start = F.when(F.col("is_exact"), F.col("position") - F.col("offset")).otherwise(F.col("position") - F.col("before") + F.array_min("held"))
    extent = F.when(F.col("is_exact"), length).otherwise(F.array_max("held") - F.array_min("held") + 1)
    return near.select("doc_id", "print", start.alias("start"), extent.alias("length"), "items", "is_exact")


def contaminated_documents(documents: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text: (doc_id, n_words, n_hit, n_items, items, contaminated, longest, n_near, near_items).

    ``n_hit`` counts document words inside any exact occurrence of a window, ``items``
    are the ids of the items with such windows, ``longest`` is the length of the
    longest one: less than ``width`` if only shorter items were found. ``n_near`` and
    ``near_items`` also count windows whose words stand near each other in another
    order. Every document gets a row, repeated rows one each; NULL and empty texts
    have no words and no hits. Without items nothing is hit.
    """
    store = store_for(documents.sparkSession, "decontamination")
    windows = store.write("windows", with_rarest_words(item_windows(items, width), documents))
    index = store.write("postings", index_documents(documents, windows, width - 1))
    found = find_windows(index, windows, width - 1)

    def n_covered(places: str) -> Column:
        covered = F.flatten(F.transform(places, lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
        return F.size(F.array_distinct(covered)).cast("long")

    place, is_exact = F.struct("start", "length"), F.col("is_exact")
    hits = (
        found.groupBy("doc_id", "print")
        .agg(
            F.collect_set(F.when(is_exact, place)).alias("places"), F.flatten(F.collect_set(F.when(is_exact, F.col("items")))).alias("items"),
            F.collect_set(place).alias("near_places"), F.flatten(F.collect_set("items")).alias("near_items"),
        )
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("print").alias("hit_print"),
            n_covered("places").alias("n_hit"),
            F.array_distinct("items").alias("items"),
            F.array_max("places.length").alias("longest"),
            n_covered("near_places").alias("n_near"),
            F.array_distinct("near_items").alias("near_items"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("print") == F.col("hit_print"))
    none = F.array().cast(items.select(F.array("item_id")).schema[0].dataType)
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("n_hit", "longest", "n_near")}
    every = index.select("doc_id", "print", "n_words").join(hits, same, "left").withColumns({**counts, **{c: F.coalesce(c, none) for c in ("items", "near_items")}})
    return every.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated"), "longest", "n_near", "near_items"
    )


def id_digest(ids: Column) -> Column:
    """SHA-256, in lowercase hex, of ids sorted as strings and joined by commas."""
    return F.sha2(F.concat_ws(",", F.array_sort(ids.cast("array<string>"))), 256)
