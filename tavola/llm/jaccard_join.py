"""Near-duplicate groups by exact Jaccard similarity of word shingles.

Each text's shingle set is put into one global order and cut into blocks by
position in that order. Two sets that may link differ in fewer shingles than
they have blocks, so at least one whole block is the same in both; an index of
block contents finds all sets that may link and skips everything else unseen.

The sets found are then listed under their rarest shingles. Each list is cut into
blocks of sets of similar size that hold the shingle at a similar position: size
and position bound how much two sets can share, and a block that cannot reach the
similarity is skipped whole. Lists can be as long as a group of copies. They are
not expanded into pairs: the list's most typical set is compared with the others,
and a set that links to it takes over its group. Blocks that lie in the asking
set's group already are skipped too, and only lists that still hold several
groups are read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tavola.llm.byte_text import TokenHasher, byte_classes, mix, shingle_hashes, text_pieces, tokens
from tavola.llm.components import connected_components
from tavola.sources.tables import scratch_for

#: White space splits words; everything else belongs to them.
CLASSES = byte_classes(b" \t\n\x0b\x0c\r", rest=1)

#: Places of the table that tells rare shingles from frequent ones.
COUNT_PLACES = 1 << 18
#: Bits of a set's sketch; with fewer, more pairs of large sets are compared in vain.
SKETCH_BITS = 1 << 11
#: Bits of the table that picks the texts to read again; more texts only let others through.
WANTED_BITS = 1 << 24


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than ``width`` are one shingle together."""
    if len(words) >= width:
        return np.unique(shingle_hashes(words, width))
    return shingle_hashes(words, len(words)) + np.uint64(len(words)) if len(words) else words


def _sets(texts: pa.Array, hasher: TokenHasher, width: int) -> Iterator[np.ndarray]:
    for _, data, bounds in text_pieces(texts):
        starts, ends, first = tokens(data, bounds, CLASSES)
        words = hasher.spans(hasher.sums(data), starts, ends)
        for low, high in zip(first[:-1], first[1:], strict=True):
            yield shingle_set(words[low:high], width)


def _lists(values: list[np.ndarray]) -> pa.Array:
    """Arrays of unsigned hashes as a column of long lists."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set's blocks.

    Sizes fall into bands; linked sets lie in the same or neighbouring ones, so
    each set is indexed in two. In a band no linked pair differs in ``spread``
    shingles or more, hence so many blocks. Empty blocks are alike in unrelated
    sets; a set with more filled blocks than it can differ in shares a filled
    one with every set it links to, and leaves the empty ones out. Sets too
    small to differ at all have no keys.
    """
    ratio = 100 / percent * 1.001
    differing = (100 - percent) / (100 + percent)
    band = int(math.log(len(shingles)) / math.log(ratio))
    keys = []
    for number in (band, band + 1):
        largest = ratio ** (number + 1)
        spread = int(2 * largest * differing) + 1
        if spread < 2:
            continue
        spread += int(spread * 4 * math.exp(-0.5 / differing))  # to make up for the blocks that chance leaves empty
        edges = (np.arange(1, spread, dtype=np.float64) * (2.0**64 / spread)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        inside = total[cuts[1:]] - total[cuts[:-1]]
        place = np.uint64(number << 32) + np.arange(spread, dtype=np.uint64)
        filled = cuts[1:] > cuts[:-1]
        if np.count_nonzero(filled) <= (len(shingles) + largest) * differing:
            filled[:] = True
        keys.append(mix(inside ^ mix(place + np.uint64(1)))[filled])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` places, whether an odd number of the set's shingles falls there."""
    odd = np.bincount((mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def content_of(shingles: np.ndarray) -> int | None:
    """A number that equal sets share; None for the empty set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) if len(shingles) else None


def set_signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per document: (doc_id, print, n_shingles, content).

    ``print`` tells rows apart by id and text. Equal sets have equal ``content``, empty ones NULL.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            found = [(len(s), content_of(s)) for s in _sets(batch.column("text"), hasher, width)]
            sizes, contents = (pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("print"), sizes, contents], names=["doc_id", "print", "n_shingles", "content"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("print"), "text")
    return texts.mapInArrow(signed, f"doc_id {kind}, print long, n_shingles long, content long")


def block_index(documents: DataFrame, percent: int, width: int) -> DataFrame:
    """The sets under their blocks: (content, key). Of equal sets met in one task, one is listed."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, met = TokenHasher(), {None}
        for batch in batches:
            contents, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for shingles in _sets(batch.column("text"), hasher, width):
                content = content_of(shingles)
                if content not in met:
                    met.add(content)
                    keys.append(block_keys(shingles, percent))
                    contents.append(np.full(len(keys[-1]), content))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(contents)), pa.array(np.concatenate(keys).view(np.int64))], names=["content", "key"])

    return documents.select("text").mapInArrow(listed, "content long, key long")


def sets_to_compare(documents: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``content`` of every set that has a whole block in common with another one."""
    index = block_index(documents, percent, width).repartition("key")
    shared = index.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high").select("key")
    return index.join(shared, "key").select("content").distinct()


def shingle_lists(documents: DataFrame, signed: DataFrame, close: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of ``close`` contents and their sketches: (content, size, shingles, sketch).

    One text of each content is read again. A bit table of fixed size picks them
    within the scan, so the other texts are neither cut into words nor shuffled.
    A few sets more may get through, and one that repeated rows hold may come
    once from each task.
    """
    chosen = signed.join(close, "content").groupBy("content").agg(F.min("print").alias("print"))
    slot = F.pmod("print", F.lit(WANTED_BITS))
    bits = F.expr(f"bit_or(shiftleft(1L, cast(pmod(print, {WANTED_BITS}) % 64 as int)))").alias("bits")
    held = chosen.groupBy(F.floor(slot / 64).cast("int").alias("at")).agg(bits).toArrow()
    wanted = np.zeros(WANTED_BITS // 64, np.int64)
    wanted[held["at"].to_numpy()] = held["bits"].to_numpy()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, met = TokenHasher(), {None}
        for batch in batches:
            slots = batch.column("print").to_numpy() % WANTED_BITS
            texts = batch.column("text").filter(pa.array((wanted[slots // 64] >> (slots % 64)) & 1 == 1))
            found = {content_of(s): s for s in _sets(texts, hasher, width)}
            new = [content for content in found if content not in met]
            met.update(new)
            sizes, lists, sketches = pa.array([len(found[c]) for c in new], pa.int64()), _lists([found[c] for c in new]), _lists([sketch_of(found[c]) for c in new])
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), sizes, lists, sketches], names=["content", "size", "shingles", "sketch"])

    return documents.select(F.xxhash64("doc_id", "text").alias("print"), "text").mapInArrow(listed, "content long, size long, shingles array<long>, sketch array<long>")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, enough that linked sets share one: (key, content, size, position, block).

    How rare a shingle is comes from a table of counts of fixed size in which
    shingles share places. Any order finds all links; a good one keeps lists short.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(100.1 / percent))
    block = (band * 64 + F.floor(F.log2(F.col("position") + 1.0))).cast("int")
    place = F.expr(f"pmod(key, {COUNT_PLACES})").cast("int").alias("place")
    met = sets.select(F.explode("shingles").alias("key")).groupBy(place).agg(F.count("*").alias("times")).toPandas()
    times = np.zeros(COUNT_PLACES, np.int64)
    times[met["place"]] = met["times"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shingles")
            found = [np.zeros(0, np.int64)]
            about = [np.zeros((0, 3), np.int64)]
            for content, low, high in zip(batch.column("content").to_pylist(), column.offsets[:-1], column.offsets[1:], strict=True):
                shingles = column.values[low.as_py() : high.as_py()].to_numpy()
                size = len(shingles)
                first = np.lexsort((shingles, times[shingles % COUNT_PLACES]))[: size - -(-size * percent // 100) + 1]
                found.append(shingles[first])
                about.append(np.stack([np.full(len(first), content), np.full(len(first), size), np.arange(len(first))], axis=1))
            columns = [np.concatenate(found), *np.concatenate(about).T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "content", "size", "position"])

    return sets.select("content", "shingles").mapInArrow(listed, "key long, content long, size long, position long").withColumn("block", block)


def pairs_within_reach(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, group) without those whose sketches differ in more bits than linked sets do in shingles.

    A shingle that only one set holds changes one bit at most, so no link is lost,
    and few other pairs have their whole sets fetched.
    """

    def side(name: str) -> DataFrame:
        return sets.select(F.col("content").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    bits = F.zip_with("sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    near = (100 + percent) * differing <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b", "group").distinct()


def sets_alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b, group) whose sets are similar enough.

    ``pairs`` is a written table, so Spark knows its size: few pairs are sent to
    the sets, and only the sets of pairs are shuffled.
    """
    left = pairs.join(sets.select(F.col("content").alias("a"), F.col("shingles").alias("left")), "a")
    right = pairs.join(sets.select(F.col("content").alias("b"), F.col("shingles").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return left.join(right, ["a", "b", "group"]).where(100 * common >= percent * union).select("a", "b", "group").distinct()


def _pairs_to_compare(placed: DataFrame, compared: int, until: int, percent: int) -> DataFrame:
    """Pairs of each list's sets with those of rank ``compared`` + 1 to ``until``: (a, b, group), the latter being b's.

    Pairs that their blocks rule out are left out.
    """
    hub = {c: F.col(f"hub_{c}") for c in ("content", "component", "size", "position", "weight")}
    rank = F.row_number().over(W.partitionBy("key").orderBy(F.desc("weight"), "content"))
    hubs = placed.withColumn("rank", rank).where((F.col("rank") <= until) & (F.col("rank") > compared))
    hubs = hubs.select("key", *(F.col(c).alias(f"hub_{c}") for c in hub))

    def can_link(smallest, largest, position):
        shareable = F.least(largest - position, hub["size"] - hub["position"])
        return (100 + percent) * shareable >= percent * (smallest + hub["size"])

    blocks = placed.groupBy("key", "block").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), F.min("position").alias("first"),
        F.min("component").alias("one"), F.max("component").alias("other"),
    )
    elsewhere = (F.col("one") != hub["component"]) | (F.col("other") != hub["component"])
    asked = hubs.join(blocks, "key").where(elsewhere & can_link(F.col("smallest"), F.col("largest"), F.col("first"))).select("key", "block", *hub.values())
    later = (F.col("weight") < hub["weight"]) | ((F.col("weight") == hub["weight"]) & (F.col("content") > hub["content"]))
    apart = later & (F.col("component") != hub["component"])
    near = can_link(F.col("size"), F.col("size"), F.col("position"))
    return placed.join(asked, ["key", "block"]).where(apart & near).select(F.col("content").alias("a"), hub["content"].alias("b"), hub["component"].alias("group")).distinct()


def links_between(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the listed sets, enough to connect all that link."""
    store = scratch_for(lists.sparkSession, "near-duplicates")
    # The set with the most and the longest lists is the most typical of its group.
    length = lists.groupBy("key").agg(F.count("*").alias("many"))
    weight = lists.join(length, "key").groupBy("content").agg(F.sum("many").alias("weight"))
    placed = store.write("open", lists.join(weight, "content").withColumn("component", F.col("content")))

    # A list whose sets are all in one group, or all compared, stays so: each round goes on with the others.
    links, compared, until = placed.select(F.col("content").alias("a"), F.col("content").alias("b")).limit(0), 0, 1
    while not placed.isEmpty():
        pairs = store.write("pairs", _pairs_to_compare(placed, compared, until, percent))
        pairs = store.write("pairs-within-reach", pairs_within_reach(pairs, sets, percent))
        found = store.write(f"links-{compared}", sets_alike(pairs, sets, percent))
        links = links.unionByName(found.select("a", "b"))
        # Links lead to sets that come earlier in every list, so groups are never swapped.
        joined = found.groupBy(F.col("a").alias("content")).agg(F.min("group").alias("group"))
        placed = placed.join(joined, "content", "left").withColumn("component", F.coalesce("group", "component")).drop("group")
        compared, until = until, until * 32
        split = placed.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("many"))
        open_keys = split.where((F.col("one") != F.col("other")) & (F.col("many") > compared + 1)).select("key")
        placed = store.write("open", placed.join(open_keys, "key", "left_semi"))
    store.drop("open", "pairs", "pairs-within-reach")
    return links


def near_duplicate_groups(documents: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """Each document's group of near duplicates: (doc_id, n_shingles, component_id).

    Words are runs of non-blank characters, A-Z lower-cased; a set holds the
    distinct shingles of ``width`` words. Two documents link when their common
    shingles are at least ``percent`` of all of theirs; ``component_id`` is the
    smallest doc_id reachable over links. NULL and blank texts link to nothing.
    Repeated rows are kept, and form one group.
    """
    store = scratch_for(documents.sparkSession, "near-duplicates")
    signed = store.write("signatures", set_signatures(documents, width))
    close = store.write("close", sets_to_compare(documents, percent, width))
    sets = store.write("sets", shingle_lists(documents, signed, close, width))
    # Both readers of the lists take all columns, so that the sets are listed and shuffled once.
    listed = rarest_shingles(sets, percent).repartition("key")
    entry = F.struct("content", "size", "position", "block")
    several = listed.groupBy("key").agg(F.min(entry).alias("low"), F.max(entry).alias("high")).where("low < high").select("key")
    lists = store.write("lists", listed.join(several, "key"))
    groups = connected_components(links_between(lists, sets, percent)).withColumnRenamed("node", "content")
    store.drop("close", "sets", "lists")

    whole = signed.select("doc_id", "n_shingles", "content")
    first = whole.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    placed = first.join(groups, "content", "left").withColumn("component", F.coalesce("component", "content"))
    leaders = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    leaders = placed.join(leaders, "component").select("content", "component_id")
    return whole.join(leaders, "content", "left").select("doc_id", "n_shingles", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
