"""Passages that several documents share, with a sparse suffix array.

Of all suffixes of a text only those are retained that start at a minimiser: the
position whose few next words hash lowest within a sliding window. The same
passage selects the same positions wherever it stands. Suffixes whose first
words occur in several documents are sorted twice: by the words that follow and
by the words that come before. The nearest suffix of another document in the
first order has the longest match to the right, in the second to the left.

With ``least`` words asked for and windows of ``window`` positions, every shared
passage of ``least`` words or more is found, and nothing shorter than
``least - window + 1`` words is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.byte_text import TokenHasher, byte_classes, mix, shingle_hashes, text_pieces, tokens
from tavola.sources.tables import scratch_for

LEAST_WORDS = 50
WINDOW = 21
#: Words whose hash decides which positions are retained.
ANCHOR_WORDS = 4

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}

#: Words are runs of letters, digits and non-ASCII bytes; case and marks do not count.
CLASSES = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()), rest=1)


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the lowest hash in each run of ``window`` positions; the last one among equals."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], window)
    return np.unique(len(hashes) - 1 - (np.arange(len(views)) + views.argmin(axis=1)))


def _words(batch: pa.RecordBatch, hasher: TokenHasher) -> Iterator[np.ndarray]:
    for _, data, bounds in text_pieces(batch.column("text")):
        starts, ends, first = tokens(data, bounds, CLASSES)
        hashes = hasher.spans(hasher.sums(data), starts, ends)
        for low, high in zip(first[:-1], first[1:], strict=True):
            yield hashes[low:high]


def retained_suffixes(documents: DataFrame, head: int, window: int) -> DataFrame:
    """Retained suffixes: (head, doc_id, print, at), ``head`` being a hash of the suffix's first words."""

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            keys, rows, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, words in enumerate(_words(batch, hasher)):
                heads = shingle_hashes(words, head)
                at = minimisers(shingle_hashes(words, ANCHOR_WORDS)[: len(heads)], min(window, max(len(heads), 1)))
                # Where words repeat over and over, one suffix in each stretch of a window speaks for its equals.
                at = at[np.unique(heads[at] ^ mix((at // window).astype(np.uint64)), return_index=True)[1]]
                keys.append(heads[at])
                places.append(at)
                rows.append(np.full(len(at), row))
            ids, prints = (batch.column(k).take(pa.array(np.concatenate(rows))) for k in ("doc_id", "print"))
            columns = [pa.array(np.concatenate(keys).view(np.int64)), ids, prints, pa.array(np.concatenate(places).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["head", "doc_id", "print", "at"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "print", "text").mapInArrow(selected, f"head long, doc_id {kind}, print int, at int")


def _surroundings(texts: DataFrame, head: int, reach: int) -> DataFrame:
    """Each retained place with 32-bit hashes of the words before it (nearest first) and after its head."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            lists = batch.column("places")
            rows, places, heads, before, after = [], [], [], [], []
            for row, (words, wanted) in enumerate(zip(_words(batch, hasher), lists, strict=True)):
                short = (words >> np.uint64(32)).astype(np.uint32)
                for place in wanted.as_py():
                    at = place["at"]
                    rows.append(row)
                    places.append(at)
                    heads.append(place["head"])
                    before.append(short[max(0, at - reach) : at][::-1].tobytes())
                    after.append(short[at + head : at + head + reach].tobytes())
            ids, prints = (batch.column(k).take(pa.array(rows, pa.int64())) for k in ("doc_id", "print"))
            columns = [pa.array(heads, pa.int64()), pa.array(after, pa.binary()), pa.array(before, pa.binary()), ids, prints, pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["head", "after", "before", "doc_id", "print", "at"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"head long, after binary, before binary, doc_id {kind}, print int, at int")


def _shared_with_previous(words: list[bytes], reach: int) -> np.ndarray:
    """How many 4-byte entries each string has in common, from the start, with the one before it; ``reach`` for the first."""
    filled = np.arange(reach) < np.array([len(w) // 4 for w in words])[:, None]
    entries = np.zeros(filled.shape, np.uint32)
    entries[filled] = np.frombuffer(b"".join(words), np.uint32)
    differs = np.ones((len(words), reach + 1), bool)
    differs[1:, :reach] = (entries[1:] != entries[:-1]) | ~filled[1:] | ~filled[:-1]
    differs[0, :reach] = False
    return differs.argmax(axis=1)


def _changes(rows: pa.RecordBatch, names: tuple[str, ...]) -> np.ndarray:
    """Whether a row differs from the one before it in one of the columns."""
    changed = np.zeros(rows.num_rows, bool)
    for name in names:
        column = rows.column(name)
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return changed


def _neighbours(rows: pa.RecordBatch, reach: int) -> tuple[np.ndarray, list[tuple[bool, np.ndarray, np.ndarray]]]:
    """Compare sorted suffixes with the nearest ones of other documents, earlier and later.

    Returns where each run of one document starts, and per direction (later,
    common, other): how many words match, -1 without the same head, and the other
    row's place. Outside of ``rows`` that place is -1 or their number, and
    ``common`` is what the run itself allows.
    """
    heads = _changes(rows, ("after", "head"))
    begins = heads | _changes(rows, ("doc_id",))
    begins[0] = True
    starts, run = np.flatnonzero(begins), np.cumsum(begins) - 1
    # In sorted order a match is as long as the shortest one between the neighbours on the way.
    step = np.where(heads, -1, rows.column("shared").to_numpy())
    apart = (reach + 2) * run
    earlier = np.minimum.accumulate(step - apart) + apart
    later = np.minimum.accumulate((np.append(step[1:], reach) + apart)[::-1])[::-1] - apart
    return starts, [(False, earlier, starts[run] - 1), (True, later, np.append(starts, len(run))[run + 1])]


def repeated_passages(documents: DataFrame, least: int = LEAST_WORDS, window: int = WINDOW) -> DataFrame:
    """Documents with passages that other documents hold too: (doc_id, n_words, passages, other_ids, passage_ids).

    ``passages`` are (start, stop) in words, in order and apart from each other;
    ``n_words`` is their total length; ``other_ids`` holds, per document, one
    document for each stretch that was matched. ``passage_ids`` are classes of shared
    stretches: documents that share a passage of ``least`` words have a class in
    common, so the rows that hold a class are all the documents with its stretch.
    Documents without shared passages, NULL and short texts do not appear. Rows that
    repeat an id and text are one document; different texts under one id get a row
    each, and are not compared with each other.
    """
    head = least - window + 1
    reach = window
    store = scratch_for(documents.sparkSession, "repeated-passages")
    known = documents.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("print"), "text")
    # Both readers of the suffixes take whole places, so that texts are searched and suffixes shuffled once.
    suffixes = retained_suffixes(known, head, window).select("head", F.struct("doc_id", "print", "at").alias("place")).repartition("head")
    shared = suffixes.groupBy("head").agg(F.min("place").alias("one"), F.max("place").alias("other")).where("one.doc_id < other.doc_id").select("head")
    held = suffixes.join(shared, "head").select("head", "place.*")
    places = store.write("places", held.groupBy("doc_id", "print").agg(F.collect_set(F.struct("head", "at")).alias("places")))
    texts = known.join(places, ["doc_id", "print"]).dropDuplicates(["doc_id", "print"])
    written = store.write("suffixes", _surroundings(texts, head, reach))
    sides = F.array(*(F.struct(F.lit(side == "after").alias("after"), F.col(side).alias("words")) for side in ("after", "before")))
    keys = ["after", "head", "words", "doc_id", "print", "at"]
    ordered = written.select("head", "doc_id", "print", "at", F.explode(sides).alias("side")).select("side.after", "head", "side.words", "doc_id", "print", "at")
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = {
        "doc_id": kind, "print": "int", "after": "boolean", "at": "int", "common": "int", "other": kind,
        "part": "int", "later": "boolean", "head": "bigint", "words": "binary",
    }

    def table(size: int, **columns) -> pa.RecordBatch:
        given = [pa.array(columns[k], ARROW_TYPES[t]) if k in columns else pa.nulls(size, ARROW_TYPES[t]) for k, t in fields.items()]
        return pa.RecordBatch.from_arrays(given, names=list(fields))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Matches; those that another partition decides, without ``other``; and the rows at the partition's edges, with ``words``."""
        part = TaskContext.get().partitionId()

        def edges(rows: pa.RecordBatch, places: list[int]) -> pa.RecordBatch:
            picked = rows.take(pa.array(places))
            return table(len(places), part=[part] * len(places), **{k: picked.column(k) for k in keys})

        def matches(rows: pa.RecordBatch, start: int, stop: int, found: list[tuple]) -> Iterator[pa.RecordBatch]:
            for later, common, other in found:
                at = start + np.flatnonzero(common[start:stop] >= 0)
                other = pa.array(other[at], mask=(other[at] < 0) | (other[at] == rows.num_rows))
                about = {k: rows.column(k).take(pa.array(at)) for k in ("doc_id", "print", "after", "at")}
                same = {"part": np.full(len(at), part), "later": np.full(len(at), later)}
                yield table(len(at), common=common[at], other=rows.column("doc_id").take(other), **about, **same)

        # Held are the rows of the last document, which may go on, and the row before them, which is done.
        held, done = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            last = held.column("words")[-1:].to_pylist() if held else []
            shared = _shared_with_previous(last + batch.column("words").to_pylist(), reach)[len(last) :]
            rows = pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(shared)], names=[*keys, "shared"])
            held = pa.concat_batches([held, rows]) if held else rows
            starts, found = _neighbours(held, reach)
            if len(starts) > 1:
                if not done:
                    yield edges(held, [0, starts[1]])
                yield from matches(held, done, starts[-1], found)
                held, done = held.slice(starts[-1] - 1), 1
        if held:
            yield from matches(held, done, held.num_rows, _neighbours(held, reach)[1])
            yield edges(held, [0, held.num_rows - 1])

    compared = store.write("compared", ordered.mapInArrow(compare, ", ".join(f"{k} {t}" for k, t in fields.items())))
    store.drop("suffixes")

    def compare_edges(edges: pa.Table) -> pa.Table:
        """What the nearest rows of other documents in other partitions allow: (part, later, most, nearest)."""
        rows = sorted(zip(*(edges.column(k).to_pylist() for k in (*keys, "part")), strict=True))
        columns = [pa.array(c) for c in zip(*rows, strict=True)]
        rows = pa.RecordBatch.from_arrays([*columns, pa.array(_shared_with_previous([r[2] for r in rows], reach))], names=[*keys, "part", "shared"])
        first = np.append(0, np.flatnonzero(_changes(rows, ("part",))))
        last = np.append(first[1:] - 1, rows.num_rows - 1)
        parts, documents = rows.column("part").to_pylist(), rows.column("doc_id").to_pylist()
        found = []
        for later, common, other in _neighbours(rows, reach)[1]:
            for at in last if later else first:
                if common[at] >= 0 and 0 <= other[at] < len(parts):
                    found.append((parts[at], later, int(common[at]), documents[other[at]]))
        types = {"part": pa.int32(), "later": pa.bool_(), "most": pa.int32(), "nearest": ARROW_TYPES[kind]}
        return pa.table([pa.array([f[n] for f in found], t) for n, t in enumerate(types.values())], names=list(types))

    # A few rows per partition, compared in one place; they decide for all rows of the documents at its edges.
    nearest = compared.where("words is not null").groupBy().applyInArrow(compare_edges, f"part int, later boolean, most int, nearest {kind}")
    matched = compared.where("words is null")
    across = matched.where("other is null").join(F.broadcast(nearest), ["part", "later"])
    across = across.select("doc_id", "print", "after", "at", F.least("common", "most").alias("common"), F.col("nearest").alias("other"))
    spans = matched.where("other is not null").select("doc_id", "print", "after", "at", "common", "other").unionByName(across)
    start = F.col("at") - F.when(F.col("after"), 0).otherwise(F.col("common"))
    stop = F.col("at") + head + F.when(F.col("after"), F.col("common")).otherwise(0)
    spans = spans.select("doc_id", "print", start.alias("start"), stop.alias("stop"), "other")
    stretches = F.array_sort(F.collect_set(F.struct("start", "stop")))

    def merge(done, one):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["stop"], one["stop"]).alias("stop"))))
        return F.when((F.size(done) > 0) & (one["start"] <= F.try_element_at(done, F.lit(-1))["stop"]), joined).otherwise(F.concat(done, F.array(one)))

    passages = F.aggregate("stretches", F.array().cast("array<struct<start:int,stop:int>>"), merge)
    merged = spans.groupBy("doc_id", "print").agg(stretches.alias("stretches"), F.array_sort(F.collect_set("other")).alias("other_ids"))
    classes = places.select("doc_id", "print", F.array_sort(F.array_distinct("places.head")).alias("passage_ids"))
    merged = merged.join(classes, ["doc_id", "print"]).select("doc_id", passages.alias("passages"), "other_ids", "passage_ids")
    words = F.aggregate("passages", F.lit(0), lambda total, p: total + p["stop"] - p["start"]).cast("long")
    return merged.select("doc_id", words.alias("n_words"), "passages", "other_ids", "passage_ids")
