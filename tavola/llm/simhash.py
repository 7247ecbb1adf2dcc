"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in a few bits are found through anchor points: the words
of a covering code, which lie so densely that each fingerprint has one within the
code's covering radius. That one is its home. A fingerprint that differs from it in
no more than some bits lies within the radius plus so many bits of the same
anchor. So every fingerprint is also listed at all anchors that near, and at each
anchor those at home are compared with those listed. The number of anchors near a
fingerprint does not depend on the data.

The code is made of three perfect codes side by side, one for each part of the
fingerprint; the bits that a fingerprint may differ in are shared among the parts.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.sources.tables import store_for

#: Perfect cyclic codes: length, generator polynomial and covering radius. The binary Golay code twice, and a Hamming code.
CODES = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1))

SEED = 42
#: Bytes of a text that are cut into words at once.
BLOCK = 1 << 20
_BLANK = re.compile(rb"[ \t-\r]")
#: Fingerprints whose anchors are listed at once.
LISTED = 2048


def _blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks, cut between words."""
    start = 0
    while start < len(data):
        blank = _BLANK.search(data, start + BLOCK)
        end = blank.start() if blank else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, width: int = 3) -> int:
    """64 bits, each 1 if it is set in over half the hashes of the text's shingles, repeats included.

    A-Z are lower-cased and words split at white space. Fewer words than
    ``width`` are one shingle together; a text without words has fingerprint 0.
    """
    ones, count, words = np.zeros(64, np.int64), 0, []
    for block in _blocks((text or "").encode().lower()):
        words += block
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[at : at + width]), SEED) for at in range(len(words) - width + 1)]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(len(hashes), 64).sum(axis=0, dtype=np.int64)
        count += len(hashes)
        words = words[max(len(words) - width + 1, 0) :]
    if not count:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """The fingerprint of each document: (doc_id, fingerprint), as a signed number."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), width) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(made, f"doc_id {kind}, fingerprint long")


def _remainder(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of bit polynomials divided by the generator; 0 for the words of the code."""
    degree = generator.bit_length() - 1
    for place in range(length - 1, degree - 1, -1):
        words = words ^ ((words >> place & 1) * (generator << (place - degree)))
    return words


@cache
def _steps_to_words(length: int, generator: int, radius: int, beyond: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """By remainder, the bits to flip to reach code words: within the radius, then 1, 2, ... ``beyond`` bits further.

    Each is a table of flips per remainder, and which of them are in use.
    """
    tables = []
    for flips in (range(radius + 1), *((radius + more,) for more in range(1, beyond + 1))):
        chosen = itertools.chain.from_iterable(itertools.combinations(range(length), k) for k in flips)
        words = np.array([sum(1 << place for place in places) for places in chosen], np.int64)
        found = _remainder(words, length, generator)
        order = np.argsort(found, kind="stable")
        counts = np.bincount(found, minlength=1 << (generator.bit_length() - 1))
        column = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        table = np.zeros((len(counts), max(counts.max(), 1)), np.int64)
        table[found[order], column] = words[order]
        tables.append((table, np.arange(table.shape[1]) < counts[:, None]))
    return tables


def anchors(prints: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within the covering radius and ``beyond`` bits more: (index of the fingerprint, anchor)."""
    parts, shift = [], 0
    for length, generator, radius in CODES:
        part = prints.view(np.int64) >> shift & ((1 << length) - 1)
        parts.append((part, _remainder(part, length, generator), _steps_to_words(length, generator, radius, beyond), shift))
        shift += length
    rows, found = [], []
    for further in itertools.product(range(beyond + 1), repeat=len(CODES)):
        if sum(further) > beyond:
            continue
        row, anchor = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        for more, (part, remainder, tables, place) in zip(further, parts, strict=True):
            flips, used = tables[more]
            at, column = np.nonzero(used[remainder[row]])
            row, anchor = row[at], anchor[at] | (part[row[at]] ^ flips[remainder[row[at]], column]) << place
        rows.append(row)
        found.append(anchor)
    return np.concatenate(rows), np.concatenate(found)


def listed_at_anchors(prints: DataFrame, beyond: int) -> DataFrame:
    """Fingerprints under each anchor within the covering radius and ``beyond`` bits more: (anchor, fingerprint)."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy()
            for start in range(0, len(every), LISTED):
                some = every[start : start + LISTED]
                row, anchor = anchors(some, beyond)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(some[row])], names=["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(listed, "anchor long, fingerprint long")


def simhash_groups(documents: DataFrame, differing: int = 2, width: int = 3) -> DataFrame:
    """Each document's group of near duplicates: (doc_id, fingerprint, component_id).

    Documents link when their fingerprints (see :func:`fingerprint`) differ in at
    most ``differing`` bits; ``component_id`` is the smallest doc_id reachable over
    links. NULL and blank texts have fingerprint 0 and link like any other.
    Repeated rows are kept. Equal fingerprints are compared once.
    """
    store = store_for(documents.sparkSession, "simhash")
    marked = store.write("fingerprints", fingerprints(documents, width))
    prints = store.write("distinct", marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    at_home = listed_at_anchors(prints, 0).withColumnRenamed("fingerprint", "home")
    near = F.bit_count(F.col("home").bitwiseXOR(F.col("fingerprint"))) <= differing
    links = listed_at_anchors(prints, differing).join(at_home, "anchor").where((F.col("home") < F.col("fingerprint")) & near)
    groups = connected_components(links.select(F.col("home").alias("a"), F.col("fingerprint").alias("b")))
    placed = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    leaders = placed.join(first, "component").select("fingerprint", "component_id")
    return marked.join(leaders, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
