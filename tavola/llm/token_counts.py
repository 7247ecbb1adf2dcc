"""Token counts of texts under a byte-level BPE vocabulary, without merging most words.

Byte-level BPE encodes each pre-token on its own. Many pre-tokens are themselves
vocabulary entries, and for those it is proved once, before any text is read,
whether merging ends in that single token. Pre-tokens are cut and hashed as
whole arrays, the proved ones count as one token by a table look-up, and only
the others are merged, each distinct one once while the table remembers it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tavola.llm.byte_text import mix

#: How byte-level BPE cuts a text into pre-tokens; :func:`pre_tokens` does the same on arrays.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARK, SPACE, LETTER, DIGIT = range(4)
#: Slots of the table of known pre-tokens; a new one takes the place of another with the same slot.
SLOTS = 1 << 21
#: Characters cut at once; a longer text is cut on its own.
PIECE_CHARS = 1 << 19

_STEP = 0xD6E8FEB86659FD93


def character_classes() -> np.ndarray:
    """Mark, white space, letter or digit for every code point."""
    classes = np.full(0x110000, MARK, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for name, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            low, high = ord(run[0][0]), ord(run[0][-1])
            if high - low == len(run[0]) - 1:
                classes[low : high + 1] = name
            else:
                classes[[ord(c) for c in run[0]]] = name
    return classes


def pre_tokens(codes: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where each pre-token of some texts starts. ``codes`` are code points, ``bounds`` the texts' starts and the end."""
    size = len(codes)
    kind = classes[codes]
    cut = np.ones(size + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    cut |= edge
    # The last white space before other text stands alone, and a plain blank joins what follows it.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1])
    cut[last] = True
    blank = last[codes[last] == 32]
    cut[blank + 1] = False
    # 's 't 'm 'd 're 've 'll are cut off where the apostrophe starts a pre-token.
    quote = np.flatnonzero((codes[:-1] == 39) & (kind[1:] == LETTER) & cut[:-2] & cut[1:-1] & ~edge[1:-1])
    if len(quote):
        one = codes[quote + 1]
        two = np.where((quote + 2 < size) & ~edge[np.minimum(quote + 2, size)], codes[np.minimum(quote + 2, size - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        cut[quote[short | long] + 1] = False
        cut[quote[short] + 2] = True
        cut[quote[long] + 3] = True
    return np.flatnonzero(cut[:-1])


def _bytes_of_entries(model: dict) -> dict[bytes, int]:
    """Vocabulary entries as bytes; each byte is written there as a printable character of its own."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    alphabet = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    return {bytes(alphabet[c] for c in entry): number for entry, number in model["vocab"].items()}


def single_token_words(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as exactly one token."""
    words = []
    for entry in _bytes_of_entries(json.loads(tokenizer_json)["model"]):
        try:
            words.append(entry.decode())
        except UnicodeDecodeError:
            continue  # part of a character: no text's pre-token
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch(words, add_special_tokens=False)
    split = regex.compile(PRE_TOKEN)
    return [w for w, e in zip(words, encoded, strict=True) if len(e.ids) == 1 and split.fullmatch(w)]


class TokenCounter:
    """Counts tokens of batches of texts."""

    def __init__(self, tokenizer_json: str, proved: tuple[str, ...]) -> None:
        parts = json.loads(tokenizer_json)
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.special = [x["content"] for x in parts["added_tokens"]]
        ranks = _bytes_of_entries(parts["model"])
        self.merger = tiktoken.Encoding("merges", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.classes = character_classes()
        self.powers, self.inverses = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self.keys, self.costs = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        text = "".join(proved)
        starts = np.concatenate([[0], np.cumsum([len(w) for w in proved])]).astype(np.int64)
        self._remember(self._hashes(self._codes(text), starts), 1)

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), np.uint32)

    def _hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit hash per span between neighbouring ``starts``; never 0."""
        if len(self.powers) <= len(codes):
            steps = np.full(max(len(codes), PIECE_CHARS) + 1, _STEP, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(_STEP, -1, 1 << 64)
            self.inverses = np.multiply.accumulate(steps)
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(_STEP)) * self.powers[: len(codes)], out=total[1:])
        return mix((total[starts[1:]] - total[starts[:-1]]) * self.inverses[starts[:-1]]) | np.uint64(1)

    def _remember(self, hashes: np.ndarray, costs) -> None:
        slots = (hashes >> np.uint64(40)).astype(np.int64) % SLOTS
        self.keys[slots] = hashes
        self.costs[slots] = costs
        if np.ndim(costs):  # of several in one slot, key and cost must be of the same
            last = dict(zip(slots.tolist(), range(len(slots)), strict=True))
            at = np.fromiter(last.values(), np.int64, len(last))
            self.keys[slots[at]], self.costs[slots[at]] = hashes[at], costs[at]

    def _count_piece(self, texts: list[str]) -> np.ndarray:
        text = "".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        codes = self._codes(text)
        if not len(codes):
            return np.zeros(len(texts), np.int64)
        starts = np.append(pre_tokens(codes, bounds, self.classes), len(codes))
        hashes = self._hashes(codes, starts)
        slots = (hashes >> np.uint64(40)).astype(np.int64) % SLOTS
        costs = self.costs[slots].astype(np.int64)
        unknown = np.flatnonzero(self.keys[slots] != hashes)
        if len(unknown):
            distinct, first, where = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            spans = zip(starts[unknown[first]].tolist(), starts[unknown[first] + 1].tolist(), strict=True)
            merged = np.array([len(self.merger.encode_ordinary(text[low:high])) for low, high in spans])
            costs[unknown] = merged[where]
            self._remember(distinct, merged)
        total = np.concatenate([[0], np.cumsum(costs)])
        return np.diff(total[np.searchsorted(starts, bounds)])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. One that holds a special string is encoded whole: that string is a token of its own."""
        counts, piece, held, size = [0] * len(texts), [], [], 0
        for number, text in enumerate([*texts, None]):
            if text is not None and any(x in text for x in self.special):
                counts[number] = len(self.whole.encode(text, add_special_tokens=False).ids)
                continue
            if piece and (text is None or size + len(text) > PIECE_CHARS):
                for at, cost in zip(held, self._count_piece(piece).tolist(), strict=True):
                    counts[at] = cost
                piece, held, size = [], [], 0
            if text is not None:
                piece.append(text)
                held.append(number)
                size += len(text)
        return counts


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, proved: tuple[str, ...]) -> TokenCounter:
    """One counter per Python worker: it is set up once and keeps what it has merged from task to task."""
    return TokenCounter(tokenizer_json, proved)


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Size of every whole text: (doc_id, n_bytes, n_tokens, over_limit).

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON form whose ids
    follow its merges; it is read here once and travels to the tasks with the
    proved words. NULL counts as empty. Repeated rows are counted each.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    parts = json.loads(model)["model"]
    ids = [parts["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["merges"]]
    if ids != sorted(ids):
        raise ValueError("the tokenizer must number its tokens in the order of its merges")
    proved = tuple(single_token_words(model))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, proved)
        for batch in batches:
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counts = texts.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
