"""Byte-level byte-pair encoding and decoding.

Texts are cut into pieces the way this pattern cuts them, without a regular
expression engine (and so without its trouble with very long runs):

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every character belongs to a class, and every class is a function from the
state before the character to the state after it. These functions compose
associatively, so the states of a whole block of text come from a scan over
many stretches at once, and with them the places where pieces begin. Each
distinct piece is then merged once and kept in a cache.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import itertools
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import LongTable, text_blocks, word_hashes

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States: what the piece before the current character may still take up.
FRESH, LETTERS, DIGITS, OTHERS, PREFIX, GAP, QUOTE, ENDING = range(8)
# Classes. ONE closes a contraction alone ('s), TWO with the next letter ('re);
# a space or other gap counts apart where something else than white space follows.
LETTER, ONE, TWO, DIGIT, OTHER, APOSTROPHE, SPACE_BEFORE, GAP_BEFORE, GAPS = range(9)

# For each class: the states it joins and the state that follows, then the
# state that follows where it begins a piece.
_RULES = {
    LETTER: ({LETTERS: LETTERS, PREFIX: LETTERS, ENDING: FRESH}, LETTERS),
    ONE: ({LETTERS: LETTERS, PREFIX: LETTERS, ENDING: FRESH, QUOTE: FRESH}, LETTERS),
    TWO: ({LETTERS: LETTERS, PREFIX: LETTERS, ENDING: FRESH, QUOTE: ENDING}, LETTERS),
    DIGIT: ({DIGITS: DIGITS, PREFIX: DIGITS}, DIGITS),
    OTHER: ({OTHERS: OTHERS, PREFIX: OTHERS, QUOTE: OTHERS}, OTHERS),
    APOSTROPHE: ({OTHERS: OTHERS, PREFIX: OTHERS, QUOTE: OTHERS}, QUOTE),
    SPACE_BEFORE: ({}, PREFIX),
    GAP_BEFORE: ({}, FRESH),
    GAPS: ({GAP: GAP}, GAP),
}
_BEGINS = bytes(state not in _RULES[c][0] for c in _RULES for state in range(8)).ljust(256)


def _look_up(table: bytes, places: np.ndarray) -> np.ndarray:
    """``table[places]`` for a table of 256 bytes."""
    return np.frombuffer(places.tobytes().translate(table), np.uint8).reshape(places.shape)


@functools.cache
def _functions() -> tuple[bytes, bytes, bytes, bytes]:
    """The functions that classes compose to, of which there are 16.

    Returns their values at ``function * 8 + state``, their compositions at
    ``first * 16 + second``, and each class's own function and the constant
    one it is at the start of a text.
    """
    base = [tuple(_RULES[c][0].get(s, _RULES[c][1]) for s in range(8)) for c in _RULES]
    fresh = [(f[FRESH],) * 8 for f in base]
    known = dict.fromkeys([tuple(range(8)), *base, *fresh])
    while new := {tuple(g[s] for s in f) for f in known for g in base + fresh} - set(known):
        known |= dict.fromkeys(sorted(new))
    place = {f: i for i, f in enumerate(known)}
    compose = [place[tuple(g[s] for s in f)] for f in known for g in known]
    return (bytes(itertools.chain(*known)).ljust(256), bytes(compose),
            bytes(place[f] for f in base).ljust(256), bytes(place[f] for f in fresh).ljust(256))


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, before its neighbours are looked at."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = GAPS
    table[ord("'")] = APOSTROPHE
    table[[ord(c) for c in "stmd"]] = ONE
    return table


def piece_starts(points: np.ndarray, texts: np.ndarray, width: int = 256) -> np.ndarray:
    """Where pieces begin in an array of code points.

    ``texts`` has the places where texts begin, each less than the next, and
    none of them empty.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[points]
    gap = kind == GAPS
    before = gap.copy()
    before[:-1] &= ~gap[1:]
    before[-1] = False
    before[texts[1:] - 1] = False
    kind[before] = np.where(points[before] == 0x20, SPACE_BEFORE, GAP_BEFORE)
    for first, second in ("re", "ve", "ll"):
        pair = np.flatnonzero((points[:-1] == ord(first)) & (points[1:] == ord(second)))
        kind[pair[~np.isin(pair + 1, texts)]] = TWO

    values, compose, own, first = _functions()
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.uint8)  # 0 is the identity
    grid[:n] = _look_up(own, kind)
    grid[texts] = _look_up(first, kind[texts])
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for column in range(1, width):
        grid[column] = _look_up(compose, grid[column - 1] << 4 | grid[column])
    entry, state = np.zeros(rows, np.uint8), FRESH
    for row, f in enumerate(grid[-1].tolist()):
        entry[row] = state
        state = values[f * 8 + state]
    after = np.ascontiguousarray(_look_up(values, grid << 3 | entry).T).ravel()[:n]
    begins = np.ones(n, np.uint8)
    begins[1:] = _look_up(_BEGINS, kind[1:] << 3 | after[:-1])
    begins[texts] = 1
    return np.flatnonzero(begins)


class PairTable:
    """Looks up which token two neighbouring tokens merge to, for many at once."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merged[left * self.size + right] = rank
        self.table = LongTable(len(merged))
        self.table.put(np.array(list(merged), np.uint64), np.array(list(merged.values()), np.int32))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged tokens, ``NONE`` where two tokens don't merge."""
        found = self.table.get((left.astype(np.int64) * self.size + right).view(np.uint64))
        found[found < 0] = self.NONE
        return found


class Merger:
    """Merges the bytes of pieces to tokens, lowest rank first."""

    # Pieces are merged side by side in tables of these widths in bytes, longer
    # ones one by one with a heap.
    WIDTHS = (1, 6, 9, 13, 24)

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.ranks = ranks

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the pieces of ``data`` in order, and how many each piece has."""
        sizes = ends - starts
        counts, rows, tokens = np.zeros(len(sizes), np.int64), [], []
        group = np.searchsorted(self.WIDTHS, sizes)
        for g, width in enumerate(self.WIDTHS):
            same = np.flatnonzero(group == g)
            if len(same):
                places = np.minimum(starts[same, None] + np.arange(width), len(data) - 1)
                kept, counts[same] = self._short(self.bytes[data[places]], sizes[same])
                rows.append(np.repeat(same, counts[same]))
                tokens.append(kept)
        for i in np.flatnonzero(group == len(self.WIDTHS)).tolist():
            tokens.append(self._long(data[starts[i] : ends[i]].tobytes()))
            counts[i] = len(tokens[-1])
            rows.append(np.full(len(tokens[-1]), i))
        order = np.argsort(np.concatenate(rows), kind="stable")
        return np.concatenate(tokens)[order], counts

    def _short(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, width = tokens.shape
        if width == 1:
            return tokens.ravel(), np.ones(n, np.int64)
        none = self.pairs.NONE
        ranks = np.full((n, width), none, np.int32)  # of each token with the next
        ranks[:, :-1] = self.pairs(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(n, -1)
        columns = np.arange(width)
        ranks[columns >= counts[:, None] - 1] = none
        counts, live, out = counts.copy(), np.arange(n), np.full((n, width), -1, np.int32)
        while len(live):
            row = np.arange(len(live))
            at = ranks.argmin(1)
            best = ranks[row, at]
            done = best == none
            if done.any():
                out[live[done]] = tokens[done]
                live, tokens, ranks, at, best = live[~done], tokens[~done], ranks[~done], at[~done], best[~done]
                row = np.arange(len(live))
                if not len(live):
                    break
            moved = np.minimum(columns + (columns > at[:, None]), width - 1)
            tokens, ranks = np.take_along_axis(tokens, moved, 1), np.take_along_axis(ranks, moved, 1)
            tokens[row, at] = best
            counts[live] -= 1
            used = counts[live]
            ranks[row, used - 1] = none
            right = np.flatnonzero(at + 1 < used)
            ranks[right, at[right]] = self.pairs(best[right], tokens[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs(tokens[left, at[left] - 1], best[left])
        return out[columns < counts[:, None]], counts

    def _long(self, raw: bytes) -> np.ndarray:
        find, n = self.ranks.get, len(raw)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))

        def rank(start: int) -> int | None:
            middle = following[start]
            return find(raw[start : following[middle]]) if middle < n else None

        heap = [(r, i) for i in range(n) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\1" * n)
        while heap:
            r, start = heapq.heappop(heap)
            if not alive[start] or rank(start) != r:
                continue  # one of the two has since merged otherwise
            gone = following[start]
            alive[gone] = 0
            following[start] = following[gone]
            if following[gone] < n:
                previous[following[gone]] = start
            for i in (previous[start], start):
                if i >= 0 and (r := rank(i)) is not None:
                    heapq.heappush(heap, (r, i))
        return np.array([find(raw[i : following[i]]) for i in range(n) if alive[i]], np.int32)


class Encoder:
    """Encodes texts piece by piece, merging each distinct piece once."""

    # Distinct pieces kept, in about 50 MB; a full cache is emptied.
    CACHE = 1 << 19
    SHORT = 128  # bytes

    def __init__(self, merge):
        self.merge = merge
        self._empty()

    def _empty(self) -> None:
        self.places = LongTable(self.CACHE)
        self.tokens, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cached place of every piece, and where each text's pieces begin.

        Pieces are told apart by a 64-bit hash. That of short ones is quick to
        take for many at once, but can be the same for long pieces built for it.
        """
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        texts = np.unique(offsets[:-1][np.diff(offsets) > 0])
        if data.max() < 128:
            starts = piece_starts(data, texts)
        else:
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            starts = heads[piece_starts(points, np.searchsorted(heads, texts))]
        ends = np.append(starts[1:], len(data))
        keys = word_hashes(data, starts, ends, fold=False)
        for i in np.flatnonzero(ends - starts > self.SHORT).tolist():
            digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
            keys[i] = int.from_bytes(digest, "little")
        places = self.places.get(keys)
        missed = np.flatnonzero(places < 0)
        if len(missed):
            new, first, again = np.unique(keys[missed], return_index=True, return_inverse=True)
            if len(self.begins) + len(new) > self.CACHE and len(self.begins) > 1:
                self._empty()
                return self.pieces(data, offsets)
            if len(new) > self.CACHE:  # a very long text: a table of its own size
                self.places = LongTable(len(new))
            first = missed[first]
            tokens, counts = self.merge(data, starts[first], ends[first])
            new_places = np.arange(len(self.begins) - 1, len(self.begins) - 1 + len(new))
            self.places.put(new, new_places)
            self.tokens = np.concatenate([self.tokens, tokens])
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(counts)])
            places[missed] = new_places[again]
        return places, np.searchsorted(starts, offsets)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        places, bounds = self.pieces(data, offsets)
        sums = np.concatenate([[0], np.cumsum((self.begins[1:] - self.begins[:-1])[places])])
        return np.diff(sums[bounds])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and where each text's ids begin."""
        places, bounds = self.pieces(data, offsets)
        first = self.begins[places]
        ends = np.cumsum(self.begins[places + 1] - first)
        total = int(ends[-1]) if len(ends) else 0
        lengths = np.diff(ends, prepend=0)
        ids = self.tokens[np.repeat(first - ends + lengths, lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[bounds]


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def rank_encoder(path: str) -> Encoder:
    """The encoder of a rank file, kept for the life of a Python worker."""
    return Encoder(Merger(read_ranks(path)))


@functools.cache
def _vocabulary(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after the other, and where each token begins."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _decoded(path: str, ids: np.ndarray, starts: np.ndarray) -> bytes:
    """The bytes of a text's tokens, each laid down at its start."""
    if not len(ids):
        return b""
    data, begins = _vocabulary(path)
    sizes = begins[ids + 1] - begins[ids]
    return data[np.repeat(begins[ids] - starts, sizes) + np.arange(int(starts[-1] + sizes[-1]))].tobytes()


def _encode(path: str, with_decoded: bool, keep: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = rank_encoder(path), np.diff(_vocabulary(path)[1]).astype(np.int32)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                ids, bounds = encoder.encode(data, offsets)
                ends = np.cumsum(sizes[ids])
                starts = ends - sizes[ids] - np.repeat(offsets[:-1], np.diff(bounds))
                cuts, rows = pa.array(bounds.astype(np.int32)), batch.slice(first, last - first)
                columns = {"doc_id": rows["doc_id"], "ids": pa.ListArray.from_arrays(cuts, ids),
                           "starts": pa.ListArray.from_arrays(cuts, starts.astype(np.int32))}
                if with_decoded:
                    columns["decoded"] = pa.array(
                        [_decoded(path, ids[a:b], starts[a:b]) for a, b in itertools.pairwise(bounds.tolist())], pa.binary())
                columns |= {name: rows[name] for name in keep}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
           with_decoded: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Encode whole texts with a rank file: doc_id, ids and starts.

    ``starts`` has the byte of the text at which each token begins. One row
    per input row, repeated rows included; a null or empty text has no tokens,
    a null id stays null, and an empty table stays empty. Strings that name special tokens are ordinary text.
    ``with_decoded`` adds the bytes that the ids decode to, from the same pass,
    and ``keep`` names other columns to pass on.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *keep)
    schema = "doc_id long, ids array<int>, starts array<int>" + ", decoded binary" * with_decoded
    schema += "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.mapInArrow(_encode(ranks, with_decoded, keep), schema)


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = zip(batch["ids"], batch["starts"])
            texts = [_decoded(path, ids.values.to_numpy(), starts.values.to_numpy()) if ids.is_valid else b""
                     for ids, starts in lists]
            rest = [n for n in batch.schema.names if n not in ("ids", "starts")]
            yield pa.record_batch([*(batch[n] for n in rest), pa.array(texts, pa.binary())], [*rest, "decoded"])

    return run


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Turn the columns ids and starts back into the texts' bytes, as ``decoded``.

    Other columns stay as they are. A null or empty list gives empty bytes.
    """
    rest = [f for f in encoded.schema if f.name not in ("ids", "starts")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "decoded binary"])
    return encoded.select(*(f.name for f in rest), "ids", "starts").mapInArrow(_decode(ranks), schema)


def rank_file(folder: str | None = None) -> str:
    """The English rank file of a tokenizer folder, TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and fingerprint both."""
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), rank_file(), with_decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
