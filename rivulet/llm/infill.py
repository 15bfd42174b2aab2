"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

Texts are cut between units: a word with the white space before it, or the
white space that ends a text. The places where units end are found eight bytes
at a time: a block of UTF-8 text is viewed as 64-bit words, plain arithmetic
marks the bytes that end a unit, and the marks are counted per word. The k-th
unit of a text is then looked up in the running sums of those counts, and
within one word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import text_blocks

# What stands before the prefix, the suffix and the middle of a text.
MARKS = ("<P>", "<S>", "<M>")

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH


def _every(byte: int) -> np.uint64:
    return np.uint64(byte) * _ONES


def gap_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or tab to carriage return.

    The low seven bits of each byte are compared by additions that never carry
    into the next byte.
    """
    low = words & _LOW
    no_space = (low ^ _every(0x20)) + _LOW
    from_tab, past_return = low + _every(0x80 - 0x09), low + _every(0x80 - 0x0E)
    return (~no_space | (from_tab & ~past_return)) & ~words & _HIGH


class Marked:
    """Marked bytes, each the high bit of its byte, that can be counted and found by number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before each place."""
        word, inside = np.divmod(ends, 8)
        own = np.append(self.marks, np.uint64(0))[word] & ((np.uint64(1) << (8 * inside).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(own)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The place after the n-th marked byte, counted from 1; 0 for number 0."""
        word = np.searchsorted(self.before, numbers, "left") - 1
        found = numbers > 0
        word = np.where(found, word, 0)
        left = np.where(found, numbers - self.before[word], 1).astype(np.uint64)
        # Byte i of the product holds the number of marks in bytes 0 to i.
        sums = (self.marks[word] >> np.uint64(7)) * _ONES
        reached = ((sums | _HIGH) - left * _ONES) & _HIGH
        return np.where(found, 8 * word + 9 - np.bitwise_count(reached), 0)


def _as_words(data: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def unit_ends(words: np.ndarray, offsets: np.ndarray) -> Marked:
    """Mark the last byte of every unit of the texts that begin at ``offsets``."""
    gaps = gap_bytes(words)
    following = np.append(gaps[1:], np.uint64(0))
    ends = ~gaps & _HIGH & (gaps >> np.uint64(8) | following << np.uint64(56))
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last // 8, np.uint64(0x80) << (8 * (last % 8)).astype(np.uint64))
    return Marked(ends)


def characters(words: np.ndarray) -> Marked:
    """Mark the bytes that begin a character; those after the text are marked too."""
    return Marked(~(words & ~(words << np.uint64(1))) & _HIGH)


def _draws(seed: int, ids: list) -> np.ndarray:
    """Four unsigned 32-bit numbers for each id, the same on every run."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _arrange(seed: int, percent: int, suffix_first: int, marks: tuple[str, str, str]):
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                words = _as_words(data)
                ends, heads = unit_ends(words, offsets), characters(words)
                before = ends.rank(offsets)
                units = np.diff(before)
                ids = batch["doc_id"][first:last]
                drawn = _draws(seed, ids.to_pylist())
                cuts = np.sort(drawn[:, :2] % (units[:, None] + 1), axis=1)
                # Cut 0 stands where the text begins, not where the text before it ends.
                places = np.where(cuts > 0, ends.select((before[:-1, None] + cuts).ravel()).reshape(-1, 2), offsets[:-1, None])
                chars = np.diff(heads.rank(np.column_stack([offsets[:-1], places])), axis=1)
                raw = data.tobytes()
                forms, outputs = [], []
                for (a, b), start, end, turn, order in zip(
                        places.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), drawn[:, 2].tolist(), drawn[:, 3].tolist()):
                    text = raw[start:end]
                    if turn % 100 >= percent or not text or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, suffix = prefix_mark + raw[start:a], suffix_mark + raw[b:end]
                    forms.append("spm" if order % 100 < suffix_first else "psm")
                    outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle_mark + raw[a:b])
                plain = np.array([form == "plain" for form in forms], bool)
                yield pa.record_batch(
                    [ids, pa.array(units), pa.array(forms, pa.string()), pa.array(chars[:, 0], mask=plain),
                     pa.array(chars[:, 1], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn ``percent`` of the texts into fill-in-the-middle examples.

    Returns doc_id, n (units of the text), form, prefix_chars and middle_chars
    (in code points, null for plain texts) and output. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first``
    percent of the examples) or ``plain``, the text as it is. Each part follows
    its mark, so ``restored_text`` gives back the exact text; a text that holds
    a mark stays plain, and so does a null or empty one, whose output is empty.
    The cuts depend on the seed and the id alone: rows with the same id are cut
    at the same random numbers, and a null id is drawn like the others. Other
    columns are left out, and an empty table gives no rows.
    """
    if len(set(marks)) < 3 or any(not m or m[0] in m[1:] or m[0] != marks[0][0] for m in marks):
        raise ValueError("the three marks must differ, and share a first character that comes only there")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(
        _arrange(seed, percent, suffix_first, tuple(marks)),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column | str = "output", form: Column | str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    order = F.when(form == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(order, lambda i: F.get(parts, i)), ""))


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Make fill-in-the-middle examples of all documents and fingerprint them and the texts they restore to."""
    examples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(), 256).alias("restored_sha256"))
