"""Token ids of a corpus in compact files.

Documents are encoded in ascending order of id, each followed by an end id, and
written in blocks with patched frame-of-reference packing: a block keeps its
smallest id, the distance of every id from it in a width that fits most of
them, and a list of the exceptions that need more bits. The files are Parquet
rows that hold packed blocks with their index of starts, so any storage Spark
can write to will do.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.bpe import Encoder
from rivulet.llm.texts import text_blocks
from rivulet.streaming.runs import new_run_folder

BLOCK_IDS = 1 << 14
# The share of a block's ids that its width must hold.
FITTING = 0.95

BLOCK = "start: long, ids: int, least: long, width: int, packed: binary, places: binary, excess: binary"
FILE_SCHEMA = f"part int, run int, doc_ids array<long>, lengths array<long>, blocks array<struct<{BLOCK}>>"


def pack(ids: np.ndarray) -> dict:
    """Pack one block of at least one id."""
    least = int(ids.min())
    above = (ids - least).astype(np.uint32)
    width = int(np.partition(above, at := int(FITTING * (len(above) - 1)))[at]).bit_length()
    high = above >> np.uint32(width) if width < 32 else np.zeros_like(above)
    places = np.flatnonzero(high)
    bits = np.unpackbits(above.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    return {"ids": len(ids), "least": least, "width": width, "packed": np.packbits(bits).tobytes(),
            "places": places.astype("<u4").tobytes(), "excess": high[places].astype("<u4").tobytes()}


def unpack(block: dict) -> np.ndarray:
    """The ids of a packed block, as unsigned 32-bit integers."""
    count, width = block["ids"], block["width"]
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(np.frombuffer(block["packed"], np.uint8), count=count * width).reshape(count, width)
    above = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    above[np.frombuffer(block["places"], "<u4")] |= np.frombuffer(block["excess"], "<u4") << np.uint32(width)
    return above + np.uint32(block["least"])


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class _LibraryEncoder(Encoder):
    """Leaves texts that hold one of the tokenizer's added tokens to the library as a whole."""

    def __init__(self, merge, tokenizer):
        super().__init__(merge)
        self.tokenizer = tokenizer
        self.added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def _holding_added(self, raw: bytes, offsets: np.ndarray) -> list[int]:
        found = set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                inside = at + len(token) <= offsets[text + 1]
                if inside:
                    found.add(text)
                at = raw.find(token, int(offsets[text + 1]) if inside else at + 1)
        return sorted(found)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = super().encode(data, offsets)
        raw = data.tobytes()
        whole = self._holding_added(raw, offsets)
        if not whole:
            return ids, bounds
        lengths, parts, done = np.diff(bounds), [], 0
        for text in whole:
            own = self.tokenizer.encode(raw[offsets[text] : offsets[text + 1]].decode(), add_special_tokens=False).ids
            parts += [ids[done : bounds[text]], np.array(own, np.int32)]
            lengths[text], done = len(own), bounds[text + 1]
        return np.concatenate([*parts, ids[done:]]), np.concatenate([[0], np.cumsum(lengths)])


@functools.cache
def library_encoder(path: str) -> Encoder:
    """An encoder whose pieces are merged by the tokenizers library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, letters = tokenizer.model, str.maketrans(dict(enumerate(_byte_letters())))

    def merge(data, starts, ends):
        text = data.tobytes().decode("latin-1").translate(letters)
        found = [[t.id for t in model.tokenize(text[a:b])] for a, b in zip(starts.tolist(), ends.tolist())]
        return np.array([i for ids in found for i in ids], np.int32), np.fromiter(map(len, found), np.int64, len(found))

    return _LibraryEncoder(merge, tokenizer)


def _write(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, runs, start = library_encoder(path), TaskContext.get().partitionId(), 0, 0
        schema = None
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                ids, bounds = encoder.encode(data, offsets)
                ids, lengths = np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1
                blocks = []
                for at in range(0, len(ids), BLOCK_IDS):
                    own = ids[at : at + BLOCK_IDS]
                    blocks.append({"start": start} | pack(own))
                    start += len(own)
                row = {"part": part, "run": runs, "doc_ids": batch["doc_id"][first:last].to_pylist(),
                       "lengths": lengths, "blocks": blocks}
                schema = schema or _arrow_schema()
                yield pa.RecordBatch.from_pylist([row], schema)
                runs += 1

    return run


def _arrow_schema() -> pa.Schema:
    block = pa.struct([("start", pa.int64()), ("ids", pa.int32()), ("least", pa.int64()), ("width", pa.int32()),
                       ("packed", pa.binary()), ("places", pa.binary()), ("excess", pa.binary())])
    return pa.schema([("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(block))])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> None:
    """Encode all documents in ascending order of id and write them to ``path``.

    ``tokenizer`` is a byte-level model file of the tokenizers library. The ids
    are those of its ``encode`` without special tokens around the text; an added
    token that stands in a text gets its own id. A null id comes first, rows with the same id in
    the order of their texts; a null or empty text has just the end id. An
    empty table gives files without documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write(tokenizer, end_id), FILE_SCHEMA).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.concatenate([unpack(block) for block in row["blocks"]]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            texts = [ids[end - n : end].tobytes() for end, n in zip(ends.tolist(), row["lengths"])]
            count = len(texts)
            yield pa.record_batch(
                [pa.array([row["part"]] * count, pa.int32()), pa.array([row["run"]] * count, pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["lengths"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array(texts, pa.binary())],
                ["part", "run", "doc_id", "offset", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of token files: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before this one, ``ids`` are
    little-endian unsigned 32-bit integers and ``ids_crc32`` is their checksum.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    runs = files.select("part", "run", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    parts = runs.groupBy("part").agg(F.sum("ids").alias("ids"))
    earlier = (Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(*earlier)),
                                            F.lit(0)).alias("part_start"))
    runs = runs.select("part", "run", F.coalesce(
        F.sum("ids").over(Window.partitionBy("part").orderBy("run").rowsBetween(*earlier)), F.lit(0)).alias("run_start"))
    documents = files.mapInArrow(
        _read, "part int, run int, doc_id long, offset long, n_tokens long, ids_crc32 long, ids binary")
    return documents.join(runs.join(parts, "part"), ["part", "run"]).select(
        "doc_id", (F.col("part_start") + F.col("run_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = new_run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).drop("ids")
