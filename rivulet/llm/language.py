"""Language-model scores of documents, learned from the corpus itself.

A text is a sequence of words and an end mark, and is predicted bit by bit by
logistic context mixing. Each frequent word has a binary code, short for the most
frequent. Several predictors count the code's bits under hashed contexts: none,
the text's topic, and the word before. Weights chosen by the place in the code
combine them on the logistic scale and learn online, and a last table corrects the
result by how such predictions came out.

All other words share one code. What follows it is one of the rarer words seen in
training, by their counts, or a new word, which is spelled out; its letters' bits are
predicted in the same way from the spelling so far.

Texts differ in their vocabulary by language and subject, so a text first names its
topic. Topics are found in all training texts: in each stretch of texts by itself, then
among the topics of all stretches. Texts also repeat their own words, so part
of each word's chance goes to those before it in the text.

Counts of words and of bits cover all training documents.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.llm.texts import LongTable, mix, span_hasher, text_blocks, word_hashes, word_spans

# Frequent words sent to every task, at most: 6 MB.
SHARED_WORDS = 1 << 19
TOPICS = 6
TOPIC_WORDS = 2000
TOPIC_COUNTS = [f"topic{n}" for n in range(TOPICS)]
TEXTS_GROUPED = 1000  # at once, at most, to find topics
PARTS_MERGED = 64  # sets of topics grouped at once
BLOCKS_COUNTED = 8  # blocks of text whose words are counted together
TOPIC_SHARE = 0.97  # of a word's chance that comes from its count in the topic
# Bytes of spelling that the predictors see; the last sees the word so far.
ORDERS = (1, 2, 3, 5, 255)
SLOTS = 1 << 18  # of each such predictor's table
CODE_BITS = 40  # of a word's code, at most
CONTEXTS = 3  # of a code's bits: none, the topic, the word before
CODE_SLOTS = 1 << 20
CODE_PLACES = 20  # places in a code that have mixing weights of their own
SLICES = 64  # in which tables are added up
PLACES = 6  # places in a word that have mixing weights of their own
LEVELS = 33  # of predictions in the correcting table
RATE = 0.15
WORDS_MIXED, CODES_MIXED = 1024, 8192  # at once
# Share of a word's chance that goes to earlier words of its text, and the
# number of words after which half of that share is reached.
REPEATED, SETTLED = 0.15, 20
END = 0x20  # closes a spelled word
END_KEY, OTHER_KEY = 0, 1  # in place of a word's hash: the end mark, and all words without a code
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclasses.dataclass
class BitModel:
    """Predictors' logistic predictions, mixing weights and the correcting table."""

    inputs: np.ndarray  # (order, slot)
    weights: np.ndarray  # (gate, order)
    refined: np.ndarray  # (gate, level): probability of a 1

    def chances(self, inputs: np.ndarray, bits: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The probability of each bit, given the predictions."""
        mixed = _mixed(self.weights, inputs, gates)
        chance = (1 / (1 + np.exp(-mixed)) + self.refined[gates, _level(mixed)]) / 2
        return np.where(bits == 1, chance, 1 - chance)


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bits that spell the words: slots (order, bit), values, gates and the word of each."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.arange(len(data))
    hashed = span_hasher(data)
    levels = np.arange(8)
    symbols = data.astype(np.int64)[:, None]
    bits = symbols >> (7 - levels) & 1
    nodes = mix(((1 << levels) + (symbols >> (8 - levels))).astype(np.uint64))
    slots = np.empty((len(ORDERS), bits.size), np.int32)
    for number, order in enumerate(ORDERS):
        context = hashed(np.maximum(begin, at - order), at) + np.uint64(number)
        slots[number] = ((context[:, None] ^ nodes) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 18)).ravel()
    gates = np.minimum(at - begin, PLACES - 1)[:, None] * 8 + levels
    word = np.repeat(np.arange(len(words)), sizes * 8)
    return slots, bits.ravel(), gates.ravel(), word


def _level(mixed: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(mixed, -8, 8) * 2).astype(np.int64) + LEVELS // 2


def _looked_up(tables: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.stack([np.take(table, slot, axis=0) for table, slot in zip(tables, slots)])


def _predictions(counts: np.ndarray) -> np.ndarray:
    """Logistic predictions from how often a 0 and a 1 were seen."""
    return np.log((counts[..., 1] + 0.4) / (counts[..., 0] + 0.4))


def _mixed(weights: np.ndarray, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(weights.T)
    return sum(np.take(column, gates) * own for column, own in zip(columns, inputs))


def spelling_scores(model: BitModel, words: list[bytes]) -> np.ndarray:
    """The natural logarithm of the probability of each word's spelling."""
    out = []
    for first in range(0, len(words), WORDS_MIXED):
        slots, bits, gates, word = _bits(words[first : first + WORDS_MIXED])
        out.append(np.bincount(word, np.log(model.chances(_looked_up(model.inputs, slots), bits, gates))))
    return np.concatenate(out) if out else np.zeros(0)


@dataclasses.dataclass
class Topics:
    """Natural logarithms of frequent words' chances by topic."""

    keys: np.ndarray  # sorted hashes
    chances: np.ndarray  # (word, topic)

    def assign(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest topic of each text, 0 for one without known words."""
        places = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = np.flatnonzero(self.keys[places] == hashes) if len(self.keys) else np.zeros(0, np.int64)
        text = np.searchsorted(bounds, known, "right") - 1
        sums = [np.bincount(text, column[places[known]], len(bounds) - 1) for column in self.chances.T]
        return np.argmax(sums, axis=0)


@dataclasses.dataclass
class WordUse:
    """How much each topic uses its frequent words."""

    keys: np.ndarray  # sorted hashes
    weights: np.ndarray  # (topic, word)

    def topics(self) -> Topics:
        chances = self.weights.astype(np.float64) + 0.01
        return Topics(self.keys, np.log(chances / chances.sum(1, keepdims=True)).T)


def _frequent(hashes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, sorted, and the place among them of each word given, -1 for others."""
    keys, again = np.unique(hashes, return_inverse=True)
    top = np.sort(np.argsort(-np.bincount(again, weights, len(keys)), kind="stable")[:TOPIC_WORDS])
    place = np.full(len(keys), -1)
    place[top] = np.arange(len(top))
    return keys[top], place[again]


def _grouped(keys: np.ndarray, held: np.ndarray) -> WordUse:
    """Group texts by the weights of their words (text, word) with a mixture of word distributions."""
    # Start from texts that are far from one another.
    unit = held / np.maximum(np.linalg.norm(held, axis=1, keepdims=True), np.float32(1e-9))
    centres, nearest, filled = [unit.mean(0)], np.full(len(held), -1.0), held.any(1)
    for _ in range(TOPICS):
        nearest = np.maximum(nearest, unit @ (centres[-1] / max(np.linalg.norm(centres[-1]), 1e-9)))
        centres.append(unit[np.where(filled, nearest, np.inf).argmin()])
    share = np.eye(TOPICS, dtype=np.float32)[np.argmax(unit @ np.stack(centres[1:]).T, axis=1)]
    for _ in range(10):
        chances = share.T @ held + np.float32(0.01)
        fit = held @ np.log(chances / chances.sum(1, keepdims=True)).T + np.log(share.mean(0) + np.float32(1e-3))
        share = np.exp(fit - fit.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
    return WordUse(keys, share.T @ held)


def text_topics(texts: pa.Array) -> Iterator[WordUse]:
    """The topics of each stretch of texts."""
    for start in range(0, len(texts), TEXTS_GROUPED):
        for _, _, data, offsets in text_blocks(texts.slice(start, TEXTS_GROUPED)):
            starts, ends, bounds = word_spans(data, offsets)
            keys, column = _frequent(word_hashes(data, starts, ends))
            if len(keys):
                cells = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * len(keys) + column
                held = np.bincount(cells[column >= 0], minlength=(len(bounds) - 1) * len(keys)).astype(np.float32)
                # Roots, so that long texts and repeats don't decide alone.
                yield _grouped(keys, np.sqrt(held).reshape(-1, len(keys)))


def merge_topics(parts: list[WordUse]) -> WordUse:
    """Group the topics of several stretches of texts into as many as each has."""
    if len(parts) == 1:
        return parts[0]
    keys, column = _frequent(np.concatenate([part.keys for part in parts]), np.concatenate([part.weights.sum(0) for part in parts]))
    held = np.zeros((len(parts), TOPICS, len(keys)), np.float32)
    for own, part, places in zip(held, parts, np.split(column, np.cumsum([len(part.keys) for part in parts])[:-1])):
        own[:, places[places >= 0]] = part.weights[:, places >= 0]
    return _grouped(keys, held.reshape(-1, len(keys)))


def _packed_topics(part: int, found: WordUse) -> pa.RecordBatch:
    return pa.record_batch([[part], pa.array([found.keys.tobytes()], pa.binary()), pa.array([found.weights.tobytes()], pa.binary())],
                           ["part", "keys", "weights"])


def _unpacked_topics(table: pa.Table) -> list[WordUse]:
    return [WordUse(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["weights"], np.float32).reshape(TOPICS, -1))
            for row in table.sort_by("part").to_pylist()]


def _partition_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = []
    for batch in batches:
        for found in text_topics(batch.column(0)):
            parts.append(found)
            if len(parts) == PARTS_MERGED:
                parts = [merge_topics(parts)]
    if parts:
        yield _packed_topics(TaskContext.get().partitionId(), merge_topics(parts))


def _merge_partitions(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_packed_topics(table["part"][0].as_py(), merge_topics(_unpacked_topics(table)))])


def find_topics(docs: DataFrame) -> Topics:
    """Find the topics of all texts (column text).

    Each stretch of texts is grouped by itself, and the topics of all stretches are
    grouped again until one set is left, so every text takes part and no task sees all.
    """
    schema = "part long, keys binary, weights binary"
    found = docs.select("text").mapInArrow(_partition_topics, schema)
    found = found.groupBy(F.col("part") % 64).applyInArrow(_merge_partitions, schema)
    parts = _unpacked_topics(found.toArrow())
    return merge_topics(parts).topics() if parts else Topics(np.zeros(0, np.uint64), np.zeros((0, TOPICS)))


def _count_words(topics):
    """The words of each stretch of texts with their numbers by topic; the end mark is the empty word."""

    def counted(blocks: list[tuple]) -> pa.RecordBatch:
        keys, first, again = np.unique(np.concatenate([b[0] for b in blocks]), return_index=True, return_inverse=True)
        numbers = [np.bincount(again, column).astype(np.int64) for column in np.concatenate([b[1] for b in blocks]).T]
        words = pa.concat_arrays([b[2] for b in blocks]).take(pa.array(first))
        return pa.record_batch([keys.view(np.int64), words, *numbers], ["key", "word", *TOPIC_COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                starts, ends, bounds = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends)
                topic = topics.value.assign(hashes, bounds)
                keys, first, again = np.unique(hashes, return_index=True, return_inverse=True)
                numbers = np.bincount(again * TOPICS + np.repeat(topic, np.diff(bounds)), minlength=len(keys) * TOPICS)
                raw = data.tobytes().translate(_FOLD)
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                blocks.append((np.append(keys, np.uint64(END_KEY)),
                               np.append(numbers, np.bincount(topic, minlength=TOPICS)).reshape(-1, TOPICS),
                               pa.array([*words, b""], pa.binary())))
                if len(blocks) == BLOCKS_COUNTED:
                    yield counted(blocks)
                    blocks = []
        if blocks:
            yield counted(blocks)

    return run


def _spelled_bits(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Slots, bits and gates of distinct words' spellings."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        for first in range(0, len(words), size):
            yield _bits(words[first : first + size])[:3]


def _coded_bits(vocabulary) -> Callable[[Iterator[pa.RecordBatch], int], Iterator[tuple]]:
    """Slots, bits and gates of the words' codes in whole texts."""

    def examples(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
        reader = TextReader(vocabulary.value)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                text = reader.read(data, offsets)
                for first in range(0, len(text.words), size):
                    yield reader.bits(text, first, first + size)[:3]

    return examples


def _learn_bits(examples, tables: int, slots_each: int, gates_count: int):
    """Predict all bits of a partition in order, learning from each stretch of words after it.

    Yields how often each slot of each predictor saw a 0 and a 1, in slices, and in
    one slice more the number of bits, the mixing weights times that, and the outcomes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((tables, slots_each * 2), np.uint32)
        weights = np.full((gates_count, tables), 1.5 / tables, np.float32)
        outcomes, seen, one = np.zeros((2, gates_count * LEVELS)), 0, np.uint32(1)
        for slots, bits, gates in examples(batches, WORDS_MIXED):
            inputs = _predictions(_looked_up(counts.reshape(tables, slots_each, 2), slots).astype(np.float32))
            mixed = _mixed(weights, inputs, gates)
            cell = (gates * LEVELS + _level(mixed)) * 2 + bits
            outcomes += np.bincount(cell, minlength=outcomes.size).reshape(-1, 2).T
            miss = bits.astype(np.float32) - 1 / (1 + np.exp(-mixed))
            size = np.maximum(np.bincount(gates, minlength=gates_count), 1)
            change = np.stack([np.bincount(gates, miss * x, gates_count) for x in inputs], axis=1) / size[:, None]
            weights += (RATE * change).astype(np.float32)
            for table, slot in zip(counts, slots):
                np.add.at(table, slot * 2 + bits, one)
            seen += len(bits)
        if seen:
            learned = np.concatenate([[seen], weights.ravel() * seen, outcomes.ravel()])
            # Most counts are 0 or small, so packed they take a fraction of the room.
            parts = [pa.compress(part.astype(np.float32).tobytes(), "zstd", True) for part in (*np.split(counts, SLICES, axis=1), learned)]
            sizes = [counts.size // SLICES] * SLICES + [learned.size]
            yield pa.record_batch([np.arange(SLICES + 1), np.full(SLICES + 1, TaskContext.get().partitionId()), np.array(sizes),
                                   pa.array(parts, pa.binary())], ["slice", "part", "size", "numbers"])

    return run


def _unpacked(numbers: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(numbers, size * 4, "zstd"), np.float32)


def _add(table: pa.Table) -> pa.Table:
    size = table["size"][0].as_py()
    total = np.zeros(size, np.float32)
    for part in table["numbers"]:
        total += _unpacked(part.as_py(), size)
    return table.slice(0, 1).set_column(3, "numbers", pa.array([pa.compress(total.tobytes(), "zstd", True)], pa.binary()))


def fit_bits(rows: DataFrame, examples, tables: int, slots: int, gates: int) -> BitModel:
    """Fit predictors and their mixing on the bits that ``examples`` finds in all rows of a one-column table."""
    schema = "slice long, part long, size long, numbers binary"
    learned = rows.mapInArrow(_learn_bits(examples, tables, slots, gates), schema)
    # Partitions add up in groups first, so that no task reads all of them.
    for groups in (64, 1):
        learned = learned.groupBy("slice", F.col("part") % groups).applyInArrow(_add, schema)
    found = {row["slice"]: _unpacked(row["numbers"], row["size"]) for row in learned.toArrow().to_pylist()}
    if not found:
        return BitModel(np.zeros((tables, slots), np.float32), np.zeros((gates, tables), np.float32),
                        np.full((gates, LEVELS), 0.5, np.float32))
    counts = np.concatenate([found[n].reshape(tables, -1, 2) for n in range(SLICES)], axis=1)
    seen, weights, outcomes = np.split(found[SLICES], [1, 1 + gates * tables])
    outcomes = outcomes.reshape(2, gates, LEVELS)
    plain = 1 / (1 + np.exp(-(np.arange(LEVELS) - LEVELS // 2) / 2))
    refined = (outcomes[1] + 4 * plain) / (outcomes.sum(0) + 4)
    return BitModel(_predictions(counts), weights.reshape(gates, -1) / seen, refined.astype(np.float32))


@dataclasses.dataclass
class Vocabulary:
    """Words with a code of their own. The first is the end mark, the second stands for all other words."""

    keys: np.ndarray  # hashes
    counts: np.ndarray
    codes: np.ndarray  # from the highest of CODE_BITS bits on
    sizes: np.ndarray  # bits of each code
    topics: Topics


def word_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes of words in the order given, none the start of another, and their sizes in bits.

    A word's code is its place among all tokens, down to the bit that tells it
    from both neighbours, so neighbours share the start of their codes.
    """
    share = counts / max(1, counts.sum()) + 2.0**-30
    upto = np.cumsum(share)
    codes = ((upto - share / 2) / upto[-1] * 2.0**CODE_BITS).astype(np.int64)
    sizes = CODE_BITS - np.floor(np.log2(codes[1:] ^ codes[:-1])).astype(np.int64)
    return codes, np.maximum(np.append(sizes, 1), np.append(1, sizes))


@dataclasses.dataclass
class Words:
    """The words of some texts, with an end mark after each text."""

    words: np.ndarray  # places in the vocabulary
    keys: np.ndarray  # hashes
    bounds: np.ndarray
    topic: np.ndarray  # of each text
    contexts: np.ndarray  # (context, word)
    starts: np.ndarray  # bytes of each word; of end marks, an empty stretch
    ends: np.ndarray


class TextReader:
    """Turns texts into words and the bits of their codes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.table = LongTable(len(vocabulary.keys))
        self.table.put(vocabulary.keys, np.arange(len(vocabulary.keys)))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        starts, ends, bounds = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        topic = self.vocabulary.topics.assign(hashes, bounds)
        keys = np.insert(hashes, bounds[1:], np.uint64(END_KEY))
        starts, ends = np.insert(starts, bounds[1:], 0), np.insert(ends, bounds[1:], 0)
        bounds = bounds + np.arange(len(bounds))
        words = self.table.get(keys)
        words[words < 0] = 1
        # Before a text's first word stands the end mark of another.
        before = np.append(np.uint64(END_KEY), keys[:-1])
        contexts = np.stack([np.zeros(len(keys), np.uint64), np.repeat(mix(topic.astype(np.uint64) + np.uint64(1)), np.diff(bounds)),
                             mix(before + np.uint64(TOPICS + 1))])
        return Words(words, keys, bounds, topic, contexts, starts, ends)

    def bits(self, text: Words, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Slots (context, bit), values, gates and the word of each bit, for a stretch of words."""
        words = text.words[first:last]
        sizes = self.vocabulary.sizes[words]
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = (self.vocabulary.codes[words] | 1 << CODE_BITS)[word] >> (CODE_BITS - 1 - place)
        nodes = (start >> 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        slots = np.empty((CONTEXTS, len(word)), np.int32)
        for number, context in enumerate(text.contexts[:, first:last]):
            slots[number] = (nodes ^ context[word]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 20)
        return slots, start & 1, np.minimum(place, CODE_PLACES - 1), word

    def scores(self, model: BitModel, text: Words) -> np.ndarray:
        """The probability of each word's code."""
        out = [np.zeros(0)]
        for first in range(0, len(text.words), CODES_MIXED):
            slots, bits, gates, word = self.bits(text, first, first + CODES_MIXED)
            out.append(np.exp(np.bincount(word, np.log(model.chances(_looked_up(model.inputs, slots), bits, gates)))))
        return np.concatenate(out)


@dataclasses.dataclass
class WordModel:
    """What every task needs to score texts."""

    vocabulary: Vocabulary
    coding: BitModel
    spelling: BitModel
    tokens: int  # of all training texts
    words: int  # distinct ones
    topic_texts: np.ndarray
    rare_tokens: np.ndarray  # by topic: tokens of words without a code of their own
    novel: float  # share of new words among words without a code


def fit_words(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, WordModel]:
    """Learn from training documents which words they use, after which others, and how words are spelled.

    Returns the table of all words (key, word, count, and a count for each topic) and the model.
    """
    docs = docs.select(F.col(text_col).alias("text"))
    spark = docs.sparkSession
    topics = find_topics(docs)
    counts = docs.mapInArrow(_count_words(spark.sparkContext.broadcast(topics)),
                             "key long, word binary, " + ", ".join(f"{name} long" for name in TOPIC_COUNTS))
    counts = counts.groupBy("key", "word").agg(*(F.sum(name).alias(name) for name in TOPIC_COUNTS))
    counts = stored(counts.select("key", "word", sum(map(F.col, TOPIC_COUNTS), F.lit(0)).alias("count"), *TOPIC_COUNTS), "words")
    level = F.when(F.col("key") == END_KEY, -1).otherwise(F.floor(F.log2("count"))).alias("level")
    levels = counts.groupBy(level).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens"),
        F.count_if(F.col("count") == F.pow(F.lit(2), F.floor(F.log2("count")))).alias("lowest"),
        *(F.sum(f"topic{n}").alias(f"topic{n}") for n in range(TOPICS))).orderBy(F.desc("level")).collect()
    # Words seen once never have a code: they show where new words are to be expected.
    least, total = 2, 0
    for row in levels:
        total += row["words"]
        if total > SHARED_WORDS:
            least = max(2, 2 ** (row["level"] + 1))
            break
    rare = [row for row in levels if 0 <= row["level"] and 2 ** row["level"] < least]
    rare_tokens = np.array([sum(row[f"topic{n}"] for row in rare) for n in range(TOPICS)])
    # A word seen n times in training was seen n + 1 times with the next text; so words seen once stand for new ones.
    once = sum(row["lowest"] for row in rare if row["level"] == 0)
    next_up = sum(row["lowest"] * least for row in levels if 2 ** max(0, row["level"]) == least)
    novel = min(0.99, max(1e-6, once / (rare_tokens.sum() + next_up))) if len(rare) else 1.0
    shared = counts.where((F.col("count") >= least) & (F.col("key") != END_KEY)).drop("word").toArrow()
    numbers = np.stack([shared[f"topic{n}"].to_numpy() for n in range(TOPICS)], axis=1)
    ends = [row for row in levels if row["level"] == -1]
    topic_texts = np.array([sum(row[f"topic{n}"] for row in ends) for n in range(TOPICS)])
    # Words of one topic stand together, so that the first bits of a code tell the topic.
    order = np.lexsort((shared["key"].to_numpy(), -shared["count"].to_numpy(), numbers.argmax(1)))
    keys = np.append(np.array([END_KEY, OTHER_KEY], np.uint64), shared["key"].to_numpy().view(np.uint64)[order])
    seen = np.append([topic_texts.sum(), rare_tokens.sum()], shared["count"].to_numpy()[order])
    vocabulary = Vocabulary(keys, seen, *word_codes(seen), topics)
    coding = fit_bits(docs, _coded_bits(spark.sparkContext.broadcast(vocabulary)), CONTEXTS, CODE_SLOTS, CODE_PLACES)
    spelling = fit_bits(counts.select("word"), _spelled_bits, len(ORDERS), SLOTS, PLACES * 8)
    return counts, WordModel(vocabulary, coding, spelling, sum(row["tokens"] for row in levels),
                             sum(row["words"] for row in levels), topic_texts, rare_tokens, novel)


class _Spellings:
    """Spelling probabilities of words by hash, each computed once."""

    def __init__(self, model: BitModel):
        self.model = model
        self._empty()

    def _empty(self) -> None:
        self.table, self.scores = LongTable(SHARED_WORDS), np.zeros(0)

    def __call__(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        places = self.table.get(keys)
        missed = np.flatnonzero(places < 0)
        if len(missed):
            if len(self.scores) and len(self.scores) + len(missed) > SHARED_WORDS:
                self._empty()
                return self(keys, data, starts, ends)
            if len(missed) > SHARED_WORDS:  # a very long text
                self.table = LongTable(len(missed))
            raw = data.tobytes().translate(_FOLD)
            words = [raw[a:b] for a, b in zip(starts[missed].tolist(), ends[missed].tolist())]
            places[missed] = np.arange(len(self.scores), len(self.scores) + len(missed))
            self.table.put(keys[missed], places[missed])
            self.scores = np.concatenate([self.scores, spelling_scores(self.model, words)])
        return self.scores[places]


def _earlier(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in its text, from 0, and how often the text had it before."""
    sizes = np.diff(bounds)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
    own = np.repeat(np.arange(len(sizes)), sizes) * (words.max(initial=0) + 1) + words
    order = np.argsort(own, kind="stable")
    rank = np.arange(len(words))
    first = np.diff(own[order], prepend=-1) != 0
    before = np.empty(len(words), np.int64)
    before[order] = rank - np.maximum.accumulate(np.where(first, rank, 0))
    return place, before


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: WordModel = shared.value
        reader, spellings = TextReader(model.vocabulary), _Spellings(model.spelling)
        topics = np.log10((model.topic_texts + 1) / (model.topic_texts.sum() + TOPICS))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                text = reader.read(data, offsets)
                total = lambda x: np.diff(np.append(0, np.cumsum(x))[text.bounds])
                common = text.words != 1
                rare = np.flatnonzero(~common)
                keys, where, again = np.unique(text.keys[rare], return_index=True, return_inverse=True)
                # A word is new to the text with chance 1 - copying, or one of those before it.
                words = text.words.astype(np.int64)
                words[rare] = len(model.vocabulary.keys) + again
                place, before = _earlier(words, text.bounds)
                copying = REPEATED * place / (place + SETTLED)
                copied = copying * before / np.maximum(place, 1)
                chance = (1 - copying) * reader.scores(model.coding, text)
                spelled = spellings(keys, data, text.starts[rare[where]], text.ends[rare[where]])[again]
                with np.errstate(divide="ignore"):  # long words are less likely than the smallest number
                    other = np.logaddexp(np.log(chance[rare] * model.novel) + spelled, np.log(copied[rare])) / np.log(10)
                seen = model.vocabulary.counts[text.words]
                cuts, count = pa.array(np.searchsorted(rare, text.bounds).astype(np.int32)), last - first
                listed = lambda x: pa.ListArray.from_arrays(cuts, x)
                yield pa.record_batch(
                    [row + np.arange(count), batch["doc_id"][first:last], np.diff(text.bounds), total(common & (seen > 0)),
                     total(np.where(common, np.log10(seen + 1), 0)),
                     total(np.where(common, np.log10(chance + copied), 0)) + topics[text.topic], text.topic.astype(np.int32),
                     listed(text.keys[rare].view(np.int64)), listed(chance[rare] * (1 - model.novel)), listed(other)],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "score", "topic", "rare", "chances", "others"])
                row += count

    return run


def score_texts(docs: DataFrame, counts: DataFrame, model: WordModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score whole texts with a fitted model.

    Returns one row per input row: doc_id, n_tokens (words and the end mark),
    n_known (those seen in training), train_tokens, base_score and score. Both
    scores are decimal logarithms of the text's probability: ``base_score``
    from word counts plus one, ``score`` from the model. A null or empty text
    is just the end mark; repeated rows are scored each time; an empty table
    gives no rows. Words are told apart by a 64-bit hash.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scored = stored(docs.mapInArrow(
        _score(docs.sparkSession.sparkContext.broadcast(model)),
        "row long, doc_id long, n_tokens long, n_known long, base double, score double, topic int, rare array<long>, "
        "chances array<double>, others array<double>"), "scores")
    rare = scored.select("row", "topic", F.explode(F.arrays_zip("rare", "chances", "others")).alias("word")).select(
        "row", "topic", F.col("word.rare").alias("key"), F.col("word.chances").alias("chance"), F.col("word.others").alias("other"))
    # The word's share of all rarer words, mostly of those in texts of the same topic.
    own = F.coalesce(*(F.when(F.col("topic") == n, F.col(f"topic{n}") * (TOPIC_SHARE / max(1, int(tokens))))
                       for n, tokens in enumerate(model.rare_tokens)), F.lit(0.0))
    overall = F.col("count") * ((1 - TOPIC_SHARE) / max(1, int(model.rare_tokens.sum())))
    chance = F.when(F.col("count").isNull(), F.col("other")).otherwise(
        F.log10(F.col("chance") * (own + overall) + F.pow(F.lit(10.0), "other")))
    rare = rare.join(counts.drop("word"), "key", "left").groupBy("row").agg(
        F.count("count").alias("rare_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(chance).alias("rare_score"))
    sum_of = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.drop("rare", "chances", "others").join(rare, "row", "left").select(
        "doc_id", "n_tokens", sum_of("n_known", "rare_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (sum_of("base", "rare_base") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.words + 1)))).alias("base_score"),
        sum_of("score", "rare_score").alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that the model doesn't learn from: a seventh, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, model = fit_words(docs.where(~held_out()))
    return score_texts(docs, counts, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                                   "train_tokens", "base_score", "score")
