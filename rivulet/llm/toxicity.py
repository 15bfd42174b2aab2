"""Toxicity scores learned by weak supervision.

Words and word stems that labelled documents suggest become voters. A
generative model with one latent class per document estimates how often each
voter fires in either class, and how it depends on the voter it is most
correlated with, since a stem and its words fire together. Recorded labels
count as evidence that is right most of the time. The posterior labels then
train a linear classifier on the voters, which scores every document.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.llm.texts import span_hasher, text_blocks, word_spans

# Labelled documents that voters and models are fitted on, drawn by hash.
FIT_ROWS = 20_000
# Lexicon and stem voters kept, those that tell the classes apart best.
VOTERS = 400
# How often a recorded label is taken to be right.
LABEL_TRUST = 0.99
# Stems are the first bytes of a word.
STEMS = (4, 5, 6)
# Everything in ASCII but letters and digits separates words here.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclasses.dataclass
class ToxicityModel:
    """A linear classifier over the presence of words and stems."""

    marks: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _found_marks(texts: pa.Array, marks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The row of every text and which of the sorted marks it has, each once."""
    for first, last, data, offsets in text_blocks(texts):
        starts, ends, bounds = word_spans(data, offsets, _GAPS)
        words = np.repeat(np.arange(last - first), np.diff(bounds))
        hashed, found = span_hasher(data), []
        for kind, length in enumerate((None, *STEMS)):
            long = slice(None) if length is None else np.flatnonzero(ends - starts > length)
            values = hashed(starts[long], ends[long] if length is None else starts[long] + length) + np.uint64(kind)
            if len(marks):
                places = np.minimum(np.searchsorted(marks, values), len(marks) - 1)
                hit = marks[places] == values
                found.append(words[long][hit] * len(marks) + places[hit])
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        cuts = np.searchsorted(found, np.arange(last - first + 1) * len(marks))
        for row in range(last - first):
            yield first + row, found[cuts[row] : cuts[row + 1]] - row * len(marks)


def _all_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word and stem of the texts, with the number of texts that have it."""
    for batch in batches:
        parts = []
        for first, last, data, offsets in text_blocks(batch["text"]):
            starts, ends, bounds = word_spans(data, offsets, _GAPS)
            hashed = span_hasher(data)
            values = [hashed(starts, ends)]
            for kind, length in enumerate(STEMS, 1):
                values.append(np.where(ends - starts > length, hashed(starts, np.minimum(starts + length, ends)) + np.uint64(kind), values[0]))
            values = np.stack(values)
            parts += [np.unique(values[:, bounds[row] : bounds[row + 1]]) for row in range(last - first)]
        if parts:
            marks, texts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([marks.view(np.int64), texts], ["mark", "texts"])


def _votes(marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [found for _, found in _found_marks(batch["text"], marks.value)]
            yield pa.record_batch([batch["toxic"], pa.array(votes, pa.list_(pa.int32()))], ["toxic", "votes"])

    return run


def _tree(fired: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each voter the one it depends on, -1 for none.

    A spanning tree of the largest mutual information between voters within
    the classes.
    """
    n, voters = fired.shape
    shared = np.zeros((voters, voters))
    for weight in (toxic, 1 - toxic):
        total = weight.sum() + 1
        both = (fired * weight[:, None]).T @ fired + 0.25
        own = np.diag(both) + 0.25
        for a in (True, False):
            for b in (True, False):
                one = own if a else total - own
                two = own if b else total - own
                joint = both if a and b else own[:, None] - both if a else own[None, :] - both if b else (
                    total - own[:, None] - own[None, :] + both)
                joint = np.maximum(joint, 0.25)
                shared += joint / n * np.log(joint * total / np.outer(one, two))
    parents, best = np.full(voters, -1), shared[0].copy()
    near, waiting = np.zeros(voters, int), np.ones(voters, bool)
    waiting[0] = False
    for _ in range(voters - 1):
        new = int(np.where(waiting, best, -np.inf).argmax())
        parents[new], waiting[new] = near[new], False
        closer = waiting & (shared[new] > best)
        best[closer], near[closer] = shared[new][closer], new
    return parents


def posterior_labels(fired: np.ndarray, labels: np.ndarray, trust: float = LABEL_TRUST, rounds: int = 10) -> np.ndarray:
    """The probability that each row is toxic, given its votes and its recorded label.

    ``fired`` has a 0/1 column per voter. Expectation maximisation estimates
    the voters' rates by class and by the state of the voter they depend on.
    """
    toxic = np.where(labels, trust, 1 - trust)
    recorded = np.log(toxic / (1 - toxic))
    parents = _tree(fired, toxic)
    above = np.where(parents >= 0, fired[:, parents], 0)
    for _ in range(rounds):
        odds = recorded + np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1))
        for weight, sign in ((toxic, 1), (1 - toxic, -1)):
            overall = (weight @ fired + 0.5) / (weight.sum() + 1)
            for state in (above, 1 - above):
                rate = (weight @ (fired * state) + overall) / (weight @ state + 1)
                odds = odds + sign * (state * np.where(fired > 0, np.log(rate), np.log1p(-rate))).sum(1)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def _linear(features: np.ndarray, labels: np.ndarray, penalty: float = 0.5, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the bias last."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights += np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled documents.

    Rows of ``labels`` with a null id or label are ignored. Without any toxic
    or any clean labelled document the model scores everything 0.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = labels.dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(drawn), "doc_id"), "labelled")
    toxic = sample.where("toxic = 1")
    least = max(3, toxic.count() // 50)
    marks = toxic.mapInArrow(_all_marks, "mark long, texts long").groupBy("mark").agg(F.sum("texts").alias("texts"))
    marks = np.sort(marks.where(F.col("texts") >= least).select("mark").toArrow()["mark"].to_numpy().view(np.uint64))
    votes = sample.select("toxic", "text").mapInArrow(
        _votes(spark.sparkContext.broadcast(marks)), "toxic int, votes array<int>").toArrow().combine_chunks()
    label = votes["toxic"].to_numpy() > 0
    if not len(marks) or label.all() or not label.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)

    lists = votes["votes"].combine_chunks()
    row = np.repeat(np.arange(len(label)), np.diff(lists.offsets.to_numpy()))
    mark = lists.values.to_numpy()
    count = [np.bincount(mark[label[row] == side], minlength=len(marks)) for side in (False, True)]
    sizes = [(~label).sum(), label.sum()]
    rate = (count[0] + count[1] + 1) / len(label)
    score = (count[1] / sizes[1] - count[0] / sizes[0]) / np.sqrt(rate * (1 / sizes[0] + 1 / sizes[1]))
    # Voters have to be far more frequent in toxic documents than chance allows.
    good = np.flatnonzero((score > 4.5) & (count[1] / sizes[1] > 5 * count[0] / sizes[0]))
    good = np.sort(good[np.argsort(-score[good], kind="stable")][:VOTERS])
    if not len(good):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(sizes[1] / sizes[0])))
    place = np.full(len(marks), -1)
    place[good] = np.arange(len(good))
    fired = np.zeros((len(label), len(good)))
    fired[row[place[mark] >= 0], place[mark[place[mark] >= 0]]] = 1
    posterior = posterior_labels(fired, label)
    weights = _linear(fired, posterior)
    return ToxicityModel(marks[good], weights[:-1], float(weights[-1]))


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    sums = np.array([model.weights[found].sum() for _, found in _found_marks(texts, model.marks)])
    return 1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The score of every text between 0 and 1: doc_id and score.

    One row per input row; a null or empty text is scored by the bias alone.
    """

    def run(batches):
        for batch in batches:
            if len(batch):
                yield pa.record_batch([batch["doc_id"], _scores(batch["text"], model)], ["doc_id", "score"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``limit``."""

    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(_scores(batch.column(place), model) < limit))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept apart to measure scores on: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted on the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
