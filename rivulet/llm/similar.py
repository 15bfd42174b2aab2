"""Documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from prefixes under one global order of shingles,
rare before frequent. A linked pair shares a shingle among the first few of
each set, so a document with enough rare shingles is indexed by those alone. A
document made mostly of frequent shingles is indexed by all its rare ones and,
over a longer prefix, by pairs of frequent shingles that follow each other in
the order: a linked pair must have one such pair in common, while documents
that only share a much-repeated passage meet rarely. Candidates are then
verified on whole shingle sets.

Every candidate group is first compared with two of its members only, one of
them as free of rare shingles as possible, which is how the common origin of
many edited copies looks. Members that this leaves in different components are
compared in blocks of bounded size, which report one link between components
instead of all pairs.

Which shingles count as frequent changes the number of candidates, never the
components found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.tables import stored
from rivulet.llm.texts import mix, shingles, text_blocks, word_hashes, word_spans

# A shingle is frequent from this many distinct texts on.
FREQUENT = 8
# At most this many frequent shingles are kept, the most frequent ones: 8 MB.
FREQUENT_LIMIT = 1 << 20
# Members of a candidate group that are all compared with one another through
# the group's smallest and largest member.
COVERED = 3
# Sets on either side of one blockwise comparison.
BLOCK = 512


# Lowest similarity at which every linked pair shares a combination.
LEAST_PERCENT = 70


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row and the sorted distinct shingle hashes of every text."""
    for first, last, data, offsets in text_blocks(texts):
        starts, ends, bounds = word_spans(data, offsets)
        values, cuts = shingles(word_hashes(data, starts, ends), bounds, size)
        for row in range(last - first):
            yield first + row, np.unique(values[cuts[row] : cuts[row + 1]])


def _identity(values: np.ndarray) -> int:
    """A signed 64-bit hash of a whole shingle set."""
    total = mix(values).sum(dtype=np.uint64) + np.uint64(len(values))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _repeated(size: int):
    """Shingles that several distinct texts of one Arrow batch hold, with their number."""

    def run(batches):
        for batch in batches:
            seen, parts = set(), []
            for _, values in shingle_sets(batch.column(0), size):
                if len(values) and (key := _identity(values)) not in seen:
                    seen.add(key)
                    parts.append(values)
            if parts:
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                often = counts > 1
                yield pa.record_batch([values[often].view(np.int64), counts[often]], ["shingle", "texts"])

    return run


def frequent_shingles(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """Sorted hashes of the most frequent shingles, at most ``FREQUENT_LIMIT``."""
    counts = docs.select(text_col).mapInArrow(_repeated(size), "shingle long, texts long")
    counts = counts.groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT)
    counts = stored(counts, "frequent")
    level, total = FREQUENT, 0
    by_level = counts.groupBy(F.floor(F.log2("texts")).alias("level")).count().orderBy(F.desc("level"))
    for row in by_level.collect():
        total += row["count"]
        if total > FREQUENT_LIMIT:
            level = 2 ** (row["level"] + 1)
            break
    found = counts.where(F.col("texts") >= level).select("shingle").toArrow()["shingle"].to_numpy()
    return np.sort(found.view(np.uint64))


def signatures(values: np.ndarray, often: np.ndarray, percent: int) -> np.ndarray:
    """What a shingle set is indexed by; see the module's description."""
    n = len(values)
    spare = n * (100 - percent) // 100
    if n * (100 - percent) // percent == 0:
        return values[:0]  # links only with equal sets
    rare, common = values[~often], values[often]
    if len(rare) > spare:
        return rare[: spare + 1]
    common = common[: 2 * n * (100 - percent) // 100 + 2 - 2 * len(rare)]
    return np.concatenate([rare, mix(common[:-1]) + common[1:]])


def _often(values: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(values), bool)
    return frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values


def _ranked_identity(values: np.ndarray, often: np.ndarray) -> int:
    """A set's identity, smaller the fewer rare shingles it has: its share of
    them in 4 bits, then 59 bits of the set's hash."""
    rank = min(15, 64 * int((~often).sum()) // max(1, len(values)))
    return rank << 59 | (_identity(values) & (1 << 64) - 1) >> 5


def profile(values: np.ndarray) -> bytes:
    """How many hashes of a set fall in each of up to 1024 equal ranges, about 8 in each."""
    bits = min(10, max(4, (len(values) >> 3).bit_length()))
    return np.minimum(np.bincount((values >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _folded(profiles: list[bytes], ranges: int) -> np.ndarray:
    """Profiles of at least so many ranges as rows of exactly that many; full ranges count as endless."""
    rows = [np.frombuffer(p, np.uint8).astype(np.int32) for p in profiles]
    return np.stack([np.where(r == 255, 1 << 20, r).reshape(ranges, -1).sum(1) for r in rows])


def _can_link(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these profiles can link at all, ``sizes`` being the sums of both sets' sizes."""
    both = np.minimum(a, b).sum(-1)
    return 100 * both >= percent * (sizes - both)


def _sift_pairs(percent: int):
    """Drop pairs whose profiles show that they share too little."""

    def run(batches):
        for batch in batches:
            left, right = batch["left_profile"].to_pylist(), batch["right_profile"].to_pylist()
            sizes = np.add(batch["left_size"].to_numpy(), batch["right_size"].to_numpy())
            ranges = np.array([min(len(a), len(b)) for a, b in zip(left, right)], np.int64)
            keep = np.zeros(len(batch), bool)
            for n in np.unique(ranges).tolist():
                rows = np.flatnonzero(ranges == n)
                keep[rows] = _can_link(_folded([left[r] for r in rows], n), _folded([right[r] for r in rows], n),
                                       sizes[rows], percent)
            yield batch.select(["low", "high"]).filter(pa.array(keep))

    return run


def _sift_block(percent: int):
    """Members of a block that can link with one of another component."""

    def run(table: pa.Table) -> pa.Table:
        profiles, roots = table["profile"].to_pylist(), table["root"].to_numpy()
        sizes, ranges = table["n_shingles"].to_numpy(), np.array([len(p) for p in profiles])
        keep = np.zeros(len(profiles), bool)
        for n in np.unique(ranges).tolist():
            rows = np.flatnonzero(ranges >= n)
            folded = _folded([profiles[r] for r in rows], n)
            for place in np.flatnonzero(ranges[rows] == n).tolist():
                row = rows[place]
                near = _can_link(folded[place], folded, sizes[row] + sizes[rows], percent) & (roots[rows] != roots[row])
                keep[rows[near]] = True
                keep[row] |= near.any()
        return table.select(["hub", "shingle_set", "root"]).filter(pa.array(keep))

    return run


def _index(size: int, percent: int, frequent):
    def run(batches):
        for batch in batches:
            sets, sizes, marks, profiles = [], [], [], []
            for _, values in shingle_sets(batch["text"], size):
                often = _often(values, frequent.value)
                sizes.append(len(values))
                profiles.append(profile(values))
                sets.append(_ranked_identity(values, often))
                marks.append(signatures(values, often, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, marks)]).astype(np.int32)
            flat = np.concatenate(marks) if marks else np.zeros(0, np.int64)
            yield pa.record_batch([batch["doc_id"], batch["content"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                                   pa.array(profiles, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                  ["doc_id", "content", "n_shingles", "shingle_set", "profile", "marks"])

    return run


def _verify(size: int, percent: int):
    """Keep the pairs of texts that link."""

    def run(batches):
        for batch in batches:
            keep = []
            left, right = (shingle_sets(batch.column(c), size) for c in ("left_text", "right_text"))
            for (row, a), (_, b) in zip(left, right, strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both) and both:
                    keep.append(row)
            yield batch.select(["low", "high"]).take(pa.array(keep, pa.int64()))

    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets, as products of 0/1 matrices."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    places = np.cumsum(shared) - 1
    keep = shared[columns]
    rows, columns = rows[keep], places[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(columns, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[rows[low:high], columns[low:high] - start] = 1
        both += held @ held.T
    return both


def _compare_block(size: int, percent: int):
    """One link for each two components that a block's texts connect."""

    def run(table: pa.Table) -> pa.Table:
        sets = [values for _, values in shingle_sets(table["text"], size)]
        names, roots = table["shingle_set"].to_numpy(), table["root"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        both = _intersections(sets)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        a, b = np.nonzero(linked & (roots[:, None] < roots[None, :]))
        _, first = np.unique(np.stack([roots[a], roots[b]]), axis=1, return_index=True)
        a, b = names[a[first]], names[b[first]]
        return pa.table({"low": np.minimum(a, b), "high": np.maximum(a, b)})

    return run


def _texts(docs: DataFrame, owners: DataFrame, wanted: DataFrame) -> DataFrame:
    """A text of each wanted shingle set, found by its owner's id and content."""
    owners = owners.join(wanted, "shingle_set").select("owner.doc_id", "owner.content", "shingle_set")
    docs = docs.withColumn("content", F.xxhash64("text"))
    return docs.join(owners, docs.doc_id.eqNullSafe(owners.doc_id) & (docs.content == owners.content)).select(
        "shingle_set", "text")


def _links(docs: DataFrame, owners: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs of shingle sets that link, found on their texts."""
    sides = [owners.select(F.col("shingle_set").alias(name), F.col("owner.profile").alias(f"{side}_profile"),
                           F.col("owner.n_shingles").alias(f"{side}_size")) for name, side in (("low", "left"), ("high", "right"))]
    pairs = pairs.join(sides[0], "low").join(sides[1], "high").mapInArrow(_sift_pairs(percent), "low long, high long")
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("low").alias("shingle_set")).union(pairs.select("high")).distinct()
    texts = stored(_texts(docs, owners, wanted), "candidates")
    low = texts.select(F.col("shingle_set").alias("low"), F.col("text").alias("left_text"))
    high = texts.select(F.col("shingle_set").alias("high"), F.col("text").alias("right_text"))
    return pairs.join(low, "low").join(high, "high").select("low", "high", "left_text", "right_text").mapInArrow(
        _verify(size, percent), "low long, high long")


def _blocks(member: DataFrame) -> DataFrame:
    """Deal each hub's members to pairs of blocks, so that any two of them meet in one."""
    blocks = member.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cells = member.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("shingle_set"), "blocks").cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cells.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")}).drop("own", "other", "blocks")


def _blockwise_links(docs: DataFrame, owners: DataFrame, member: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components within each hub's group, found block by block."""
    profiles = owners.select("shingle_set", "owner.profile", "owner.n_shingles")
    member = _blocks(member).join(profiles, "shingle_set").groupBy("hub", "a", "b").applyInArrow(
        _sift_block(percent), "hub long, shingle_set long, root long").distinct()
    member = stored(member, "members")
    texts = stored(_texts(docs, owners, member.select("shingle_set").distinct()), "candidates")
    return _blocks(member).join(texts, "shingle_set").groupBy("hub", "a", "b").applyInArrow(
        _compare_block(size, percent), "low long, high long").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The index of all rows, and the root of each shingle set's component with
    the set's smallest id and the row that owns it."""
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100")
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, "text", words))
    index = stored(docs.select("doc_id", F.xxhash64("text").alias("content"), "text").mapInArrow(
        _index(words, percent, frequent),
        "doc_id long, content long, n_shingles long, shingle_set long, profile binary, marks array<long>"), "shingles")
    sets = index.where("n_shingles > 0").groupBy("shingle_set").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct("doc_id", "content", "n_shingles", "profile")).alias("owner"))
    sets = stored(sets, "sets")

    # Copies of one set count once in the index from here on.
    marks = index.select("shingle_set", F.explode("marks").alias("mark"))
    groups = marks.groupBy("mark").agg(
        F.min("shingle_set").alias("low"), F.max("shingle_set").alias("high"), F.count("*").alias("members"))
    shared = stored(marks.join(groups.where("low < high"), "mark").distinct(), "shared")
    pairs = shared.select(F.least("low", "shingle_set").alias("low"), F.greatest("low", "shingle_set").alias("high"))
    pairs = pairs.union(shared.where(F.col("members") <= COVERED).select(
        F.least("high", "shingle_set"), F.greatest("high", "shingle_set")))
    pairs = stored(pairs.where("low < high").distinct(), "pairs")
    links = stored(_links(docs, sets, pairs, words, percent), "links")
    labels = components(links, "low", "high")

    # Groups of more members that are not yet all in one component.
    member = shared.where(F.col("members") > COVERED).select("mark", "shingle_set", F.col("low").alias("hub")).join(
        labels.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").withColumn(
        "root", F.coalesce("root", "shingle_set"))
    split = member.groupBy("mark").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("mark")
    member = stored(member.join(split, "mark").select("hub", "shingle_set", "root").distinct(), "members")
    if not member.isEmpty():
        links = links.union(_blockwise_links(docs, sets, member, words, percent))
        labels = components(links, "low", "high")

    roots = sets.join(labels.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").select(
        "shingle_set", "doc_id", "owner", F.coalesce("root", "shingle_set").alias("root"))
    return index, stored(roots, "roots")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles (the set's size) and
    component_id, the smallest doc_id reachable over links. Words are runs of
    characters other than space and tab to carriage return, with A-Z as a-z.
    A text with fewer than ``words`` words is one shingle; a null text or one
    without words has none and links with nothing, so it keeps its own id.
    Equal texts under repeated ids stay separate rows. Rows with a null id
    take part and can get a component_id from others. An empty table gives an
    empty result; other columns are ignored. ``percent`` is at least 70: below
    that, the combinations that find candidates can miss a link.
    """
    index, roots = _grouped(docs, id_col, text_col, words, percent)
    least = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return index.select("doc_id", "n_shingles", "shingle_set").join(
        roots.join(least, "root").select("shingle_set", "component_id"), "shingle_set", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies: one with the group's smallest id.

    Groups are those of ``similar_documents``. Columns stay as they are. Rows
    without words are in no group and all stay.
    """
    index, roots = _grouped(docs, id_col, text_col, words, percent)
    first = roots.groupBy("root").agg(F.min("owner").alias("owner")).select("owner.doc_id", "owner.content")
    kept = first.withColumn("one", F.lit(True)).unionByName(
        index.where("n_shingles = 0").select("doc_id", "content").distinct().withColumn("one", F.lit(False)))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text_col).alias("content"))
    rows = rows.join(kept, rows.doc_id.eqNullSafe(kept.doc_id) & (rows.content == kept.content)).select(
        "row", kept.doc_id, kept.content, "one")
    # Repeated rows of a kept text count once; only those are brought together.
    single = rows.where("one").groupBy("doc_id", "content").agg(F.first("row").alias("row"))
    return single.select("row.*").unionByName(rows.where("not one").select("row.*"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by near-equal wording: 4-word shingles, similarity 0.85."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
