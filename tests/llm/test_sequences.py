"""Packed sequences: every token once, little padding, whole remainders where they fit."""

import collections
import itertools
import os

import numpy as np
import pytest

from rivulet.llm import bpe, sequences


def check_packing(pieces, size, slack):
    """Pieces are (sequence, offset, length, document, start)."""
    end = collections.Counter()
    for sequence, offset, length, *_ in sorted(pieces):
        assert length > 0 and offset == end[sequence]
        end[sequence] += length
    assert sorted(end) == list(range(len(end)))
    for filled in end.values():
        assert size - slack <= filled <= size or filled & (filled - 1) == 0
    return end


@pytest.mark.parametrize("counts", [{5: 3}, {3: 4, 7: 9, 60: 1}, {64: 2, 33: 40}, {1: 1}, {n: n % 7 for n in range(1, 65)}])
def test_fullest_reaches_the_best_sum(counts):
    for room in (0, 4, 29, 64):
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1) if s + n * k <= room}
        chosen = sequences.fullest(counts, room)
        assert sum(n * c for n, c in chosen.items()) == max(sums)
        assert all(c <= counts[n] for n, c in chosen.items())


@pytest.mark.parametrize("seed", range(12))
def test_a_plan_places_every_remainder_once(seed):
    random = np.random.default_rng(seed)
    size, slack, whole = 128, int(random.integers(0, 3)), int(random.integers(0, 4))
    few = random.integers(1, size, int(random.integers(1, 20)))
    counts = {int(n): int(random.integers(0, 60)) for n in few}
    plan = sequences.plan_windows(counts, whole, size, slack)
    taken = np.zeros(int(plan.ends[-1]), int)
    taken[plan.whole : plan.whole + whole * size] += 1
    for length, count in counts.items():
        for at in plan.places(np.full(count, length), np.arange(count)).tolist():
            taken[at : at + length] += 1
    assert taken.max(initial=0) <= 1
    starts = plan.start(np.arange(int(plan.sequence(plan.ends[-1:] - 1)[0]) + 2)) if len(taken) else [0]
    for a, b in itertools.pairwise(np.asarray(starts).tolist()):
        filled = int(taken[a:b].sum())
        assert filled == taken[a : a + filled].sum() and (filled >= size - slack or filled == b - a and filled & (filled - 1) == 0)


def test_billions_of_documents_need_a_small_plan():
    random = np.random.default_rng(3)
    plan = sequences.plan_windows({n: int(c) for n, c in enumerate(random.integers(0, 10**8, 1024)) if n})
    assert len(plan.keys) < 20_000


@pytest.mark.parametrize("size, slack", [(64, 2), (1024, 8)])
def test_pieces_hold_every_token_once(spark, size, slack):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random = np.random.default_rng(7)
    rows = [(None, None), (1, None), (2, ""), (3, "same"), (3, "same"), (4, "<|endoftext|> in a text")]
    rows += [(10 + i, "word " * int(random.integers(0, 90 if i % 9 else 4000))) for i in range(150)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, length int").repartition(5)
    got = sequences.pack_sequences(docs, path, size, slack).collect()
    assert sum(check_packing([(r.sequence_id, r.offset, r.length) for r in got], size, slack).values()) == sum(r.length for r in got)
    library = tokenizers.Tokenizer.from_file(path)
    want = collections.Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in rows)
    found = collections.defaultdict(list)
    for r in got:
        found[r.doc_id].append((r.start, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.doc_tokens))
    for (doc_id, ids), copies in want.items():
        pieces = sorted(set(found[doc_id])) if copies == 1 else sorted(found[doc_id])[::copies]
        if doc_id is None or copies == 1:
            assert [p[0] for p in pieces] == list(itertools.accumulate((len(p[1]) for p in pieces[:-1]), initial=0))
        assert tuple(itertools.chain(*(p[1] for p in pieces))) == ids and {p[2] for p in pieces} == {len(ids)}
    assert sum(r.length for r in got) == sum(len(ids) * c for (_, ids), c in want.items())


def test_empty_table_gives_no_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert sequences.pack_sequences(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_query_lists_all_pieces(spark, small):
    got = sequences.packed_documents(spark, small)
    assert got.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"),
                          ("doc_tokens", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    rows = got.collect()
    filled = check_packing([(r.sequence_id, r.offset, r.length) for r in rows], 1024, 8)
    tokens = {r.doc_id: r.doc_tokens for r in rows}
    assert sum(filled.values()) == sum(tokens.values()) and len(tokens) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert sum(filled.values()) > 0.995 * 1024 * (len(filled) - 10)


def test_pieces_with_the_same_hash_keep_their_own_tokens(spark):
    """Two strings of 1,024 letters built so that a plain power-sum hash can't tell them apart."""
    bits = ["ab"[bin(i).count("1") % 2] for i in range(1024)]
    text = "".join(bits)
    other = text.translate(str.maketrans("ab", "ba"))
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("test", pat_str=r" ?\p{L}+", mergeable_ranks=bpe.read_ranks(bpe.rank_file()), special_tokens={})
    docs = spark.createDataFrame([(1, text), (2, other)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.ids for r in bpe.encode(docs, bpe.rank_file()).collect()}
    assert got == {1: library.encode_ordinary(text), 2: library.encode_ordinary(other)}
