"""Operators on small made-up tables, compared with plain computations."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest

from rivulet.llm import bpe, hamming, language, lengths, licenses, mixing, nearest, packed, similar, toxicity
from rivulet.llm.texts import hash_word

WORDS = [f"w{i}" for i in range(400)]
ODD = [(None, None), (1, None), (2, ""), (2, " \n\t "), (3, "one"), (3, "one"), (4, "ONE"), (5, "it's we'll  　 x²7!!"),
       (6, "y" * 5000 + " " * 40 + "é漢😀" * 200), (7, "<|endoftext|> 'reed 's're")]
SCHEMA = "doc_id long, text string, size string, row string"


def table(spark, rows):
    """Rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def near_copies():
    random = np.random.default_rng(5)
    rows = list(ODD)
    for group in range(6):
        words = random.choice(WORDS, 60 + 30 * group)
        for copy in range(7):
            own = words.copy()
            own[random.integers(0, len(own), copy // 2)] = "changed"
            rows.append((100 * group + 10 + copy, " ".join(own)))
    return rows


def brute_groups(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            least[x] = min(least.get(x, i), i)
    return collections.Counter((i, len(s), least.get(x) if s else i) for (i, _), s, x in zip(rows, sets, label))


def test_similar_documents_match_brute_force(spark):
    rows = near_copies()
    got = similar.similar_documents(table(spark, rows), words=4, percent=85).collect()
    assert collections.Counter(map(tuple, got)) == brute_groups(rows, 4, 85)


@pytest.mark.parametrize("text", ["two words", "only three words"])
@pytest.mark.parametrize("words", [4, 5])
def test_a_text_shorter_than_a_shingle_stands_alone(spark, text, words):
    got = similar.similar_documents(table(spark, [(1, text)]), words=words, percent=85).collect()
    assert list(map(tuple, got)) == [(1, 1, 1)]


def test_similarities_too_low_for_the_method_are_refused(spark):
    with pytest.raises(ValueError, match="percent"):
        similar.similar_documents(table(spark, ODD), percent=60)


def test_frequent_shingles_change_no_group():
    random = np.random.default_rng(1)
    sets = [np.unique(random.integers(0, 1 << 63, 80).astype(np.uint64))]
    for _ in range(30):
        own = random.choice(sets[0], len(sets[0]) - int(random.integers(0, 9)), replace=False)
        sets.append(np.unique(np.concatenate([own, random.integers(0, 1 << 63, 4).astype(np.uint64)])))
    for frequent in (np.zeros(0, np.uint64), sets[0], sets[0][::2]):
        marks = [set(similar.signatures(s, similar._often(s, frequent), 85).tolist()) for s in sets]
        for a in range(len(sets)):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    assert marks[a] & marks[b]


def test_first_of_each_group_keeps_columns_and_one_row(spark):
    docs = table(spark, near_copies())
    kept = similar.first_of_each_group(docs, words=4, percent=85)
    assert kept.columns == docs.columns
    groups = brute_groups(near_copies(), 4, 85)
    with_words = {c for _, n, c in groups if n}
    assert kept.where("text rlike '[^ \\\\t-\\\\r]'").count() == len(with_words)


def test_encoding_matches_the_library_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.read_ranks(bpe.rank_file()), special_tokens={})
    encoded = bpe.encode(table(spark, ODD), bpe.rank_file())
    got = collections.Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect())
    assert got == collections.Counter((i, tuple(library.encode_ordinary(t or ""))) for i, t in ODD)
    texts = collections.Counter((r.doc_id, bytes(r.decoded)) for r in bpe.decode(encoded, bpe.rank_file()).collect())
    assert texts == collections.Counter((i, (t or "").encode()) for i, t in ODD)


def test_length_sums(spark):
    table_ = lengths.length_histogram(table(spark, ODD), bpe.rank_file()).cache()
    sizes = [len(r.ids) for r in bpe.encode(table(spark, ODD), bpe.rank_file()).collect()]
    assert {r.length: r.documents for r in table_.collect()} == collections.Counter(sizes)
    for limit in (0, 3, 10, 10**6):
        row = lengths.tokens_at_limit(table_, limit).first()
        assert row.tokens_truncated == sum(min(n, limit) for n in sizes)
    assert lengths.length_quantile(table_, 0.5).first().length == sorted(sizes)[math.ceil(len(sizes) / 2) - 1]


def test_packed_blocks_round_trip():
    random = np.random.default_rng(2)
    for ids in (np.zeros(1), random.integers(0, 50_000, 999), np.array([7, 7, 7, 2**31 - 1]), np.full(50, 9)):
        assert packed.unpack(packed.pack(ids.astype(np.int64))).tolist() == ids.astype(np.int64).tolist()


def test_token_files_hold_every_document_in_order(spark, work):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, (8, "a <|endoftext|> b"), (9, "<|endoftext|><|endoftext|>"), (10, "<|endoftext"), (11, "|> after")]
    packed.write_token_files(table(spark, texts), tokenizer, f"{work}/tokens")
    rows = packed.read_token_files(spark, f"{work}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    library = tokenizers.Tokenizer.from_file(tokenizer)
    assert collections.Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == collections.Counter(
        (i, (*library.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in texts)
    start = 0
    for row in rows:
        assert (row.start, zlib.crc32(row.ids), len(row.ids)) == (start, row.ids_crc32, 4 * row.n_tokens)
        start += row.n_tokens


def test_mix_reaches_targets(spark):
    random = np.random.default_rng(3)
    rows = [(i, None if i % 9 == 0 else f"s{i % 4}", int(random.integers(0, 50))) for i in range(3000)] + [(1, "tiny", None)]
    docs = spark.createDataFrame(rows, "copies long, source string, size long")
    mixed = mixing.mix_sources(docs, "size").collect()
    assert len(mixed) == len(rows)
    assert sum({r.document.source: r.target for r in mixed}.values()) == pytest.approx(sum(s or 0 for *_, s in rows))
    for source in {r.document.source for r in mixed}:
        own = [r for r in mixed if r.document.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 50
        assert own[0].target <= 3 * own[0].source_size
        assert all(r.copies <= 3 and len(r.positions) == r.copies for r in own)


def test_very_large_documents_dont_spoil_the_mix(spark):
    """Each source has a document as large as all its others together."""
    random = np.random.default_rng(8)
    rows = [(s, int(n)) for s in range(9) for n in random.integers(1, 60, 100)] + [(s, 3000) for s in range(9)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "source int, size int").selectExpr(
        "string(source) source", "size", "map('a', size) extra"), "size").collect()
    for source in {r.document.source for r in mixed}:
        own = [r for r in mixed if r.document.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 30
        assert all(0 <= p <= 1 for r in own for p in r.positions)


def test_training_order_keeps_columns_of_any_name_and_type(spark):
    docs = spark.createDataFrame([(i, "a b", "s", i) for i in range(20)], "doc_id long, text string, source string, n int")
    docs = docs.selectExpr("doc_id", "text", "source", "map('k', n) AS Position", "array(map(n, n)) AS position_")
    ordered = mixing.training_order(mixing.mix_sources(docs, mixing.word_count("text")))
    assert ordered.columns == [*docs.columns, "position__"] and ordered.count() >= 20


def test_sources_of_equal_size_share_all_words(spark):
    sizes = spark.createDataFrame([(f"s{i}", 1300) for i in range(4)], "source_key string, source_size long")
    rows = mixing.source_targets(sizes, mixing.WEIGHTS, mixing.TRENDS, mixing.MOST_REPEATS).collect()
    assert {r.source_key: r.target for r in rows} == pytest.approx({"s0": 2000, "s1": 800, "s2": 400, "s3": 2000})


def test_toxicity_finds_unseen_documents(spark):
    """The insults are made-up words."""
    random = np.random.default_rng(4)
    rows, marks = [], []
    for i in range(600):
        words = list(random.choice(WORDS, 40))
        if i % 6 == 0:
            words[3:5] = random.choice(["grumblefax", "snorkwit", "blatherox"], 2)
        rows.append((i, " ".join(words)))
        marks.append((i, int(i % 6 == 0)))
    labels = spark.createDataFrame([m for m in marks if m[0] % 5] + [(None, 1), (8, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, rows), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, rows), model).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, t in marks)
    assert toxicity.without_toxic(table(spark, ODD), model).count() == len(ODD)


def test_hamming_search_is_exact():
    random = np.random.default_rng(6)
    codes = random.integers(0, 1 << 63, 500).astype(np.uint64)
    codes[100:200] = codes[0]
    ids = random.permutation(500)
    place, row, distance = hamming.search(ids, codes, codes[:40], 7)
    for q in range(40):
        apart = np.bitwise_count(codes ^ codes[q]).astype(int)
        order = np.lexsort((ids, apart))[:7]
        assert sorted(zip(distance[place == q], row[place == q])) == sorted(zip(apart[order], ids[order]))


def test_nearest_vectors_on_odd_rows(spark):
    random = np.random.default_rng(8)
    rows = [(i, random.standard_normal(8).tolist()) for i in range(300)]
    rows += [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8), (None, [1.0] * 8), rows[0]]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(docs, nearest.F.col("vec_id") % 100 == 0).collect()
    points = np.array([v for _, v in rows[:300]])
    hits = sum(r.vec_id in np.argsort(((points - points[r.query_id]) ** 2).sum(1))[1:11] for r in got)
    assert {r.query_id for r in got} == {0, 100, 200} and hits >= 27


def test_repeated_vectors_take_one_place_and_small_lists_are_not_the_end(spark):
    """A large cluster, and a far one of four rows of which one is repeated."""
    random = np.random.default_rng(9)
    points = random.standard_normal((2000, 8))
    points[:4] += 60
    rows = list(enumerate(points.tolist()))
    docs = spark.createDataFrame(rows + [rows[1]] * 15 + [rows[500]] * 15, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(docs, nearest.F.col("vec_id").isin(0, 501)).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (0, 501)}
    assert all(len(set(ids)) == 10 for ids in found.values())
    assert set(found[0][:3]) == {1, 2, 3}


def test_a_scan_returns_each_id_once():
    random = np.random.default_rng(10)
    points, ids = random.standard_normal((60, 4)), np.arange(60)
    points, ids = np.concatenate([points[[3] * 20], points]), np.concatenate([ids[[3] * 20], ids])
    places, _ = nearest._scan(points, points, ids, points[23] + 0.01, points[23] + 0.01, -1, 10)
    assert len(set(ids[places])) == 10 and ids[places[0]] == 3


def test_licenses_with_changed_words(spark):
    notice = licenses.NOTICES["GPL-3.0"]
    rows = [*ODD, (20, f"some text\n{notice}\nmore"), (21, notice.replace("this work", "that work").replace("version", "release")),
            (22, "licensed under nothing at all")]
    found = {r.doc_id: r for r in licenses.find_licenses(table(spark, rows)).collect()}
    assert set(found) == {20, 21} and found[20].coverage == 1 and 0.8 <= found[21].coverage < 1
    assert (found[20].start, found[20].end) == (10, 9 + len(notice))


def test_each_licence_is_found_as_itself(spark):
    names = list(licenses.NOTICES)
    rows = [(i, f"words before {licenses.NOTICES[name]} words after") for i, name in enumerate(names)]
    found = {(names[r.doc_id], r.license) for r in licenses.find_licenses(table(spark, rows)).collect() if r.coverage == 1}
    extra = {pair for pair in found if pair[0] != pair[1]}
    assert {name for name, other in found if name == other} == set(names)
    whole = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
    # Those that hold a shorter one.
    assert extra == {("Apache-2.0-notice", "Apache-2.0"), *((f"{name}-full", f"{name}-text") for name in whole)}


def test_whole_licences_are_found_with_changed_words(spark):
    """Long templates keep only some fingerprints; a seventh of their words is changed here."""
    random, rows, names = np.random.default_rng(6), [], [n for n in licenses.NOTICES if n.endswith("-full")]
    assert all(len(licenses._words(licenses.NOTICES[n])) >= licenses.LONG for n in names)
    for i in range(60):
        words = licenses.NOTICES[names[i % len(names)]].split()
        for at in random.choice(len(words), len(words) // 7, replace=False):
            words[at] = f"other{at}"
        rows.append((i, "\n".join(["Copyright someone", *words, "the program"])))
    found = {r.doc_id: r for r in licenses.find_licenses(table(spark, rows)).collect() if r.license == names[r.doc_id % len(names)]}
    assert set(found) == set(range(60)) and all(0.8 <= r.coverage < 0.9 for r in found.values())


def test_one_changed_word_hides_no_short_notice(spark):
    words = licenses.NOTICES["MIT"].rstrip(".").split()
    rows = [(i, " ".join(["before", *words[:i], "changed", *words[i + 1 :], "after"])) for i in range(len(words))]
    found = {r.doc_id for r in licenses.find_licenses(table(spark, rows)).collect() if r.license == "MIT"}
    assert found == set(range(len(words)))


def test_base_scores_match_plain_counts(spark):
    rows = near_copies()
    counts, model = language.fit_words(table(spark, rows))
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for _, t in rows]
    seen = collections.Counter(w for t in texts for w in t)
    total, distinct = sum(seen.values()), len(seen)
    want = sorted(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in t) for t in texts)
    got = language.score_texts(table(spark, rows), counts, model).collect()
    assert sorted(r.base_score for r in got) == pytest.approx(want)
    assert all(r.train_tokens == total and r.n_known == r.n_tokens and r.score < 0 for r in got)


def test_earlier_words_of_a_text():
    words, bounds = np.array([4, 4, 0, 4, 4, 0, 7]), np.array([0, 0, 4, 4, 7])
    place, before = language._earlier(words, bounds)
    assert place.tolist() == [0, 1, 2, 3, 0, 1, 2] and before.tolist() == [0, 1, 0, 2, 0, 0, 0]
    assert all(len(x) == 0 for x in language._earlier(words[:0], np.array([0, 0])))


def plain_score(model, counts, text):
    """A text's score, word by word and bit by bit."""
    reader = language.TextReader(model.vocabulary)
    data = np.frombuffer(text.encode(), np.uint8)
    read = reader.read(data, np.array([0, len(data)]))
    topic, words = int(read.topic[0]), text.split()
    score = math.log10((model.topic_texts[topic] + 1) / (model.topic_texts.sum() + language.TOPICS))
    for place, word in enumerate([*words, None]):
        chance = 1.0
        slots, bits, gates, _ = reader.bits(read, place, place + 1)
        for column, bit, gate in zip(slots.T, bits, gates):
            mixed = sum(model.coding.weights[gate, n] * model.coding.inputs[n, slot] for n, slot in enumerate(column))
            level = round(min(8, max(-8, mixed)) * 2) + language.LEVELS // 2
            one = (1 / (1 + math.exp(-mixed)) + model.coding.refined[gate, level]) / 2
            chance *= one if bit else 1 - one
        if word is not None and read.words[place] == 1:  # no code of its own
            row, rare = counts.get(word), model.rare_tokens
            seen = 0 if row is None else (language.TOPIC_SHARE * row[f"topic{topic}"] / max(1, rare[topic])
                                          + (1 - language.TOPIC_SHARE) * row["count"] / rare.sum())
            spelled = math.exp(language.spelling_scores(model.spelling, [word.encode()])[0])
            chance *= (1 - model.novel) * seen + model.novel * spelled
        copying = language.REPEATED * place / (place + language.SETTLED)
        score += math.log10((1 - copying) * chance + (copying * words[:place].count(word) / place if place else 0))
    return score


def test_scores_match_a_plain_version(spark, monkeypatch):
    """With new and repeated words, and words whose counts come from a join."""
    rows = near_copies()
    texts = ["", "zorkel", "zorkel zorkel", "w1", "w1 w1 zorkel w2 w1", *(t.lower() for _, t in rows[:5] if t)]
    for shared in (language.SHARED_WORDS, 4):
        monkeypatch.setattr(language, "SHARED_WORDS", shared)
        counts, model = language.fit_words(table(spark, rows))
        got = language.score_texts(table(spark, list(enumerate(texts))), counts, model).orderBy("doc_id").collect()
        seen = {bytes(r.word).decode(): r for r in counts.collect()}
        assert [r.score for r in got] == pytest.approx([plain_score(model, seen, t) for t in texts], abs=1e-3)


def test_known_counts_do_not_depend_on_which_words_have_codes(spark, monkeypatch):
    """And the chances of different texts never add up to more than 1."""
    rows, found = near_copies(), []
    for shared in (language.SHARED_WORDS, 4):
        monkeypatch.setattr(language, "SHARED_WORDS", shared)
        counts, model = language.fit_words(table(spark, rows))
        texts = sorted(bytes(r.word).decode() for r in counts.collect())
        scored = language.score_texts(table(spark, list(enumerate(texts))), counts, model).orderBy("doc_id").collect()
        found.append([(r.n_known, round(r.base_score, 6)) for r in scored])
        assert 0 < sum(10**r.score for r in scored) <= 1
    assert found[0] == found[1]


def test_a_word_is_likelier_after_the_word_it_follows(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"left{n} right{n}" for n in rng.integers(0, 20, 40)) for _ in range(60)]
    model = language.fit_words(table(spark, list(enumerate(texts))))
    pairs = [f"left{n} right{m}" for n in range(20) for m in (n, (n + 7) % 20)]
    scores = [r.score for r in language.score_texts(table(spark, list(enumerate(pairs))), *model).orderBy("doc_id").collect()]
    assert all(true > false + 0.5 for true, false in zip(scores[::2], scores[1::2]))


def test_topics_come_from_all_texts(spark):
    texts = [f"own{n // 4}" + " " * (n % 4) for n in range(6000)]
    topics = language.fit_words(table(spark, list(enumerate(texts))))[1].vocabulary.topics
    assert set(topics.keys.tolist()) == {hash_word(t.strip()) for t in texts}


def test_no_code_is_the_start_of_another():
    counts = np.array([5, 0, 1, 1, 900, 3, 3, 1, 10**12])
    codes, sizes = language.word_codes(counts)
    texts = [f"{code:0{language.CODE_BITS}b}"[:size] for code, size in zip(codes, sizes)]
    assert not any(a != b and texts[b].startswith(texts[a]) for a in range(9) for b in range(9))
    assert sizes.argmin() == 8


@pytest.mark.parametrize("run", [
    lambda d: similar.similar_documents(d), lambda d: similar.first_of_each_group(d),
    lambda d: bpe.encode(d, bpe.rank_file()), lambda d: lengths.length_histogram(d, bpe.rank_file()),
    lambda d: licenses.find_licenses(d), lambda d: mixing.mix_sources(d, mixing.word_count("text"), "row"),
    lambda d: language.score_texts(d, *language.fit_words(d)),
    lambda d: nearest.nearest_vectors(d.selectExpr("doc_id vec_id", "array(1d) embedding"), nearest.F.lit(True)),
    lambda d: hamming.nearest_codes(*[d.selectExpr("doc_id id", "doc_id code")] * 2),
])
def test_empty_tables_give_no_rows(spark, run):
    assert run(table(spark, [])).collect() == []


def test_toxicity_without_labels_or_documents(spark):
    docs, labels = table(spark, ODD), spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for given, known in ((docs, labels.limit(0)), (docs, labels), (docs.limit(0), labels)):
        scores = toxicity.score_toxicity(given, toxicity.fit_toxicity(given, known)).collect()
        assert len(scores) == given.count() and all(0 <= r.score <= 1 for r in scores)


def test_token_files_of_an_empty_table(spark, work):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed.write_token_files(table(spark, []), tokenizer, f"{work}/tokens")
    assert packed.read_token_files(spark, f"{work}/tokens").count() == 0
