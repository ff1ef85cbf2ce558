"""Document operators against direct computations on small, invented texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, ngram_join, packing, quality_model, quality_rules, substring_dedup

WHITE = " \t\n\v\f\r"


def some_texts() -> list[str | None]:
    """Invented texts: copies, edited copies, shared passages, empty, very short and long ones."""
    rng = random.Random(3)
    vocabulary = [a + b for a in ("ka", "lo", "Mi", "ße", "中") for b in ("ra", "tu", "no", "s.")]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = words(120), words(40)
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two", "one  two\n", " ".join(["und"] * 90)]
    for i in range(12):
        edited = list(base)
        for _ in range(i % 4):
            edited[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append(" ".join(edited))
        texts.append(" ".join(words(30 + 5 * i) + passage + words(10)))
        texts.append("\n".join(" ".join(words(9)) for _ in range(i + 1)))
    return [*texts, " ".join(words(30_000)), texts[8], texts[8].replace(" ", "\v")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "a" if i % 3 else None, -1, "x") for i, t in enumerate(some_texts())]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_words bigint, component_id string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def split(text: str) -> list[bytes]:
    return text.encode().split()


def test_similar_documents_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = [x.lower() for x in split(t)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in texts):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in texts}
    assert len(set(component.values())) < len(component) - 8


def test_repeated_passages_match_counting_every_window(docs, texts):
    words = {i: split(t) for i, t in texts.items()}
    count = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        w = words[r.doc_id]
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert split(r.text) == [x for j, x in enumerate(w) if j not in gone]
        assert gone == {j for s in r.removed_spans for j in range(s.first, s.last + 1)}
        assert gone or r.text == texts[r.doc_id]
        assert r.component_id == "x"


def test_passages_of_texts_alone_in_their_batch(spark):
    """Every length around those of a phrase and a passage; only the last two texts share one."""
    texts = [" ".join(f"w{n}x{k}" for k in range(n)) for n in range(1, 71)]
    rows = spark.createDataFrame([*enumerate(texts), (70, texts[-1])], "doc_id int, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 1)
    try:
        got = {r.doc_id: (r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_passages(rows).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {i: (i + 1, 0) for i in range(69)} | {69: (70, 70), 70: (70, 70)}


def test_copies_match_grouping_by_content(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(c for c in t if c not in WHITE)].append((-len(t), i))
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.mark_copies(docs).collect()}
    assert got == {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(content.encode()).hexdigest())
                   for content, g in groups.items() for _, i in g}


def test_copies_among_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b c"), (2, "bc")], "doc_id bigint, text string")
    got = exact_dedup.mark_copies(rows).collect()
    assert Counter((r.keep_id, r.group_size, r.kept) for r in got) == Counter(
        {(1, 3, True): 1, (1, 3, False): 2, (None, 2, True): 1, (None, 2, False): 1})


def test_rules_measure_whole_texts(docs, texts):
    for r in quality_rules.judge(docs).collect():
        t, w = texts[r.doc_id], split(texts[r.doc_id])
        lines = [x for x in t.split("\n") if x.strip(WHITE)]
        count = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if count[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(len(x.decode()) for x in w), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_rules_adapt_to_each_source(spark):
    """What is usual in one source stands out in another, for every measure."""
    def text(i: int, word: str, between: str = "\n") -> str:
        return between.join(" ".join(word.replace("?", f"{i}x{k}y{j}") for j in range(4)) for k in range(40 + i % 97))

    kinds = {"prose": ("w?",), "code": ("w?##",), "lists": ("w?", "\nNext item\n"), "names": ("w?" + "long" * 10,)}
    rows = [(1000 * n + i, text(i, *kind), "en", source, "mine") for n, (source, kind) in enumerate(kinds.items()) for i in range(300)]
    rows += [(9000 + n, text(n, *kind), "en", "prose", None) for n, kind in enumerate(kinds.values())]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, symbols string")
    got = quality_rules.judge(docs).collect()
    assert sorted(r.doc_id for r in got if not r.kept) == [9001, 9002, 9003]
    assert sum(r.symbols == "mine" for r in got) == 1200


def test_rules_spare_small_groups_and_sources_of_copies(spark):
    text = lambda i, n: " ".join(f"word{i}x{k}" for k in range(n))
    rows = [(i, text(i, 30 + i % 90), "en", f"s{i % 40}") for i in range(400)]
    rows += [(1000 + i, text(0, 50), "en", "copies") for i in range(300)] + [(2000, text(1, 80) + " 5 & 6 # 7", "en", "copies"), (2001, text(2, 25), None, None)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert len(got) == len(rows) and all(r.kept for r in got)


def test_quality_model_tells_held_out_texts_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality_model.learn(docs, labels.where("doc_id % 3 != 0"))
    rows = quality_model.score(docs, model).join(labels, "doc_id").where("doc_id % 3 = 0").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())


def test_quality_model_without_bad_examples(docs, spark):
    model = quality_model.learn(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert {r.score > 0.5 for r in quality_model.score(docs, model).collect()} == {True}


def test_best_fit_takes_the_tightest_compatible_bin():
    # Rooms left after the first three items: 4, 5 and 6; the tightest for 4 shares a bit.
    assert packing.best_fit([6, 5, 4, 4], [1, 2, 0, 1], 10)[3] == (1, 5)
    rng = random.Random(5)
    lengths, bits = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True), [rng.choice([0, 0, 1, 2, 4]) for _ in range(400)]
    bins: list[list[int]] = []
    for (number, offset), length, bit in zip(packing.best_fit(lengths, bits, 50), lengths, bits):
        fits = [50 - used - length for used, held in bins if used + length <= 50 and not held & bit]
        if number == len(bins):
            assert not fits
            bins.append([0, 0])
        else:
            assert 50 - bins[number][0] - length == min(fits)
        assert offset == bins[number][0]
        bins[number][0] += length
        bins[number][1] |= bit


def test_packing_covers_every_document_once(docs, texts):
    out = packing.pack(docs, F.length("text"), 512, cluster="text").collect()
    covered, bins = defaultdict(int), defaultdict(list)
    for r in out:
        covered[r.doc_id] += r.length
        bins[r.bin_id].append(r)
    assert covered == {i: len(t) for i, t in texts.items() if t}
    for rows in bins.values():
        rows.sort(key=lambda r: r.bin_offset)
        assert [r.bin_offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
        assert sum(r.length for r in rows) <= 512
        held = [texts[r.doc_id] for r in rows]
        assert len(held) == len(set(held))


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    outs = [ngram_join.similar_documents(none), substring_dedup.remove_repeated_passages(none), exact_dedup.mark_copies(none),
            quality_rules.judge(none), quality_model.score(none, quality_model.learn(none, labels)), packing.pack(none, F.length("text"), 10)]
    assert [o.count() for o in outs] == [0] * len(outs)
