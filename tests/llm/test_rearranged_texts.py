"""Cut texts, dropped lines and whitened vectors against plain versions over small made-up tables."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import fill_middle, jobs, repeated_lines, whitening

SCHEMA = "doc_id long, text string, n string, form string, place string, line string, dropped string, hash string, name string"
LONG = " ".join(f"wörd{i}" for i in range(30_000))


def table(spark, texts):
    """Documents with columns whose names clash with those the operators use; one id is null, one repeated."""
    ids = [None if i == 3 else 4 if i == 5 else i for i in range(len(texts))]
    return spark.createDataFrame([(i, t, *"abcdefg") for i, t in zip(ids, texts)], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("offsets, kinds", [
    (np.arange(200_000), {fill_middle.Runs}),
    (np.arange(0, 200_000, 40), {fill_middle.Array}),
    (np.arange(0, 200_000, 3), {fill_middle.Bitmap, fill_middle.Array}),
    (np.r_[np.arange(0, 60_000, 2), np.arange(65_536, 131_072), [500_000, 500_007]], {fill_middle.Bitmap, fill_middle.Runs, fill_middle.Array}),
    (np.array([0]), {fill_middle.Array}),
])
def test_boundaries_find_every_rank(offsets, kinds):
    bounds = fill_middle.Boundaries(offsets)
    assert {type(c) for c in bounds.containers} == kinds and bounds.size == len(offsets)
    ranks = np.unique(np.r_[0, len(offsets) - 1, np.random.default_rng(1).integers(0, len(offsets), 3000)])
    assert [bounds.select(int(r)) for r in ranks] == offsets[ranks].tolist()


def test_middles_are_cut_and_read_back(spark):
    marks = ["holds <P> itself", "<S>", "x<M>"]
    texts = [None, "", "a", "b", "漢字 é\U0001f600", "same id", *marks, LONG, "< P", "P><S", *(f"text {i} é" * (i % 9) for i in range(300))]
    docs = table(spark, texts)
    got = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restore(F.col("output"), F.col("form")))
    want = []
    for r in docs.collect():
        text = r.text or ""
        digest = sha(f"1:{'' if r.doc_id is None else r.doc_id}")
        first, second, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        before, middle, after = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
            want.append((r.doc_id, len(text), "plain", None, None, text, text))
        elif order % 100 < 20:
            want.append((r.doc_id, len(text), "spm", low, high - low, after + before + middle, text))
        else:
            want.append((r.doc_id, len(text), "psm", low, high - low, before + after + middle, text))
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_middles_are_cut_between_words(spark):
    texts = [" ".join(f"é{i}" for i in range(40)) + "  " for _ in range(50)] + ["  two  words"] * 3 + [" "]
    cut = fill_middle.fill_in_middle(table(spark, texts), rearranged=100, unit="word").collect()
    assert Counter(r.n for r in cut) == {40: 50, 2: 3, 0: 1}
    for r in cut:
        before, middle, after = (r.output.split(mark)[1].split("<")[0] for mark in ("<P>", "<M>", "<S>"))
        assert all(not part or part[-1].isspace() for part in (before, middle) if after)


def drop_lines(rows, min_chars, min_docs):
    fold = str.maketrans({c: c + 32 for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(fold)
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(-1 if r.doc_id is None else r.doc_id)
    out = []
    for r in rows:
        lines = (r.text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != (-1 if r.doc_id is None else r.doc_id)
        left = [line for line in lines if not gone(key(line))]
        out.append((r.doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return Counter(out)


def test_lines_of_many_documents_stay_once(spark):
    rng = np.random.default_rng(2)
    pool = ["", " ", "short", "A Longer LINE", "\ta longer line\r", "ÉCOLE longer line", "école longer line", "漢字漢字漢字漢字漢字", "tail line ten", "x" * 9, "x" * 10]
    texts = [None, "", "\n", "a longer line", "a longer line\na longer line", "a longer line\nown text of this row", "a longer line\n" * 20_000 + "end"]
    texts += ["\n".join(rng.choice(pool, rng.integers(1, 12))) for _ in range(120)] + ["\n".join(["tail line ten"] * 3)] * 2
    docs = table(spark, texts)
    for min_docs in (2, 5, 60):
        got = repeated_lines.drop_repeated_lines(docs, min_chars=10, min_docs=min_docs)
        assert Counter(map(tuple, got.collect())) == drop_lines(docs.collect(), 10, min_docs)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def whole(vectors):
    return np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_whitened_vectors_equal_a_direct_computation(spark, scale):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * scale + 3).tolist()
    vectors += [vectors[0]] * 200
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 3]
    rows = [(None if i == 5 else i, v, "x") for i, v in enumerate(vectors + odd)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string").repartition(5)
    fitted = whitening.fit(embeddings)
    got = whitening.whiten(embeddings, fitted)
    x = whole(vectors)
    n, sums = len(x), [int(s) for s in x.sum(0)]
    assert fitted.n == n and fitted.sums == sums
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    white = (x - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert fitted.explained == pytest.approx(values[::-1][:8] / values.sum(), rel=1e-6)
    found = {r.vec_id: r for r in got.collect()}
    assert len(found) == n and got.count() == n
    for i, row in enumerate(white):
        r = found[None if i == 5 else i]
        assert np.abs(r.whitened) == pytest.approx(np.abs(row), abs=1e-6)
        assert int(r.deviation) == sum((n * int(c) - s) ** 2 for c, s in zip(x[i], sums))
    assert whitening.identity_error(got, 8) < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark, tmp_path):
    rng = np.random.default_rng(8)
    flat = [[float(a), float(a) * 2, 1.0, float(b)] for a, b in rng.integers(0, 50, (100, 2))]
    schema = "vec_id long, embedding array<float>"
    embeddings = spark.createDataFrame(list(enumerate(flat)), schema)
    fitted = whitening.fit(embeddings)
    assert len(fitted.explained) == 2 and sum(fitted.explained) == pytest.approx(1)
    assert whitening.identity_error(whitening.whiten(embeddings, fitted), 2) < 1e-9
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert whitening.fit(same).explained == [] and whitening.whiten(same, whitening.fit(same)).count() == 2
    for name, rows in (("same", same), ("empty", same.limit(0))):
        rows.write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert jobs.whiten_embeddings(spark, str(tmp_path / name)).count() == 0
