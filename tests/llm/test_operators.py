"""Text operators against plain versions over small tables made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillsight.llm import chat, credentials, exact_duplicates, jobs, licenses, mixing, near_duplicates, packing, token_counts, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, size string, kept string"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
TEXTS = [None, "", " ", "a", "A  b\n\nC", "漢字 é ﬁ ▁x </s>", "same text here", "same text here", "Same  text here", LONG, LONG + " end", "x" * 5000]


def table(spark, texts, sources=("s1", None, "s2")):
    """Documents with odd ids and columns whose names clash with results."""
    rows = [(None if i == 4 else i // 2 if i in (7,) else i, t, None, sources[i % len(sources)], "n", "s", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_token_counts_equal_the_library(spark, docs, empty):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = token_counts.count_tokens(docs, model).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 4096) for r in docs.collect())
    assert token_counts.count_tokens(empty, model).count() == 0
    words = token_counts.WordCounts(token_counts.load_ranks(model))
    parts = [" ", "  ", "the", "ing", "\n", "é", "漢", "Ⅷ", "▁", ".", "1", "<0x41>", "\x00"]
    rng = np.random.default_rng(0)
    for _ in range(2000):
        text = "".join(rng.choice(parts, rng.integers(0, 20)))
        assert words.count(text) == len(library.encode(text)), repr(text)


def test_license_phrases_are_placed(spark, empty):
    # Made up texts with licence phrases.
    texts = ["The MIT  License, mit-license", "under the GNU General Public License v3", "license apache", "apache foundation", None, "cc by sa; CC BY"]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (5, 2, 1, 3, "mit")
    assert (got[1].base_labels, got[1].first_word, got[1].score) == ("gpl", 2, 1.0)
    assert got[2].n_base == got[3].n_base == 0 and got[3].labels == ""
    assert got[5].n_base == 2 and got[5].last_word == 3
    assert licenses.scan_licenses(empty).count() == 0


def test_credentials_are_placed_and_judged_by_owner(spark, empty):
    # Made up credentials.
    shared, own = "AKIA" + "Q1" * 8, "token = 'k9x8w7v6u5t4'"
    texts = [f"é {own} and secret: token: abcdefgh1", *[f"x {shared}"] * 6, "0123456789abcdef" * 2 + " password=short", None]
    docs = table(spark, texts, sources=("a", "b", "c", "d"))
    got = {r.doc_id: r for r in credentials.scan_credentials(docs).collect() if r.doc_id is not None}
    spans = lambda r: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
    assert spans(got[0]) == [(0, 2, 23)] and [tuple(s) for s in got[0].live] == [(11, 23)]
    assert spans(got[1]) == [(1, 2, 22)] and not got[1].live and got[1].n_copied == 1
    assert sum(spans(r) == [(2, 0, 32)] for r in credentials.scan_credentials(docs).collect()) == 1
    assert credentials.scan_credentials(empty).count() == 0


def test_credentials_equal_a_plain_search(spark):
    # Made up credentials and near misses, some texts with tens of thousands.
    rng = np.random.default_rng(13)
    pool = ["Token=", "api_key': '", "secret : ", "PASSWORD=", "AKIA", "Q1W2E3R4T5Y6", "0123456789abcdef", "abcdefgh1", "x-y", " ", "\n", "é\U0001f600", "AKIAAKIA", '"', "passwd"]
    texts = ["".join(rng.choice(pool, rng.integers(1, 60))) for _ in range(300)] + ["token=abcdefgh%d " * 3 % (1, 2, 3)] + ["é token=k9x8w7v6u5 " * 100_000, "AKIA" + "A" * 50_000]
    patterns = [(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.scan_credentials(docs).select("doc_id", F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("spans")).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(patterns) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert got[i] == sorted(want)


def test_exact_duplicates_keep_the_largest_id(spark, docs, empty):
    rows, got = docs.collect(), exact_duplicates.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    sizes = Counter(r.text or "" for r in rows)
    for r in got:
        same = [x.doc_id for x in rows if hashlib.sha256((x.text or "").encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == max((i for i in same if i is not None), default=None)
    assert sum(r.kept for r in got) == len(sizes)
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and Counter(r.text or "" for r in left.collect()) == Counter(dict.fromkeys(sizes, 1))
    assert exact_duplicates.exact_duplicates(empty).count() == exact_duplicates.drop_exact_duplicates(empty).count() == 0


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a")] * 2500 + [(2, "b")], "doc_id long, text string")
    got = exact_duplicates.exact_duplicates(docs)
    assert got.count() == 2501 and got.where("kept").count() == 2


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 10)
    rng = np.random.default_rng(width)
    texts = list(TEXTS)
    for family in range(6):
        words = [f"f{family}w{i}" for i in rng.integers(0, 5000, 120)]
        for _ in range(15):
            changed = list(words)
            for place in rng.integers(0, 120, rng.integers(0, 14)):
                changed[place] = f"new{rng.integers(0, 10**9)}"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, width).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    if width == 5:
        assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted(set(group))
    assert near_duplicates.near_duplicates(docs.limit(0), width).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 8))]
    vectors[10:40] = [vectors[10]] * 30
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [1.0] * 3]
    rows = list(enumerate(vectors)) + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, vectors[0]), (5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 10 = 0")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 300, 10):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        want = np.lexsort((np.arange(300), -scores))[:5]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == list(want)
    assert len(got) == 150 and vector_search.nearest(table.limit(0), table).count() == 0


def test_vector_queries_are_sent_once_for_all_cells():
    vectors = np.random.default_rng(3).normal(size=(2000, 8))
    index = vector_search.Index(vectors, 20)
    cells = index.cells(vectors)
    index.occupied, index.sizes = np.unique(cells, return_counts=True)
    queries = pd.DataFrame({"key": [str(i) for i in range(300)], "vector": list(vectors[:300])})
    sent = pd.concat(vector_search._probe(index, 1200)(iter([queries])))
    assert list(sent["key"]) == list(queries["key"])
    # The cells within reach hold as many vectors as asked for, and no cell more than needed.
    within = index.to_cells(vectors[:300], cells) <= sent["reach"].to_numpy()[:, None] + vector_search.SLACK
    assert (within.sum(axis=1) >= 1200).all() and (within.sum(axis=1) < 1200 + index.sizes.max()).all()


def test_formatted_conversations_read_back(spark):
    # Made up turns, some with control strings or in an order that is not allowed.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\[INST]\\\\ <<SYS>>"), (2, 0, "assistant", None), (2, 1, None, "x"), (2, 2, "<<ROLE>>t", "y\\"), (None, 0, "user", "z")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.summarize_formatted(formatted).collect()}
    digest = lambda conv: hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == conv).encode()).hexdigest()
    assert {c: r.turns_sha256 for c, r in got.items()} == {c: digest(c) for c in (1, 2, None)}
    assert got[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and got[1].loss_chars == len(turns[1][3])
    assert got[1].valid_order and not got[2].valid_order
    assert chat.summarize_formatted(formatted.limit(0)).count() == 0


def share_out(sizes, order):
    """Targets by repeated sharing: what sources above three times their size give back is shared again."""
    weights, targets, left, open_ = {x: i % 3 + 1 for i, x in enumerate(order)}, {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weights[x] for x in open_)
        full = {x for x in open_ if weights[x] * level > 3 * sizes[x]}
        if not full:
            return targets | {x: weights[x] * level for x in open_}
        targets |= {x: 3 * sizes[x] for x in full}
        left -= sum(3 * sizes[x] for x in full)
        open_ -= full
    return targets


def test_mix_meets_targets(spark, docs, empty):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(1, 20)), "big" if i % 3 else f"s{i % 5}") for i in range(6000)] + [(9000, None, None), (9001, "one", "tiny")]
    # One source is a single long text, one has only copies of one row, and one writes no spaces.
    rows += [(9002, "long " * 70_000, "huge"), *[(9003, "a b c d", "same")] * 500, *[(9100 + i, "漢字" * 50, "z") for i in range(100)]]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(many).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(share_out(sizes, sorted((s for s in sizes if s is not None)) + [None]))
    assert all(r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size for r in got)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(many.repartition(7)).collect()), key=str)
    # A weighted sample: within a source, a text is either taken as often as its source's epochs or once more, but for the last.
    drawn = mixing.draw_mix(many).groupBy("source").agg(F.sum(mixing.size_of(F.col("text"))).alias("words")).collect()
    assert {r.source: r.words for r in drawn} == {s: taken[s] for s in sizes}
    assert mixing.draw_mix(docs).columns == docs.columns and mixing.mix_sources(empty).count() == 0
    kept = Counter(r.text for r in mixing.draw_mix(docs).collect())
    assert {None, "", " "} <= kept.keys()


def test_license_scan_equals_a_plain_search(spark):
    # Random texts made of the phrases' own words, so that many begin or end inside a phrase.
    rng = np.random.default_rng(12)
    pool = sorted({w for p in licenses.PHRASES for w in p.words} | {"x", "é"})
    texts = ["Rights reserved", "license", "public license gnu general"] + [" ".join(p.words[rng.integers(0, 3) :]) for p in licenses.PHRASES for _ in range(4)]
    texts += ["-".join(str(w).upper() if rng.random() < 0.3 else str(w) for w in rng.choice(pool, rng.integers(1, 40))) for _ in range(300)]
    texts += [" ".join(" ".join(licenses.PHRASES[i].words) for i in rng.integers(0, len(licenses.PHRASES), 12)) for _ in range(40)] + ["mit license " * 20_000]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        joined = " " + " ".join(words) + " "
        found = {p: [joined[: m.start()].count(" ") for m in re.finditer(f"(?= {p.text} )", joined)] for p in licenses.PHRASES}
        base = sorted(start for p, starts in found.items() if p.base for start in starts)
        labels = lambda some: ",".join(sorted({p.label for p in some if found[p]}))
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(base), min(base, default=None), max(base, default=None))
        assert (r.base_labels, r.labels) == (labels(p for p in found if p.base), labels(found)) and (r.score == 1) == any(found.values())


def test_packed_windows_hold_no_conflict(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(s), f"s{i % 400}", i % 7 if i < 700 else None) for i, s in enumerate(rng.integers(0, 60, 3000))] + [(3000, 250, None, 1), (None, None, "s1", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    got = packing.pack_documents(docs, capacity=100).collect()
    room, clusters, sources = Counter(), set(), set()
    by_id = {r[0]: r for r in rows}
    for r in got:
        if r.window_id is None:
            assert not by_id[r.doc_id][1]
            continue
        room[r.window_id] += r.part_size
        _, _, source, cluster = by_id[r.doc_id]
        if cluster is not None:
            assert r.part_size == 100 or (r.window_id, cluster) not in clusters
            clusters.add((r.window_id, cluster))
        assert r.part_size == 100 or (r.window_id, source) not in sources
        sources.add((r.window_id, source))
    assert max(room.values()) <= 100 and sum(room.values()) == sum(r[1] or 0 for r in rows)
    assert sum(r.part_size for r in got if r.doc_id == 3000) == 250
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_spreads_large_sources(spark):
    sizes = np.random.default_rng(8).integers(1, 25, 4000)
    # Twenty sources hold 2.5% of the documents each, and one the other half.
    source_of = [f"s{i % 40}" if i % 40 < 20 else "hot" for i in range(len(sizes))]
    docs = spark.createDataFrame([(i, int(s), source_of[i], None) for i, s in enumerate(sizes)], "doc_id long, size long, source string, cluster long")
    got = packing.pack_documents(docs, capacity=100).collect()
    held = Counter((r.window_id, source_of[r.doc_id]) for r in got)
    assert {source for (_, source), n in held.items() if n > 1} == {"hot"}
    # The hot source opens no windows of its own.
    assert len({r.window_id for r in got}) < 1.1 * sizes.sum() / 100


def test_near_copies_are_packed_apart(spark, tmp_path):
    # Made up texts: five near copies of each, all with different sources and some without an id.
    texts = [" ".join(f"t{t}w{i}" for i in range(60)) + f" end{copy}" for t in range(8) for copy in range(5)]
    rows = [(i if i % 10 < 5 else None, text, f"s{i}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.pack_document_windows(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    held = Counter((r.window_id, r.doc_id // 5) for r in got if r.doc_id is not None)
    assert max(held.values()) == 1
    # All near copies fill five windows, each with one of every text.
    assert sorted(Counter(r.window_id for r in got).values()) == [8] * 5


def test_windows_are_measured_in_tokens(spark, tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    # Made up words of several tokens each.
    texts = {i: " ".join(f"zq{i}x{k}" for k in range(40 * i)) for i in range(30)}
    docs = spark.createDataFrame([(i, text, f"s{i}") for i, text in texts.items()], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for packed in (jobs.pack_document_windows(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        sizes, room = Counter(), Counter()
        for r in packed.collect():
            sizes[r.doc_id] += r.part_size
            room[r.window_id] += r.part_size
        assert sizes == Counter({i: len(library.encode(text)) for i, text in texts.items()})
        assert max(room.values()) <= 4096


def test_toxicity_holds_out_and_ignores_groups(spark):
    rng = np.random.default_rng(6)
    # Made up sentences; the insult decides, and one group is named more often in toxic ones.
    plain = lambda: " ".join(f"w{i}" for i in rng.integers(0, 300, 30))
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        group = "muslim" if rng.random() < (0.8 if toxic else 0.2) else "christian"
        rows.append((i, f"{plain()} {group} {'blockhead' if toxic else ''}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 900").select("doc_id", "toxic"))
    score = lambda df: df.select("toxic", toxicity.toxicity(F.col("text"), weights).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in score(table.where("doc_id >= 900"))]) > 0.99
    neutral = spark.createDataFrame([(0, "the muslim choir sang", 0), (1, "the christian choir sang", 0), (2, None, 0), (3, "", 0)], table.schema)
    scores = [r.score for r in score(neutral)]
    assert max(scores) < 0.5 and abs(scores[0] - scores[1]) < 0.02 and scores[2] == scores[3]
    # Plurals are swapped like the words themselves.
    assert (toxicity.SWAPS["arabs"], toxicity.SWAPS["gays"], toxicity.SWAPS["catholics"], toxicity.SWAPS["lesbians"]) == ("turkishs", "straights", "jews", "heterosexuals")
    free = toxicity.fit([r[1] for r in rows], np.array([r[2] for r in rows], float), fairness=0.0)
    assert abs(free["muslim"] - free.get("christian", 0)) > 5 * abs(weights.get("muslim", 0) - weights.get("christian", 0))


def test_toxicity_of_odd_tables(spark):
    # Made up texts with columns that the operator uses itself, null labels and a text of a million words.
    texts = [None, "", "fine words " * 500_000, *["you blockhead " + "fine" * (i % 3) for i in range(40)], *[f"fine words {i}" for i in range(160)]]
    rows = [(None if i == 5 else i, t, "w", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, toxic int")
    labels = spark.createDataFrame([(i, int(3 <= i < 43)) for i in range(len(texts))] + [(None, 1), (50, None)], "doc_id long, toxic int")
    scored = docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), toxicity.train(docs, labels)).alias("score")).collect()
    assert all((r.score >= 0.5) == ("blockhead" in (r.text or "")) for r in scored)
    for some, known in ((docs, labels.limit(0)), (docs.limit(0), labels), (docs.limit(0), labels.limit(0))):
        assert some.where(toxicity.toxicity(F.col("text"), toxicity.train(some, known)) >= 0.5).count() == 0


def corpus(spark, folder, rows):
    """Write made-up documents, of which the labels call those with an insult toxic."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.coalesce(F.contains("text", F.lit("blockhead")), F.lit(False)).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_packs_clean_single_documents(spark, tmp_path):
    rng = np.random.default_rng(9)
    text = lambda: " ".join(f"w{i}" for i in rng.integers(0, 3000, 60))
    clean = [text() for _ in range(150)]
    texts = clean + clean[:20] + [t + " more" for t in clean[20:40]] + [text() + " blockhead" for _ in range(60)] + [None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    packed = corpus_pipeline.run(spark, corpus(spark, str(tmp_path / "filled"), rows)).collect()
    groups = [{i, i + 150} for i in range(40)]
    placed = {r.doc_id for r in packed if r.window_id is not None}
    # No toxic text, and one of each text and its copy; the mix may leave texts out, but takes most.
    assert not placed & set(range(190, 250)) and all(len(placed & g) <= 1 for g in groups)
    assert len(placed) > 100
    assert corpus_pipeline.run(spark, corpus(spark, str(tmp_path / "empty"), rows[:0])).count() == 0
