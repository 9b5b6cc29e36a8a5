"""The corpus operators on small rows against brute force, with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import (decontamination, language, line_dedup, near_dedup, outliers, packing, quality, sharding, toxicity,
                           warc)
from tributary.llm.components import components
from tributary.llm.tokens import Encoder, read_tokenizer
from tributary.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, score double, key string"


def words(rng, n: int, stem: str = "w") -> list[str]:
    return [f"{stem}{x}" for x in rng.integers(0, 5000, n)]


def docs(spark, texts, first=0):
    """Documents with ids from ``first`` and columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "en", "s", 1.0, "k") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, repeated rows, ties and one long text."""
    long = " ".join(f"long{i % 997}x{i}" for i in range(30_000))
    rows = [(1, None, None, None, None, None), (2, "", "en", "s", 1.0, "k"), (3, " \n\t ", "en", None, 1.0, "k"),
            (4, long, "en", "s", 1.0, "k"), (4, long, "en", "s", 1.0, "k"), (None, "no id at all here", "de", "s", 1.0, "k"),
            (5, "no id at all here", "de", "s", None, "k"), (6, "é ü 日本 🎉", "fr", "s", 1.0, "k"), (7, "123 ...", "fr", "s", 1.0, "k")]
    return spark.createDataFrame(rows, DOCS)


def test_revisits_name_the_first_equal_payload(spark):
    big, small = "x" * 100 + "\r\n\r\nWARC/1.1\r\nWARC-Type: fake\r\n\r\né", "tiny"
    rows = [(5, "u\r\nX: y", big), (3, None, big), (9, "u", big), (1, "u", small), (2, "u", small), (4, "u", None), (6, "u", ""),
            (3, None, big)]
    records = spark.createDataFrame(rows, "record_id long, url string, payload string")
    path = work_dir(spark, "warc-test")
    warc.write_archives(warc.resolve_revisits(records), path, "2026-01-01T00:00:00Z")
    got = Counter((int(r.record_id[12:-1]), r.record_type, r.refers_to, r.payload, r.payload_bytes)
                  for r in warc.read_archives(spark, path).collect())
    size = len(big.encode())
    assert got == Counter([(5, "revisit", "<urn:record:3>", None, size), (9, "revisit", "<urn:record:3>", None, size),
                           (3, "response", None, big, size), (3, "response", None, big, size), (1, "response", None, small, 4),
                           (2, "response", None, small, 4), (4, "response", None, "", 0), (6, "response", None, "", 0)])


def test_shared_lines_stay_in_the_largest_document_only(spark, odd):
    line = "This line is long enough to count."
    texts = [f"{line}\none", f"  {line.upper()} \ntwo\n{line}", f"three\n{line}", f"{line}\nfour\n{line}", "short\n", "short\n", "short\n"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
           for r in line_dedup.drop_shared_lines(docs(spark, texts), counts=("n_lines", "n_dropped")).collect()}
    assert got == {0: ("one", 2, 1), 1: ("two", 3, 2), 2: ("three", 2, 1), 3: (texts[3], 3, 0),
                   4: ("short\n", 2, 0), 5: ("short\n", 2, 0), 6: ("short\n", 2, 0)}
    kept = line_dedup.drop_shared_lines(odd)
    assert kept.count() == odd.count() and kept.columns == odd.columns


def test_near_duplicates_match_brute_force(spark, odd):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        base = words(rng, int(rng.integers(3, 120)))
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = f"changed{rng.integers(0, 99)}"
            texts.append(" ".join(copy))
    quote = words(rng, 60)
    texts += [" ".join(quote + words(rng, 12)) for _ in range(30)]
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or {tuple(w)})
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    got = near_dedup.near_duplicates(docs(spark, texts), shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), part[i]) for i, s in enumerate(sets)}
    found = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(odd).collect()}
    assert {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (None, 5, False), (5, 5, True)} <= found
    assert near_dedup.without_near_duplicates(odd).count() == odd.count() - 1
    assert near_dedup.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "u long, v long")
    got = dict(map(tuple, components(links, "components-test").collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_leaks_with_replaced_words_are_found(spark, odd):
    rng = np.random.default_rng(5)
    item = words(rng, 30)
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [" ".join(words(rng, 50, "a") + item + words(rng, 9, "b")), " ".join(words(rng, 5, "a") + changed).upper(),
             " ".join(item[:8] + words(rng, 80, "c")), " ".join(words(rng, 90, "d"))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    assert got == {(0, 7, 50), (1, 7, 5)}
    assert decontamination.without_leaks(odd, items).count() == odd.count()
    assert decontamination.find_leaks(odd, items.limit(0)).count() == 0


def test_short_items_are_found_with_any_word_replaced(spark):
    texts, items = {}, []
    for n in range(5, 13):
        item = [f"n{n}w{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for changed in combinations(range(n), n // 5):
            texts[len(texts)] = (n, " ".join(["before", *("other" if i in changed else w for i, w in enumerate(item)), "after"]))
    found = decontamination.find_leaks(docs(spark, [t for _, t in texts.values()]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(i, n, 1) for i, (n, _) in texts.items()}


def test_packing_places_every_token_once(spark, odd):
    tokenizer = read_tokenizer(os.environ["TOKENIZER_DIR"])
    encoder = Encoder(tokenizer)
    pieces = packing.pack(odd, tokenizer, window=64).toPandas()
    by_sequence = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 64 for _, g in by_sequence)
    assert (by_sequence.length.sum() < 64).sum() <= 1
    for doc_id, text, copies in [(1, None, 1), (6, "é ü 日本 🎉", 1), (7, "123 ...", 1)]:
        mine = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert b"".join(mine.ids) == np.array([*encoder.encode(text or ""), 0], "<u4").tobytes() * copies
    total = sum(len(encoder.encode(r.text or "")) + 1 for r in odd.collect())
    assert pieces.length.sum() == total
    assert packing.pack(odd.limit(0), tokenizer).count() == 0


def test_neighbours_share_terms():
    pieces = [np.array(x, np.uint32) for x in ([1, 2, 3], [7, 8, 9], [1, 2, 4], [7, 8, 5])]
    found = list(packing.fill_windows(pieces, np.ones(10), 3.0, 6))
    assert [[p for p, _, _ in window] for window in found] == [[0, 2], [1, 3]]


def test_neighbours_come_from_all_pieces(spark):
    """The best by BM25 over all pieces, and every token placed once, with thousands of pieces and many copies."""
    rng = np.random.default_rng(9)
    rows = [rng.zipf(1.3, int(n)).clip(1, 1999).astype("<u4") for n in rng.integers(5, 60, 3000)]
    rows[2000:] = [rows[2000]] * 1000
    weights, length = rng.random(2000) * 5, 30.0
    pieces = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(rows)], "piece long, ids binary").repartition(7)
    hits = packing.neighbours(pieces.filter("piece % 100 = 0"), pieces.filter("piece % 100 != 0"), weights, length, 10).toPandas()
    others = [i for i in range(3000) if i % 100]
    terms = {i: Counter(rows[i].tolist()) for i in range(3000)}
    right = 0
    for seed, got in hits.groupby("seed"):
        norm = {i: 1.2 * (0.25 + 0.75 * len(rows[i]) / length) for i in others}
        score = {i: sum(weights[t] * terms[i][t] * 2.2 / (terms[i][t] + norm[i]) for t in terms[seed] if t in terms[i])
                 for i in others}
        least = sorted(score.values())[-10]
        assert len(got) == 10
        right += sum(score[i] >= least - 0.02 for i in got.piece)
    assert hits.seed.nunique() == 30 and right == 300
    places = packing._arranged(pieces, weights, length, 64, last_pieces=2000).toPandas().sort_values(["piece", "skipped"])
    assert (places.groupby("piece").length.sum() == [len(x) for x in rows]).all()
    assert (places.skipped == places.groupby("piece").length.cumsum() - places.length).all()
    assert (places.groupby("sequence_id").length.sum() != 64).sum() <= 1


def test_pieces_join_the_seed_they_resemble(spark):
    """One row for each piece, however many there are; a group of copies too large for one task is split."""
    rng = np.random.default_rng(3)
    topics = [int(t) for t in rng.integers(0, 8, 2000)]
    rows = [(i, (100 * t + rng.integers(0, 100, 40)).astype("<u4").tobytes()) for i, t in enumerate(topics)]
    rows += [(i, np.full(40, 900, "<u4").tobytes()) for i in range(2001, 2050)]
    groups = packing._groups(spark.createDataFrame(rows, "piece long, ids binary"), np.ones(1000), 40.0, 20).toPandas()
    assert sorted(groups.piece) == [i for i, _ in rows]
    assert all(g % packing.SEED_EVERY == 0 for g in groups.group)
    assert all(topics[g] == topics[i] for i, g in zip(groups.piece, groups.group) if i < 2000)
    assert groups.groupby(["group", "share"]).size().max() < 40


def test_seeds_of_many_pieces_fit_one_index(spark, monkeypatch):
    monkeypatch.setattr(packing, "INDEXED_PIECES", 10)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(0, 300, 30).astype("<u4").tobytes(), f"d{i}") for i in range(3000)]
    pieces = spark.createDataFrame(rows, "piece long, ids binary, doc_id string")
    groups = packing._groups(pieces, np.ones(1000), 30.0, 4000).toPandas()
    assert 1 < groups.group.nunique() <= 10
    assert sorted(zip(groups.piece, groups.ids.map(bytes), groups.doc_id)) == rows


def test_shards_are_even_and_slots_gapless(spark, odd):
    rng = np.random.default_rng(1)
    texts = ["the same text for a third of all rows"] * 1000 + [" ".join(words(rng, int(n))) for n in rng.integers(1, 60, 2000)]
    size = F.octet_length("text").cast("long") + 1
    got = sharding.shard_by_bytes(docs(spark, texts), sharding.content_key(), size, 8).withColumn("size", size).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sums) == 8 and sums.max() - sums.min() < 2 * got["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    weight = F.coalesce(size, F.lit(1))
    assert sharding.shard_by_bytes(odd, sharding.content_key(), weight, 8).count() == odd.count()
    assert sharding.shard_by_bytes(odd.limit(0), sharding.content_key(), weight, 8).count() == 0


def test_pairs_of_terms_decide(spark):
    """An insult next to a group's name is toxic, either alone is not: no additive weights can tell."""
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(3000):
        insult, group = rng.random(2) < 0.5
        rows.append(" ".join(words(rng, 12) + ["blurgh"] * int(insult) + ["zorbians"] * int(group)))
        labels.append((i, int(insult and group)))
    frame = docs(spark, rows)
    known = spark.createDataFrame(labels[:2400] + [(None, 1), (1, None)], "doc_id long, label int")
    got = toxicity.score(frame, *toxicity.fit(frame, known), column="p").toPandas().set_index("doc_id").p
    right = np.mean([(got[i] >= 0.5) == bool(y) for i, y in labels[2400:]])
    assert right > 0.97
    assert toxicity.without_toxic(frame.limit(0), known).count() == 0


def test_toxicity_scores_odd_rows(spark, odd):
    labels = spark.createDataFrame([(4, 0), (6, 0)], "doc_id long, label int")
    scores = [r._p for r in toxicity.score(odd, *toxicity.fit(odd, labels), column="_p").collect()]
    assert len(scores) == odd.count() and all(0 <= s < 0.5 for s in scores)


def test_outliers_leave_usual_texts(spark, odd):
    rng = np.random.default_rng(4)
    usual = [" ".join(words(rng, int(n))).capitalize() + "." for n in rng.integers(40, 200, 400)]
    strange = ["%%% ".join(words(rng, 60)) for _ in range(10)]
    got = {r.doc_id: (r.kept, r.base_failed) for r in outliers.text_outliers(docs(spark, usual + strange)).collect()}
    assert sum(got[i][0] for i in range(400)) > 395 and not any(got[400 + i][0] for i in range(10))
    assert outliers.text_outliers(odd).count() == odd.count()
    assert outliers.text_outliers(odd.limit(0)).count() == 0


def test_copies_of_a_strange_text_stay_outliers(spark):
    rng = np.random.default_rng(4)
    usual = [" ".join(words(rng, int(n))).capitalize() + "." for n in rng.integers(40, 200, 400)]
    copies = ["%%% ".join(words(rng, 60))] * 200
    kept = {r.doc_id: r.kept for r in outliers.text_outliers(docs(spark, usual + copies)).collect()}
    assert sum(kept[i] for i in range(400)) > 395 and not any(kept[400 + i] for i in range(200))


def test_small_groups_are_judged_by_all_rows(spark):
    rng = np.random.default_rng(4)
    usual = [" ".join(words(rng, int(n))).capitalize() + "." for n in rng.integers(40, 200, 401)]
    rare = [(400, usual[400], None, "r", 1.0, "k"), (401, "%%% ".join(words(rng, 60)), None, "r", 1.0, "k"),
            (402, "%%% ".join(words(rng, 60)), "en", "r", 1.0, "k")]
    frame = docs(spark, usual[:400]).unionAll(spark.createDataFrame(rare, DOCS))
    kept = {r.doc_id: r.kept for r in outliers.text_outliers(frame).collect()}
    assert [kept[i] for i in (400, 401, 402)] == [True, False, False]


def test_languages_are_told_apart(spark, odd):
    rng = np.random.default_rng(6)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ter"], "cc": ["é", "ou", "eau"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)), lang) for i in range(300) for lang in [list(parts)[i % 3]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.filter("doc_id < 200"))
    got = {r.doc_id: r.lang_pred for r in language.identify(frame.drop("lang"), model).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd.select("doc_id", "text"), model).collect()}
    assert [found[i] for i in (1, 2, 3, 7)] == ["und"] * 4
    assert language.fit(frame.limit(0)) is None


def test_weak_labels_train_a_scorer(spark, odd):
    rng = np.random.default_rng(8)
    good = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) + "," * (i % 7 == 0) for i in range(80)) for _ in range(300)]
    poor = [" ".join("XYZ###" + w.upper() for w in words(rng, 60)) for _ in range(60)]
    got = {r.doc_id: r.score for r in quality.quality_scores(docs(spark, good + poor)).collect()}
    assert all((got[i] >= 0.5) == (i < 300) for i in range(360))
    assert quality.quality_scores(odd).count() == odd.count()
    assert quality.quality_scores(odd.limit(0)).count() == 0


def test_tables_give_the_reported_columns(spark, sf0001):
    lines = {r.doc_id: r for r in line_dedup.shared_line_report(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        assert lines[r.doc_id].n_lines == r.text.count("\n") + 1
        if not lines[r.doc_id].n_dropped:
            assert lines[r.doc_id].kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
    shards = sharding.document_shards(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in shards)
