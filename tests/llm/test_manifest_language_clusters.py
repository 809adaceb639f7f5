"""Manifest proofs, language identification and centroid clustering against brute force."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.llm import centroids, language, manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree int, position string, level int"


def documents(spark, rows):
    """Rows (doc_id, text, lang, source) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), 3, "x", 4) for i, t, lang, s in rows], DOCS)


def digest(text):
    return sha256(text.encode()).hexdigest()


def fold_all(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        start = i - i % 3
        found += [x for j, x in enumerate(level[start : start + 3], start) if j != i]
        i //= 3
    return found


def test_proofs_match_whole_trees(spark, monkeypatch):
    monkeypatch.setattr(manifest, "_BLOCK_LEVELS", 2)
    sizes = {None: 2, "": 1, "a": 1, "b": 40, "c": 9, "é": 3, "z": 28}
    rows = [(100 * n + i, f"text {i}\nof {s}", "en", s) for n, (s, count) in enumerate(sizes.items()) for i in range(count)]
    rows += [(None, None, None, "b"), (7000, None, "en", "b"), (7001, "", "en", "b"), (7002, "x" * 3_000_000 + "\n", None, "b")]
    rows += [(7003, "same\n", "en", "z")] * 2
    docs = documents(spark, rows)
    copied = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.verify_copies(docs.withColumn("leaf", copied), "leaf", part_rows=11).collect()

    def leaf(i, t, lang, s):
        values = [i, s, lang, len(t or ""), t]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append((-1 if row[0] is None else row[0], leaf(*row), row[1]))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: fold_all([x[1] for x in sorted(by_source[s], key=lambda x: x[:2])]) for s in order}
    top = fold_all([trees[s][-1][0] for s in order])
    want = []
    for n, s in enumerate(order):
        for i, (doc_id, own, text) in enumerate(sorted(by_source[s], key=lambda x: x[:2])):
            changed = doc_id != -1 and doc_id % 2 == 0 and "\n" in (text or "")
            proof = digest("".join(siblings(trees[s], i) + siblings(top, n)))
            want.append((doc_id, own, trees[s][-1][0], top[-1][0], proof, not changed))
    found = [(-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got]
    assert sorted(found) == sorted(want)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_a_changed_leaf_folds_to_the_root_of_the_changed_tree():
    nodes = [digest(str(i)) for i in range(23)]
    tree = manifest.Climb(nodes, 0, 23, {})
    for i in range(23):
        changed = nodes[:i] + ["other"] + nodes[i + 1 :]
        assert tree.fold("other", i) == fold_all(changed)[-1][0]


def test_only_missing_nodes_are_fetched(spark):
    ranges = spark.createDataFrame([(0, 5, 4, 7, 20), (1, 5, 0, 19, 20), (2, 5, 0, 0, 1)], "part long, tree long, low long, high long, size long")
    got = {(r.part, r.level, r.position) for r in manifest.missing_nodes(ranges).collect()}
    assert got == {(0, 0, 3), (0, 0, 8), (0, 1, 0), (0, 2, 1), (0, 2, 2)}


def test_a_sphere_never_comes_nearer_than_the_bound():
    rng = np.random.default_rng(5)
    for _ in range(60):
        old, move = rng.normal(size=(4, 3)) * 5, rng.normal(size=(4, 3)) * rng.choice([0, 0.1, 3])
        radius = rng.random(4) * 6
        bound = centroids.approach(old, old + move, radius)
        points = rng.normal(size=(4000, 3))
        points /= np.linalg.norm(points, axis=1)[:, None]
        points *= rng.random((4000, 1)) ** 0.2
        assert (bound <= np.linalg.norm(move, axis=1) + 1e-9).all()
        for i in range(4):
            x = old[i] + radius[i] * points
            nearer = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - old - move, axis=2)
            assert (nearer.max(axis=0) <= bound[i] + 1e-9).all()


def test_bounds_spare_most_comparisons_and_change_nothing():
    rng = np.random.default_rng(6)
    places = rng.integers(-900, 900, (6, 16))
    vectors = np.concatenate([p + rng.integers(-60, 60, (300, 16)) for p in places])
    old = new = vectors[rng.choice(len(vectors), 6, replace=False)]
    cluster, upper, lower = np.full(len(vectors), -1), np.zeros(len(vectors)), np.zeros(len(vectors))
    compared = []
    for _ in range(8):
        cluster, upper, lower, count = centroids.reassign(vectors, cluster, upper, lower, old, new)
        compared.append(count)
        assert (cluster == centroids.squared_distances(vectors, new).argmin(axis=1)).all()
        old, new = new, np.stack([vectors[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) for c in range(6)])
    assert compared[0] == len(vectors) and compared[-1] < len(vectors) / 10


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_match_plain_rounds(spark, count):
    rng = np.random.default_rng(count)
    rows = [(i, (rng.normal(size=4) * (1 + i % 3)).tolist(), "x") for i in range(count)]
    rows += [(5000, rows[0][1], "x"), (5000, rows[0][1], "x")]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0], "x"), (902, [1.0, float("nan"), 0.0, 0.0], "x"), (903, [1.0], "x"), (904, [1e300] * 4, "x"), (905, [], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(table, clusters=5, rounds=4, width=4, scale=100).collect()

    exact = [(i, np.floor(np.array(v) * 100).astype(int)) for i, v, _ in rows]
    vectors = np.stack([v for _, v in exact])
    first = sorted(exact, key=lambda r: (digest(f"3:{r[0]}"), r[1].tolist()))[:5]
    middle = np.stack([v for _, v in first])
    for _ in range(4):
        own = ((vectors[:, None] - middle) ** 2).sum(axis=2).argmin(axis=1)
        middle = np.stack([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else m for c, m in enumerate(middle)])
    away = ((vectors[:, None] - middle) ** 2).sum(axis=2)
    own, least = away.argmin(axis=1), away.min(axis=1)
    names = [digest(",".join(map(str, m.tolist()))) for m in middle]
    want = [(i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), names[c]) for (i, _), c, d in zip(exact, own, least)]
    assert sorted(map(tuple, got)) == sorted(want)


SYLLABLES = {"aa": "ba be bi bo bu ka ke ki", "bb": "tro gru sch pfl ker ung eit", "cc": "ção nhã lhe que ões ão"}


def made_up(rng, lang, words):
    """Words of an invented language."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts, rng.integers(2, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(8)
    rows = [(i, made_up(rng, lang, 1 + i % 40), lang, "s") for i, lang in enumerate(rng.choice(list(SYLLABLES), 600))]
    odd = [(9000, None, "aa", "s"), (9001, "", "aa", "s"), (9002, "12 ½ ²_!\n", "aa", "s"), (9003, "日本", None, "s"), (9004, "x", None, "s")]
    long = [(9100, made_up(rng, "bb", 300_000), "aa", "s")]
    docs = documents(spark, rows + odd + long + [(None, made_up(rng, "cc", 9), None, None)])
    got = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    held = [(got[i].lang_pred, lang) for i, _, lang, _ in rows if i % 4 == 2]
    assert len(got) == 607 and all(got[i].held_out == (i % 4 == 2) for i, *_ in rows)
    assert np.mean([a == b for a, b in held]) > 0.97
    assert [got[i].lang_pred for i in (9000, 9001, 9002)] == ["und"] * 3
    assert got[9100].lang_pred == "bb" and got[None].lang_pred == "cc" and got[9003].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in got.values())


def test_the_filter_misses_no_language():
    rng = np.random.default_rng(9)
    names = [f"l{i}" for i in range(70)]
    grams, numbers = rng.integers(-(2**63), 2**63 - 1, 5000), rng.integers(0, 70, 5000)
    model = language.LanguageFilter(names, grams, numbers, language.letter_table())
    masks = model.lookup(grams.view(np.uint64))
    assert all(masks[i, n // 64] >> np.uint64(n % 64) & np.uint64(1) for i, n in enumerate(numbers))
    other = model.lookup(rng.integers(0, 2**63 - 1, 20000).view(np.uint64))
    false = np.mean([model._bit(other, i).mean() for i in range(70)])
    assert false == pytest.approx(model.chance.mean(), rel=0.5)


def test_a_cut_text_keeps_its_words(monkeypatch):
    letters = language.letter_table()
    text = "Äb 1c,D " * 50
    whole = [codes for codes, _ in language.letter_blocks(pd.Series([text]), letters)]
    monkeypatch.setattr(language, "_BLOCK_CHARS", 80)
    cut = [codes for codes, _ in language.letter_blocks(pd.Series([text]), letters)]
    assert len(whole) == 1 and len(cut) == 5
    assert "".join(map(chr, whole[0])).split() == [w for c in cut for w in "".join(map(chr, c)).split()] == ["äb", "c", "d"] * 50


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [(1, "x", "en", "s")]).limit(0)
    assert manifest.verify_copies(docs, "text").count() == 0
    assert language.identify_languages(docs, F.lit(False)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(vectors).count() == 0
