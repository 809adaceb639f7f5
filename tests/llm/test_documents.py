"""Document operators on small made-up texts, against brute force or round trips."""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash

from quarry.llm import line_templates, mixing, packing, quality, simhash
from quarry.llm.common import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, size int, text_hash string"


def documents(spark, rows):
    """Rows (doc_id, text, source) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 7, "y") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
ODD = [
    (1, LONG, "a"), (2, LONG.replace("w200", "other"), "a"), (3, None, None), (4, "", "b"), (5, " \n\t", "b"),
    (6, LONG, "c"), (6, LONG, "c"), (7, "Ünï cödé 日本 words <|endoftext|> here", "b"), (8, "one two", None), (9, "ONE two", None),
]


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for _, text, _ in ODD:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(WORDS, 120)) for _ in range(15)]
    rows = ODD + [(100 + i, t, "a") for i, t in enumerate(texts)] + [(200 + i, t + " tail", "a") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash.keep_first(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({group[i] for i in prints})


def test_a_large_shard_is_cut_without_losing_links(spark):
    prints = spark.range(300).selectExpr("id as fp")
    found = connected_components(simhash.close_fingerprints(prints, 1, shared=1, shard_rows=20)).collect()
    assert {r.node for r in found} == set(range(1, 300)) and {r.component for r in found} == {0}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}}


def test_packing_is_a_round_trip(spark, vocabulary):
    import tokenizers

    full = tokenizers.Tokenizer.from_str(vocabulary)
    rows = ODD + [(50 + i, " ".join(WORDS[: 7 * i]) + "  \n x", "a") for i in range(20)]
    packed = packing.pack(documents(spark, rows), vocabulary, window=64, with_ids=True)
    pieces = packed.collect()
    wanted = {i: [*full.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    by_doc = {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 <= 64 and p.ids_crc32 == zlib.crc32(p.ids)
        assert p.doc_tokens == len(wanted[p.doc_id])
        by_doc.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
    assert {i: sum((parts[s] for s in sorted(parts)), []) for i, parts in by_doc.items()} == wanted
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64
    whole = packing.sequences(packed).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in whole} == filled


def test_best_fit_takes_the_tightest_window():
    number, offset = packing.best_fit_decreasing(np.array([10, 7, 6, 4, 3, 3]), 10)
    assert number.tolist() == [0, 1, 2, 2, 1, 3] and offset.tolist() == [0, 0, 0, 6, 7, 0]


@pytest.mark.parametrize("window", [7, 64])
def test_best_fit_equals_trying_every_window(window):
    lengths = -np.sort(-np.random.default_rng(window).integers(1, window + 1, 300))
    number, offset = packing.best_fit_decreasing(lengths, window)
    rooms = []
    for length in lengths.tolist():
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(window - length)
    used = np.bincount(number, weights=lengths)
    assert sorted(window - used) == sorted(rooms)
    for i in range(len(used)):  # pieces follow each other without gaps
        mine = np.argsort(offset[number == i])
        assert offset[number == i][mine].tolist() == [0, *np.cumsum(lengths[number == i][mine])[:-1]]


def test_votes_equal_those_counted_one_by_one():
    rng = np.random.default_rng(1)
    words = [["red", "green", "blue", "grey"], ["one", "two", "three", "four"]]
    texts = [" ".join(rng.choice(words[i % 2], 12)) for i in range(60)]
    labels = np.array([i % 2 if i % 7 else 1 - i % 2 for i in range(60)])
    model = quality.NeighbourVote.fit(np.array([quality.term_counts(t) for t in texts[:40]]), labels[:40], dimensions=8)
    asked = [*texts[40:], "", "red green " * 300_000]
    for text, score in zip(asked, model.scores(pd.Series(asked), block=7)):
        place = (np.sqrt(quality.term_counts(text)) * model.rarity) @ model.axes
        size = np.linalg.norm(place)
        near = sorted(((float(v @ place) / size if size else 0.0, int(y)) for v, y in zip(model.vectors, labels)), reverse=True)[:5]
        weights = [max(c, 0) ** 4 for c, _ in near]
        expected = sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights) if sum(weights) else labels[:40].mean()
        assert score == pytest.approx(expected, abs=1e-3)


def test_byte_vocabulary_is_read_from_its_definition(vocabulary):
    ids = packing.TextIds(vocabulary)
    for text in ["a  b", "it's 'sa  \n", "\xa0x\x85 y", "x\xb23 4\xbd", "a\x1fb", "\t\ta\r\n b"]:
        assert ids(text) == ids.full.encode(text, add_special_tokens=False).ids
    assert len(json.loads(vocabulary)["model"]["vocab"]) == ids.plain.max_token_value + 1


def test_mix_meets_its_targets(spark):
    rows = ODD + [(1000 + i, " ".join(WORDS[: 1 + i % 50]), "abcd"[i % 4]) for i in range(400)]
    docs = documents(spark, rows)
    plan = mixing.mix_plan(docs).collect()
    sizes = {}
    for i, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted([s for s in sizes if s], key=str) + [None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sizes[s], level * weight[s]) for s in order) < sum(sizes.values()) else (low, level)
    source_of = {i: s for i, _, s in rows}
    taken = {s: 0 for s in order}
    for r in plan:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(min(3 * sizes[source], level * weight[source]))
        taken[source] += r.taken
    assert all(abs(taken[s] - min(3 * sizes[s], level * weight[s])) <= 8 for s in order)
    mixed = mixing.mix(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(taken.values())
    assert all(r.n_chars == len(r.text) and r.size == 7 for r in mixed)


NAMES = [f"{a}{b}" for a in "ABCDEF" for b in ("lpha", "eta", "rno")]


def notice(i):  # a made-up notice with two variable fields
    return f"Copyright {2000 + i} by the {NAMES[i]} project, all rights are reserved by the authors"


def test_recurring_templates_stay_in_the_first_document(spark):
    rows = [(10 + i, f"{NAMES[i]} wrote this line alone\n{notice(i)}", "a") for i in range(12)]
    rows += [
        (7, "the same\nthe same\nthe same line twice ok\nthe same line twice ok", "a"), (8, None, None), (9, "", "a"), (9, "", "a"),
        (50, f"  {notice(3)}\nshort end\n" + "word " * 200_000, "a"), (51, notice(40 % 18), "a"), (None, notice(3), "a"),
    ]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    for i, text, _ in rows[1:12]:
        assert got[i].text == text.split("\n")[0] and got[i].dropped_lines == [1] and got[i].n_chars == len(got[i].text)
    assert got[50].dropped_lines == [0] and got[50].text.startswith("short end\nword ") and got[51].text == ""
    assert all(got[i].text == t and got[i].dropped_lines == [] for i, t, _ in rows if i in (10, 7, 8, 9, None))


def test_few_or_telling_variants_are_kept(spark):
    pairs = [  # made-up statements that say different things
        "Water boils at a much {} temperature on high mountains", "The patient should {} take this medicine before eating food",
        "The treaty was signed in {} by all of the powers in 1815",
    ]
    fillings = [["lower", "higher"], ["not", "always"], ["Vienna", "Madrid"]]
    rows = [(10 * i + j, f"line number {i}{j}\n{text.format(fillings[i][j % 2])} {'x' * (j // 2)}", "a") for i, text in enumerate(pairs) for j in range(2)]
    got = line_templates.drop_recurring_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {i: t for i, t, _ in rows}
    # Many documents with either sentence: equal lines go, but neither stands for the other.
    many = [(i, pairs[1].format(fillings[1][i % 2]), "a") for i in range(40)]
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, many)).collect() if r.text}
    assert left == {0: many[0][1], 1: many[1][1]}


def test_rows_of_numbers_recur_only_if_they_are_equal(spark):
    def table(i):  # made-up figures
        return f"{1900 + i} 3.{i} 4.5 6.1\nBerlin 3.{i} 4.5 6.1 7.7 8.8 9.0 1.1\nTotal sales of Berlin {i} 2 3 4\nUnited Kingdom of Great Britain 1 2 3 4 5 6 7 8 {i}"

    same = "\n1 2 3 4\n1 2 3 4 5 6 7 8 9\nPrinted on page 7 of this book"
    rows = [(i, table(i) + same, "a") for i in range(1, 16)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], **{i: table(i) for i in range(2, 16)}}


def test_blocks_go_to_the_highest_quotients(spark):
    rng = np.random.default_rng(5)
    for shares, block in ((rng.integers(0, 400, 60).tolist(), 7), ([90000, *[40] * 99], 100), ([50] * 9, 100), ([0, 0], 5), ([3], 50)):
        table = spark.createDataFrame([("ab"[i % 2], i, float(s)) for i, s in enumerate(shares)], "source string, shard long, share double")
        got = {r.shard: r.blocks for r in mixing.block_quotas(table, block).collect()}
        order = sorted(range(len(shares)), key=lambda i: ("ab"[i % 2], i))
        won = dict.fromkeys(range(len(shares)), 0)
        for _ in range(round(sum(shares) / block)):
            best = max(order, key=lambda i: shares[i] / (2 * won[i] + 1))
            won[best] += 1
        assert got == won


def test_a_source_without_words_takes_no_part(spark):
    rows = [(1, "", "a"), (2, None, "a"), (3, "one two three four " * 50, "b"), (4, " ", "c")]
    got = {r.doc_id: (r.size, r.source_size, r.target, r.taken) for r in mixing.mix_plan(documents(spark, rows)).collect()}
    assert got[1] == got[2] == got[4] == (0, 0, 0.0, 0) and got[3] == (200, 200, 200.0, 12 * 16)
    assert mixing.mix_plan(documents(spark, rows[:2])).where("taken > 0").count() == 0
    assert {r.doc_id for r in mixing.mix(documents(spark, rows)).collect()} == {3}


def test_quality_votes_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows, marks = [], []
    for i in range(300):
        words = rng.choice(WORDS[:80], 60).tolist()
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), "a"))
        marks.append((i, int(good), "z"))
    docs = documents(spark, rows + ODD[2:5] + [(None, "no id", "a")])
    labels = spark.createDataFrame([*marks, (1, None, "z"), (None, 1, "z")], "doc_id long, quality int, text string")
    got = quality.score_quality(docs, labels).collect()
    held = [r for r in got[:300] if r.held_out]
    assert len(got) == 304 and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got[:300])
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, vocabulary):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        simhash.near_duplicates(empty), simhash.keep_first(empty), packing.pack(empty, vocabulary), mixing.mix_plan(empty),
        mixing.mix(empty), line_templates.drop_recurring_lines(empty), quality.score_quality(empty, labels),
    ):
        assert result.count() == 0
