"""Vector, page and conversation operators on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import heapq
import io
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat_repair, link_trust, topk, vector_groups, web_archive

VECTORS = "vec_id long, embedding array<float>, label int, id int, v string, copies int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, l, 1, "x", 2) for i, v, l in rows], VECTORS)


@pytest.fixture(scope="module")
def odd_vectors():
    rng = np.random.default_rng(5)
    base = rng.standard_normal((90, 8)).astype(np.float32).tolist()
    rows = [(i, v, i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, [x * 2 for x in base[i % 4]], (i % 4) % 3) for i in range(30)]
    rows += [(200 + i, base[0], 0) for i in range(40)]
    return rows + [
        (300, None, 0), (301, [], 0), (302, [0.0] * 8, 0), (303, [math.nan] * 8, 0), (304, [None] + [1.0] * 7, 0),
        (305, [math.inf] * 8, 0), (306, base[0], None), (307, [3e4] * 8, 1),
    ]


def test_top_products_match_brute_force(spark, odd_vectors):
    usable = [(i, np.floor(64 * np.array(v, np.float32).astype(float))) for i, v, _ in odd_vectors if v and None not in v and np.isfinite(v).all()]
    got = {}
    for r in topk.top_products(vectors(spark, odd_vectors), F.col("vec_id") % 20 == 0, k=20).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q, v in usable:
        if q % 20 == 0:
            best = heapq.nsmallest(20, ((-int(v @ w), i) for i, w in usable if i != q))
            assert got.pop(q) == {n: (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert not got


def test_repeated_rows_count_once_among_top_products(spark):
    rows = [(i, [1.0, float(i % 7)], 0) for i in range(60)]
    asks = F.col("vec_id").isin(0, 6)
    once, repeated = (sorted(topk.top_products(vectors(spark, r), asks, k=20).collect()) for r in (rows, rows + rows[:14] * 30))
    assert repeated == once and len(once) == 40


def test_vector_groups_match_brute_force(spark, odd_vectors):
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, l in odd_vectors if v and None not in v and np.isfinite(v).all() and any(v) and l is not None}
    label = {i: l for i, _, l in odd_vectors}
    links = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    group = {i: i for i, _, _ in odd_vectors}
    for _ in range(5):
        for i, near in links.items():
            group[i] = min([group[i], *(group[j] for j in near)])
    got = vector_groups.near_duplicate_vectors(vectors(spark, odd_vectors), shard_rows=16).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (len(links.get(i, ())), g, g == i) for i, g in group.items()}


def planted_pairs(count, pairs):
    """Unrelated vectors, the first ``pairs`` of them with a near copy at the end."""
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((count, 128))
    return np.concatenate([rows, rows[:pairs] + 0.1 * rng.standard_normal((pairs, 128))]).astype(np.float32)


def test_rare_near_copies_are_all_found_in_wide_shards(spark):
    rows = planted_pairs(7800, 200)
    table = vectors(spark, [(i, v, 0) for i, v in enumerate(rows.tolist())])
    got = vector_groups.near_duplicate_vectors(table, shard_rows=4000).where("n_links > 0").collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i + n, 1, i) for i in range(200) for n in (0, 7800)}


def test_beam_widens_until_most_near_copies_are_found():
    rows = planted_pairs(2000, 1000).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    ids = np.arange(len(rows))
    found = {pair for a, b in vector_groups.linked_pairs(rows, rows, ids, ids, 0.98, 0.98) for pair in zip(a.tolist(), b.tolist())}
    true = {(i, i + 2000) for i in range(1000)} | {(i + 2000, i) for i in range(1000)}
    assert found <= true and len(found) >= 0.97 * len(true)


def test_small_world_search_finds_nearly_all_neighbours():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((1500, 16)).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    graph = vector_groups.SmallWorld(rows)
    nodes, scores = graph.nearest(rows[:100], 64)
    assert np.allclose(scores, np.take_along_axis(rows[:100] @ rows.T, nodes, axis=1), atol=1e-5)
    found = [len(set(n[np.argsort(-s)[:10]].tolist()) & set(np.argsort(-(rows @ q))[:10].tolist())) for q, n, s in zip(rows, nodes, scores)]
    assert np.mean(found) >= 9


def test_most_queries_go_through_the_graph(monkeypatch):
    """A wide shard with few links: nearly all are found, though few queries are compared with everything."""
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((400, 24))
    rows = centres[rng.integers(0, 400, 4900)] + 0.6 * rng.standard_normal((4900, 24))
    rows = np.concatenate([rows, rows[:100] + 0.05 * rng.standard_normal((100, 24))])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    searched = []
    nearest = vector_groups.SmallWorld.nearest
    monkeypatch.setattr(vector_groups.SmallWorld, "nearest", lambda g, q, beam: searched.append(len(q)) or nearest(g, q, beam))
    ids = np.arange(len(rows))
    blocks = list(vector_groups.linked_pairs(rows, rows, ids, ids, 0.98, 0.98))
    found = {pair for a, b in blocks for pair in zip(a.tolist(), b.tolist())}
    true = {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(rows @ rows.T >= 0.98))) if a != b}
    assert len(true) >= 200 and found <= true and len(found) >= 0.98 * len(true)
    assert len(blocks) == 1 and sum(searched) >= len(rows)


def test_archives_are_a_round_trip(spark):
    same = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(3, "http://B.example/x?q", same), (1, "http://b.example/x?q", same), (2, "https://a.example", None), (4, None, ""), (5, "http://c.example/\r\nX: y", same), (6, "http://a.example", "short"), (7, "http://a.example", "short")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, payload int")
    got = web_archive.archive_pages(pages, F.concat(F.lit("2026-01-0"), F.col("page_id").cast("string"))).collect()
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)
    for r in got:
        payload = (dict((i, h) for i, _, h in rows)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: 1, 4: None, 5: 1, 6: None, 7: None}
    assert {r.page_id for r in got if r.record_type == "revisit"} == {3, 5}
    assert web_archive.archive_pages(pages.limit(0), F.lit("2026")).count() == 0


def test_index_finds_every_record_and_keeps_global_order(spark, tmp_path):
    long = "<p>very long</p>" * 200_000
    rows = [(i, f"http://h{i % 7}.example/{i % 3}", long if i == 5 else f"<p>{i}é\r\n</p>") for i in range(500)]
    pages = spark.createDataFrame([*rows, rows[9], (None, "http://nobody.example", "")], "page_id long, url string, html string").repartition(9)
    day = F.concat(F.lit("2026-01-0"), (F.coalesce("page_id", F.lit(0)) % 9 + 1).cast("string"))
    index = web_archive.archive_pages(pages, day, str(tmp_path / "archives")).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in index]
    assert keys == sorted(keys) and sorted(k[2] for k in keys) == sorted([*range(500), 9])
    for r in index:
        with gzip.open(tmp_path / "archives" / r.archive) as file:
            file.seek(r.record_start)
            [(fields, block)] = web_archive.read_records(io.BytesIO(file.read(r.record_bytes)))
        assert fields["warc-record-id"] == f"<page:{r.page_id}>" and block.endswith(rows[r.page_id][2].encode())


def test_loser_tree_merges_any_runs():
    rng = np.random.default_rng(4)
    for count in range(9):
        runs = [sorted(rng.integers(0, 20, rng.integers(0, 9)).tolist()) for _ in range(count)]
        assert list(web_archive.merge_runs(runs)) == sorted(itertools.chain(*runs))


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_urls_are_judged_by_rules_then_links(spark):
    rows = [
        (1, "http://Good.org/fr/x?a", '<a href="http://friend.info/a">'), (2, "http://bad.net/", "<a href=//x.info>"),
        (3, "http://farm.info/", '<a HREF="http://bad.net/1">'), (4, "http://friend.info/z#f", None), (5, None, "x"), (6, "no scheme", ""),
        (7, "http://a.example.net/en/1", ""), (8, "http://a.example.net", ""), (9, "http://mynet/", ""),
    ]
    pages = spark.createDataFrame([(*r, "q") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(pages, RULES).collect()}
    assert got == {
        1: ("good.org", "/fr/x", "org/fr/", "allow"), 2: ("bad.net", "/", "net/", "block"), 3: ("farm.info", "/", None, "block"),
        4: ("friend.info", "/z", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("a.example.net", "/en/1", "example.net/en/", "allow"), 8: ("a.example.net", "", None, "allow"), 9: ("mynet", "/", None, "allow"),
    }
    assert link_trust.judge_urls(pages.limit(0), RULES).count() == 0


def verdicts(spark, rows):
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    return {r.host: r.verdict for r in link_trust.judge_urls(pages, RULES).collect()}


def test_rules_judge_hosts_that_are_only_linked_to(spark):
    got = verdicts(spark, [
        ("http://farm.info/", "<a href='http://evil.net/a'>"), ("http://fan.info/", "<a href='http://good.org/fr/'>"),
        ("http://second.info/", "<a href='//farm.info/'>"),
    ])
    assert got == {"farm.info": "block", "fan.info": "allow", "second.info": "block"}


def test_trusted_links_do_not_clear_a_host_that_links_to_blocked_ones(spark):
    to = '<a href="http://{}/">'.format
    one = [("http://trusted0.org/fr/", to("spam.info"))]
    ten = [(f"http://trusted{i}.org/fr/", to("spam.info") + "".join(to(f"other{i}{j}.info") for j in range(i % 2 * 9))) for i in range(10)]
    paper = [("http://paper.info/", to("bad.net") + "".join(to(f"fine{j}.info") for j in range(9)))]
    for linkers in (one, ten):
        got = verdicts(spark, [("http://spam.info/", to("bad.net")), *linkers, *paper])
        assert got["spam.info"] == "block" and got["paper.info"] == "allow" and got["trusted0.org"] == "allow"


def test_spread_solves_its_equations(spark):
    rng = np.random.default_rng(3)
    n, damping = 12, 0.85
    links = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.3) * (1 - np.eye(n, dtype=int))
    links[1:, 0] += 5  # a hub that all others link to
    seeds = np.where(rng.random((n, 2)) < 0.3, rng.random((n, 2)), 0)
    rows = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links))]
    got = link_trust.spread(
        spark.createDataFrame([(f"h{i}", *map(float, s)) for i, s in enumerate(seeds)], "host string, trust double, distrust double"),
        spark.createDataFrame(rows, "source string, target string, links long"), damping, tolerance=1e-7,
    ).collect()
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    trust = np.linalg.solve(np.eye(n) - damping * share.T, seeds[:, 0])
    distrust = np.linalg.solve(np.eye(n) - damping * (1 - seeds[:, 1:]) * share, seeds[:, 1])
    scores = {r.host: (r.trust, r.distrust) for r in got}
    assert np.allclose([scores[f"h{i}"] for i in range(n)], np.stack([trust, distrust], axis=1), atol=1e-5)


def test_link_farms_are_blocked_however_many_they_are(spark):
    farms = [(f"http://farm{i}.info/", "<a href='http://bad.net/'>") for i in range(1500)]
    ring = [(f"http://ring{i}.info/", f"<a href='http://farm{i}.info/'>") for i in range(3)]
    paper = ("http://paper.info/", "<a href='http://bad.net/'>" + "".join(f"<a href='http://other{i}.info/'>" for i in range(9)))
    got = verdicts(spark, [*farms, *ring, paper, ("http://bad.net/", "")])
    assert got.pop("paper.info") == "allow" and len(got) == 1504 and set(got.values()) == {"block"}


def legal(order):
    """System only first, user next after system, then user and assistant in turn; never the assistant first."""
    talk = order[1:] if order[:1] == ("system",) else order
    return all(role == ("user", "assistant")[i % 2] for i, role in enumerate(talk))


def cheapest(roles):
    """Least cost of any repair: every choice of roles, merges and empty turns is tried and its outcome judged."""
    known = ("system", "user", "assistant")
    best = math.inf
    for chosen in itertools.product(known, repeat=len(roles)):
        relabels = sum(0 if new == old else 3 if old in known else 1 for new, old in zip(chosen, roles))
        for before in itertools.product(("nothing", "merge", *known), repeat=len(roles)):
            price = relabels + sum({"nothing": 0, "merge": 2}.get(way, 5) for way in before)
            if price >= best:
                continue
            order = []
            for role, way in zip(chosen, before):
                if way == "merge":
                    if order[-1:] != [role]:
                        break
                    continue
                order += [role] if way == "nothing" else [way, role]
            else:
                if legal(tuple(order)):
                    best = price
    return best


def test_repairs_cost_as_little_as_any_other():
    rng = np.random.default_rng(12)
    names = ["system", "user", "assistant", None, "bot"]
    for roles in [[n] for n in names] + [[names[k] for k in rng.integers(0, 5, n)] for n in (2, 2, 3, 3, 3, 3, 4, 4)]:
        assert chat_repair.piece_costs(roles)[chat_repair.START].min() == cheapest(roles)


def least_cost(roles):
    """Least cost by the library's own cost table, for conversations too long to try everything."""
    best = {3: 0}
    for role in roles:
        costs, _ = chat_repair.step_costs(role)
        best = {r: min(c + costs[last, r] for last, c in best.items()) for r in range(3)}
    return min(best.values())


def test_conversations_are_repaired_at_least_cost(spark):
    rng = np.random.default_rng(6)
    names = ["system", "user", "assistant", None, "bot"]
    talks = {c: [names[k] for k in rng.integers(0, 5, n)] for c, n in enumerate([1, 2, 9, 40])}
    rows = [(c, i, r, f"made-up turn {i}", "z") for c, roles in talks.items() for i, r in enumerate(roles)]
    rows += [rows[0], (None, None, None, None, "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position string")
    for piece_turns in (4096, 7):
        got = chat_repair.repair_conversations(turns, piece_turns).collect()
        assert len(got) == len(rows) - 1
        for c, roles in talks.items():
            mine = sorted((r for r in got if r.conv_id == c), key=lambda r: r.position)
            paid = sum(2 * (r.action == "merge") + 5 * (r.inserted is not None) for r in mine)
            paid += sum((3 if old in chat_repair.ROLES else 1) for r, old in zip(mine, roles) if r.role != old)
            assert paid == least_cost(roles)
            whole = "".join(r.rendered for r in mine)
            order = [part.split("\n")[0] for part in whole.split("<|im_start|>")[1:]]
            assert whole.count("<|im_end|>\n") == len(order)
            assert all(b != "system" and a != b for a, b in zip(order, order[1:])) and order[0] != "assistant"
    assert chat_repair.repair_conversations(turns.limit(0)).count() == 0
