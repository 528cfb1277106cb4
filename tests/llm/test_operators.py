"""Corpus operators against brute force, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pawnstorm.llm import decontamination, jobs, packing, quality, repeated_passages, secret_scan, sharding, simhash, suffixes, tool_calls, toxicity, vectors
from pawnstorm.llm.storage import save
from pawnstorm.operators import components

DOCS = "doc_id long, text string, source string"
WORDS = "river stone lantern quiet morning garden window harbour silver meadow winter candle forest bridge paper cloud".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, null and empty texts, repeated rows and a null ID."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(5, 200)) for _ in range(40)]
    shared = prose(rng, 60)
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(50 + i, base[i % 7], "s0") for i in range(20)]
    rows += [(80 + i, base[30] + f" {i}", "s0") for i in range(5)]
    rows += [(90 + i, prose(rng, 20) + " " + shared + " " + prose(rng, 9), None) for i in range(4)]
    rows += [(100, None, "s1"), (101, "", "s1"), (102, "é" * 400, "s1"), (103, " \n", None), (None, base[3], "s1"), (90, rows[-4][1], None)]
    return [*rows, (104, prose(rng, 6000), "s2")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(5).cache()


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (5, 5), (None, 3)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "u long, v long"), save).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 150)} | {201: 200, 202: 200}
    assert components.connected_components(spark.createDataFrame([], "u long, v long"), save).count() == 0


def test_shards_are_even_gapless_and_rebalance_moves_little(docs, texts):
    placed, slots = sharding.shard_documents(docs, shards=4)
    rows = placed.collect()
    assert len(rows) == len(texts)
    places, size = defaultdict(list), defaultdict(int)
    for r in rows:
        places[r.shard].append(r.place)
        size[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert min(size.values()) > 0 and sorted(size.values())[2] - min(size.values()) < 3000
    grown = sharding.slot_map(placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), 5, previous=slots)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (slots, grown))
    assert {r.version for r in grown.collect()} == {2}
    assert 0 < sum(old[s] != new[s] for s in old) < 60


def _simhash(text: str | None) -> int:
    words = [w.lower() for w in (text or "").encode().split()]
    parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shared", [100, 3_000, 200_000])
def test_landmark_table_grows_with_what_it_marks(shared):
    marks = np.random.default_rng(shared).integers(0, 1 << 56, 2 * shared, np.uint64)  # all of part 0
    low = (marks[:shared] >> np.uint64(24)).astype(np.uint32)
    table = repeated_passages._marked(low, repeated_passages._table_width(shared))[None]
    found = repeated_passages._in_table(marks, table)
    assert set(range(shared)) <= set(found.tolist())
    assert len(found) - shared < 0.06 * shared


def test_fingerprint_buckets_are_never_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(simhash, "save", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or save(df, name))
    simhash.fingerprint_classes(spark.range(100).toDF("fingerprint")).collect()
    assert "SortMergeJoin" in plans[0]
    assert not any("BroadcastHashJoin" in plan for plan in plans)


def test_simhash_components_equal_brute_force(docs, texts):
    prints = [(i, _simhash(t)) for i, t, _ in texts if i is not None]
    lowest = {p: p for _, p in prints}
    for _ in range(len(lowest)):
        new = {p: min((lowest[q] for q in lowest if (p ^ q).bit_count() <= 4), default=p) for p in lowest}
        if new == lowest:
            break
        lowest = new
    first = defaultdict(list)
    for i, p in prints:
        first[lowest[p]].append(i)
    want = sorted((i, p, min(first[lowest[p]])) for i, p in prints)
    got = simhash.near_duplicate_components(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    kept = simhash.drop_near_duplicates(docs).collect()
    assert len(kept) == len(first) and {r.doc_id for r in kept} == {min(v) for v in first.values()}


def test_covering_masks_miss_no_pair():
    masks, rng = simhash.covering_masks(4), random.Random(1)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not difference & m % (1 << 64) for m in masks)


def test_split_buckets_find_the_same_classes(spark):
    rng = random.Random(5)
    prints = spark.createDataFrame([(sum(1 << b for b in rng.sample(range(40), 2)),) for _ in range(300)], "fingerprint long")
    whole, split = (sorted(map(tuple, simhash.fingerprint_classes(prints, 4, block).collect())) for block in (20_000, 20))
    assert whole == split


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for _ in range(200):
        s = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))
        assert suffixes.suffix_array(s, 100).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_repeated_passages_equal_brute_force(docs, texts):
    unique = {i: (t or "").encode() for i, t, _ in texts if i is not None}
    first: dict[bytes, int] = {}
    for i in sorted(unique):
        for p in range(len(unique[i]) - 49):
            first.setdefault(unique[i][p : p + 50], i)
    for r in repeated_passages.remove_repeats(docs).collect():
        if r.doc_id is None:
            assert r.n_removed == 0
            continue
        raw = unique[r.doc_id]
        gone = set()
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < r.doc_id:
                gone.update(range(p, p + 50))
        assert (r.n_bytes, r.n_removed) == (len(raw), len(gone))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert r.n_spans == sum(g - 1 not in gone for g in gone)


def test_packing_is_whole_and_fits(docs, texts):
    rows = packing.pack_documents(docs, capacities=(64, 128, 512), pieces_per_group=50).collect()
    assert sum(r.length for r in rows) == sum(len(t or "") + 1 for _, t, _ in texts)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id, r.capacity].append((r.offset, r.length))
    assert len({s for s, _ in held}) == len(held)
    for (_, capacity), pieces in held.items():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert capacity == min(c for c in (64, 128, 512) if c >= ends[-1])


def test_decontamination_sees_through_new_numbers_and_names(spark):
    item = "A train leaves for Norwich with 12 passengers and after 40 km another 12 get on before the bridge near Norwich"
    other = item.replace("Norwich", "Ipswich").replace("12", "35").replace("40", "70")
    mixed = other.replace("another 35", "another 36")
    rng = random.Random(8)
    rows = [(1, prose(rng, 50) + ". " + item + ". " + prose(rng, 50)), (2, other), (3, mixed), (4, prose(rng, 900)), (5, None), (6, ""), (2, other)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "key long, text string"), benchmark)
    assert {(r.key, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}
    left = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]


def test_packing_opens_larger_lengths_where_they_cost_less():
    cost = lambda seq, capacity: sum(packing.sequence_cost(c) for _, c in set(zip(seq.tolist(), capacity.tolist())))
    rng = np.random.default_rng(2)
    sizes = np.sort(np.clip(rng.lognormal(7.4, 0.4, 20_000).astype(int), 1, 8192))[::-1].tolist()
    seq, _, capacity, opened = packing.pack(sizes)
    assert set(opened) == set(packing.CAPACITIES)
    # Always opening the smallest length that fits costs more.
    by_length = np.tile(np.arange(3.0), (packing.SIZE_CLASSES, 1))
    plain, _, _, used = packing._filled(sizes, list(packing.CAPACITIES), by_length)
    smallest = np.array(packing.CAPACITIES)[np.searchsorted(packing.CAPACITIES, used)]
    assert cost(seq, capacity) < 0.96 * cost(plain, smallest[plain])


def test_packing_shrinks_what_stays_empty():
    # Seven pieces fill a sequence of 8192, and the last two pieces are left alone in one.
    seq, _, capacity, opened = packing.pack([1100] * 296)
    assert set(opened) == {8192} and [c for c, s in zip(capacity, seq) if s == seq.max()] == [4096, 4096]
    assert sum(capacity == 8192) == 294


def test_decontamination_finds_names_at_the_start_of_sentences(spark):
    item = "Natalia sold clips to 48 of her friends in April. Natalia then sold half as many clips in May. How many clips did Natalia sell altogether in April and May?"
    renamed = item.replace("Natalia", "Sofia").replace("48", "62")
    mixed = renamed.replace("Sofia then", "Maria then")
    rows = [(1, "Before it. " + renamed + " After it."), (2, "some words before " + item), (3, "Natalia sold her house in April. How many friends came to see it is not known to us."), (4, mixed)]
    found = decontamination.contaminated(spark.createDataFrame(rows, "key long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.key for r in found.collect()} == {1, 2}


def test_decontamination_lets_different_values_become_equal(spark):
    item = "Anna packs 3 boxes with 5 balls each and then gives 2 of the boxes away to her friends"
    rows = [(1, item.replace("3", "4").replace("5", "4")), (2, item.replace("boxes", "crates"))]
    found = decontamination.contaminated(spark.createDataFrame(rows, "key long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.key, r.item_id, r.share) for r in found.collect()] == [(1, 7, 1.0)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = prose(rng, 60).split()
        if i % 2:
            words[rng.randrange(60)] = "grumblefoot" + rng.choice(["", "s", "ish"])  # a made-up insult
        rows.append((i, " ".join(words), i % 2))
    data = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(data, data.where("doc_id < 300"))
    scored = data.select("doc_id", "toxic", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in scored)
    held = [r for r in scored if 300 <= r.doc_id < 900]
    assert sum((r.p >= 0.5) == (r.toxic == 1) for r in held) >= 0.97 * len(held)
    assert toxicity.fit_weights([], np.array([])).scores(data.limit(2).toPandas()["text"]).tolist() == [0.5, 0.5]


def test_quality_leans_on_the_site_where_text_says_little(spark):
    rows = [(i, 0.95, "good", "a") for i in range(200)] + [(300 + i, 0.05, "bad", "a") for i in range(200)]
    rows += [(900, 0.5, "good", "a"), (901, 0.5, "bad", "a"), (902, 0.5, None, None)]
    scored = quality.combine_with_sites(spark.createDataFrame(rows, "doc_id long, evidence double, host string, path string"))
    score = {r.doc_id: r.score for r in scored.collect()}
    assert len(score) == len(rows) and score[900] > 0.8 and score[901] < 0.2 and 0.3 < score[902] < 0.7


def test_quality_follows_sites_that_clearly_differ(spark):
    rng = random.Random(8)
    # 40 hosts whose documents score about 0.4 or 0.6, and one host whose paths do.
    rows = [(h * 10 + i, 0.4 + 0.2 * (h % 2) + rng.uniform(-0.05, 0.05), f"h{h}", "a") for h in range(40) for i in range(10)]
    rows += [(1000 + p * 10 + i, 0.4 + 0.2 * (p % 2) + rng.uniform(-0.05, 0.05), "mixed", f"p{p}") for p in range(20) for i in range(10)]
    shares = {r.doc_id: r.site_share for r in quality.combine_with_sites(spark.createDataFrame(rows, "doc_id long, evidence double, host string, path string")).collect()}
    assert all(abs(shares[i] - (0.4 + 0.2 * (i // 10 % 2))) < 0.04 for i in shares)


def test_a_second_run_edits_the_stored_slot_map(spark, tmp_path):
    documents = spark.range(500).selectExpr("id doc_id", "repeat('x', cast(id as int)) text")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    first, second = (jobs.balanced_shards(spark, str(tmp_path)).toPandas() for _ in range(2))
    stored = spark.read.parquet(jobs.slot_map_path(spark, str(tmp_path))).toPandas()
    assert set(stored["version"]) == {1, 2} and (stored["version"].value_counts() == sharding.SLOTS).all()
    assert (first.set_index("doc_id")["shard"] == second.set_index("doc_id")["shard"]).mean() > 0.95


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(6)
    secret = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))  # made-up keys
    rows = [(i, prose(rng, 40) + f' token = "{secret(40)}" ' + prose(rng, 5), 1) for i in range(60)]
    rows += [(100 + i, prose(rng, 40) + " internationalisation" + rng.choice(WORDS) + " " + prose(rng, 5), 2) for i in range(60)]
    rows += [(200, "password=" + (plain := secret(24)) + " " + prose(rng, 9), 3), (201, None, 4), (202, "", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, found int")
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(table).collect()}
    assert len(masked) == len(rows) and masked[201].text is None and masked[7].found == 1
    assert all("<SECRET>" in masked[i].text for i in range(60)) and plain not in masked[200].text
    assert all(masked[100 + i].text == rows[60 + i][1] for i in range(60))


def test_short_passwords_and_those_with_signs_are_masked(spark):
    rng = random.Random(9)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    # Made-up keys and passwords.
    passwords = ['password = "Winter2024!"', 'password = "Tr0ub4dor&3"', "DB_PASSWORD=Gr8#Lamp", "secret: password = Ab3!xyZ9", '"pwd": "x9$Kq!2v"']
    rows = [(i, prose(rng, 40) + f' token = "{secret()}" ' + prose(rng, 5)) for i in range(60)]
    rows += [(100 + i, prose(rng, 40) + ' key = "' + rng.choice(WORDS) + 'ing" ' + prose(rng, 5)) for i in range(60)]
    rows += [(200 + i, prose(rng, 20) + " " + p + " " + prose(rng, 5)) for i, p in enumerate(passwords)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, p in enumerate(passwords):
        value = p.split("=")[-1].split(": ")[-1].strip(' "')
        assert value not in masked[200 + i] and "<SECRET>" in masked[200 + i]
    assert all(masked[100 + i] == rows[60 + i][1] for i in range(60))


def test_findings_of_a_text_do_not_depend_on_the_corpus(spark):
    rng = random.Random(4)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    # Made-up secrets and harmless lines.
    own = [f"{prose(rng, 9)} password={key(18)} {prose(rng, 9)}", f'token = "{key(40)}"', "author: O'Brien-Smith2020 " + prose(rng, 5), f"monkey=banana{key(4)}"]
    others = [prose(rng, 50) + f" commit {key(40)}" for _ in range(300)] + [f'api_key: "{key(32)}"' for _ in range(200)]
    found = lambda texts: {(r.key, r.start, r.found, round(r.score, 9)) for r in secret_scan.secrets(spark.createDataFrame(list(enumerate(texts)), "key long, text string")).collect() if r.key < len(own)}
    alone = found(own)
    assert {k for k, *_ in alone} == {0, 1} and alone == found(own + others[:250]) == found(own + others)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = spark.createDataFrame([("add", "a", "number", True), ("add", "b", "number", False)], "name string, parameter string, type string, required boolean")
    call = lambda turn, name, arguments, conv=1, tool="add": (conv, turn, "call", name, tool, arguments, None)
    rows = [
        call(1, "x", '{"b": "${y}", "a": 1}'), call(2, "y", '{"a": "${z}"}'), call(3, "z", '{"a": 2.5}'), call(4, "w", '{"c": 1, "b": true}'),
        call(5, "v", "{oops"), call(6, "u", "{}", tool="none"), call(7, None, '{"a": 1}'), call(3, "z", '{"a": 2.5}'),
        call(1, "p", '{"a": "${q}"}', 2), call(2, "q", '{"a": "${p}"}', 2), call(3, "r", '{"a": 1}', 2),
        (1, 4, "result", "x", None, None, "three"), (1, 9, "result", "lost", None, None, "?"), (None, None, "result", None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, kind string, call_id string, name string, arguments string, content string")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(messages, schema).collect()}
    order = sorted("xyz", key=lambda c: (got[1, c].after_turn, got[1, c].after_step))
    assert order == ["z", "y", "x"] and got[1, "z"].calls == 2
    assert {c: got[2, c].circular for c in "pqr"} == {"p": True, "q": True, "r": False}
    assert got[1, "x"].status == "linked" and got[1, "y"].status == "no result" and got[1, "lost"].status == "no call"
    assert got[1, "x"].problems == [] and r'{\"a\":1,\"b\":\"${y}\"}' in got[1, "x"].message
    assert got[1, "w"].problems == ["missing a", "not number: b", "unknown c"]
    assert got[1, "v"].problems == ["arguments are no JSON object"] and got[1, "u"].problems == ["unknown tool"]
    assert len(got) == 12


def test_tool_calls_that_share_an_id_all_stay(spark):
    schema = spark.createDataFrame([("add", "a", "number", True)], "name string, parameter string, type string, required boolean")
    call = lambda conv, turn, name, a: (conv, turn, "call", name, "add", f'{{"a": {a}}}', None)
    result = lambda conv, turn, name, content: (conv, turn, "result", name, None, None, content)
    rows = [
        call(1, 1, "x", 1), result(1, 2, "x", "one"), result(1, 3, "x", "more"), call(1, 4, "x", '"${x}"'), result(1, 5, "x", "two"), result(1, 5, "x", "two"),
        call(2, 1, "y", 1), call(2, 1, "y", 2), result(2, 2, "y", "first"), result(2, 2, "y", "second"),
        call(None, 1, "z", 1), call(None, 1, "z", 2), result(None, 2, "z", "?"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, kind string, call_id string, name string, arguments string, content string")
    got = tool_calls.link_tool_calls(messages, schema).collect()
    said = {(r.conv_id, r.use, r.status, json.loads(r.message).get("arguments"), json.loads(r.message).get("result")) for r in got if r.conv_id > 0}
    assert said == {
        (1, 1, "linked", '{"a":1}', "one"), (1, -2, "no call", None, "more"), (1, 2, "linked", '{"a":"${x}"}', "two"),
        (2, 1, "linked", '{"a":1}', "first"), (2, 2, "linked", '{"a":2}', "second"),
    }
    assert not any(r.circular for r in got) and sorted(r.status for r in got if r.conv_id == -1) == ["no call", "no result", "no result"]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(400, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(1000 + i, (base[i % 5] + 0.03 * rng.normal(size=16)).tolist(), i % 5 % 2) for i in range(120)]
    rows += [(2000, base[0].tolist(), 0), (2001, (3 * base[0]).tolist(), 0), (2002, None, 0), (2003, [0.0] * 16, 0), (2004, [float("nan")] * 16, 1), (2005, base[0].tolist(), None), (2006, [None, 1.0], 1), (2007, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vectors.near_duplicate_vectors(table)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert len(got) == len(rows)
    usable = [(i, np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)), l) for i, v, l in rows if i < 2002]
    links = {i: [j for j, w, m in usable if j != i and m == l and v @ w >= 0.93] for i, v, l in usable}
    true = sum(map(len, links.values()))
    assert all(got[i][0] <= len(links[i]) for i in links) and sum(got[i][0] for i in links) >= 0.95 * true
    assert all(got[i] == (0, i) for i in range(2002, 2008))
    assert {got[i][1] for i in links[0]} == {0}
    assert vectors.audited_recall(table, found) >= 0.95


def test_vector_links_are_searched_again_when_too_few_are_found(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    table = spark.createDataFrame([(i, (base[i % 30] + 0.02 * rng.normal(size=16)).tolist(), 1) for i in range(90)], "vec_id long, embedding array<float>, label int")
    efforts, search = [], vectors.linked_nodes

    def careless(nodes, radius, scratch, effort):
        efforts.append(effort)
        found = search(nodes, radius, scratch, effort)
        return found if effort > 1 else found.where("node % 2 = 0")

    monkeypatch.setattr(vectors, "linked_nodes", careless)
    assert {(r.n_links, r.component_id == r.vec_id % 30) for r in vectors.near_duplicate_vectors(table).collect()} == {(2, True)}
    assert efforts == [1, 4]


def test_vector_links_between_parts_of_a_cluster_with_dense_groups(spark):
    rng = np.random.default_rng(3)
    # Groups that lie close enough to one another to share clusters of several parts.
    middle = rng.normal(size=32)
    groups = [middle + 0.6 * rng.normal(size=32) for _ in range(34)]
    rows = np.concatenate([g + 0.1 * rng.normal(size=(300, 32)) for g in groups]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    units = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    true = (units @ units.T >= 0.93).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table).collect()}
    assert sum(found.values()) >= 0.98 * true.sum() and all(found[i] <= n + 1 for i, n in enumerate(true))


@pytest.mark.parametrize("operator", [
    lambda d: sharding.shard_documents(d)[0], simhash.near_duplicate_components, simhash.drop_near_duplicates, repeated_passages.remove_repeats,
    packing.pack_documents, secret_scan.mask_secrets, lambda d: vectors.near_duplicate_vectors(d.selectExpr("doc_id vec_id", "array(cast(1 as float)) embedding", "1 label")),
    lambda d: decontamination.drop_contaminated(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: quality.quality_scores(d.selectExpr("doc_id", "text", "source host", "source path"), d.selectExpr("doc_id", "1 quality")),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
