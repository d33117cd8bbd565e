"""Repeated passages and near duplicates against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from priceseries.llm import repeated_text, simhash
from priceseries.llm.suffix_order import suffix_order


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_order_sorts_suffixes(symbols):
    assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda k: symbols[k:])


def removed_bytes(rows, length):
    """For every row the kept bytes and the number of removed bytes and runs."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    rank = {i: -1 if i is None else i for i, _ in texts}
    for i, data in texts:
        for k in range(len(data) - length + 1):
            window = data[k : k + length]
            first[window] = min(first.get(window, rank[i]), rank[i])
    result = []
    for i, data in texts:
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < rank[i]:
                gone[k : k + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(result, key=str)


def test_removed_passages_equal_brute_force(make_docs, odd_texts):
    choose = random.Random(5)
    passages = ["".join(choose.choices("abcdé ", k=choose.randrange(20, 140))) for _ in range(12)]
    rows = [(i, "".join(choose.choices(passages, k=choose.randrange(1, 5))) + str(i) * choose.randrange(9)) for i in range(60)]
    rows += [(i + 100, t) for i, t in enumerate(odd_texts) if len(t or "") < 1000]
    rows += [(7, rows[7][1]), (None, passages[0] * 2), (200, "ab" * 300), (201, "ba" * 80), (202, "z" * 49), (203, "z" * 50), (204, "z" * 51)]
    got = repeated_text.remove_repeats(make_docs(rows)).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    got = sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=str)
    assert got == removed_bytes(rows, repeated_text.LENGTH)


def test_a_common_line_with_differing_surroundings_is_removed_everywhere(make_docs):
    choose = random.Random(6)
    line = "this notice of more than fifty bytes stands in every single document"
    rows = [(i, f"{choose.random()} {line} {choose.random()}") for i in range(300)]
    got = repeated_text.remove_repeats(make_docs(rows)).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=str) == removed_bytes(rows, repeated_text.LENGTH)


def test_no_sort_grows_with_the_surroundings_of_a_common_line(make_docs, monkeypatch):
    sort = repeated_text.owned_windows

    def small_sort(passages, ids, length):
        assert len(passages) < 100
        return sort(passages, ids, length)

    monkeypatch.setattr(repeated_text, "owned_windows", small_sort)
    monkeypatch.setattr(repeated_text, "_SORTED_BYTES", 1)
    monkeypatch.setattr(repeated_text, "_COMMON", 50, raising=False)
    choose = random.Random(7)
    line = "this notice of more than fifty bytes stands in every single document"
    rows = [(i, f"{choose.randrange(10**6)} {line} {choose.randrange(200)} and {line}{choose.random()}") for i in range(300)]
    got = repeated_text.remove_repeats(make_docs(rows)).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=str) == removed_bytes(rows, repeated_text.LENGTH)


def test_removing_from_an_empty_table(make_docs):
    assert repeated_text.remove_repeats(make_docs([])).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, radius):
    """Smallest id reachable from each fingerprint over links of ``radius`` bits."""
    found = {}
    for start in marks:
        seen, todo = {start}, [start]
        while todo:
            near = [m for m in marks if (m ^ todo[-1]).bit_count() <= radius and m not in seen]
            todo.pop()
            seen.update(near)
            todo += near
        found[start] = min((i for m in seen for i in marks[m] if i is not None), default=None)
    return found


def test_fingerprints_and_components_equal_brute_force(make_docs, odd_texts):
    choose = random.Random(8)
    words = [f"w{k}" for k in range(500)]
    rows = list(enumerate(odd_texts))
    for k in range(40):
        text = choose.choices(words, k=300)
        for copy in range(choose.randrange(1, 5)):
            text = text[:]
            text[choose.randrange(300)] = "Changed"
            rows.append((len(rows), " ".join(text)))
    rows += [(5, odd_texts[5]), (None, odd_texts[4])]
    marks = {}
    for i, text in rows:
        marks.setdefault(plain_fingerprint(text), []).append(i)
    components = plain_components(marks, simhash.MAX_BITS)
    want = sorted(((i, plain_fingerprint(t), components[plain_fingerprint(t)]) for i, t in rows), key=str)
    got = simhash.near_duplicates(make_docs(rows)).select("doc_id", "bits", "component").collect()
    assert sorted(((i, b % (1 << 64), c) for i, b, c in got), key=str) == want


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 7)
    choose = random.Random(9)
    bits = {choose.getrandbits(63) & ~((1 << 45) - 1 << 10) for _ in range(150)}
    bits |= {b ^ (1 << choose.randrange(63)) ^ (1 << choose.randrange(63)) for b in bits}
    nodes = {b: k for k, b in enumerate(sorted(bits))}
    found = simhash.connected_components(
        simhash.shard_links(spark.createDataFrame(list(nodes.items()), "bits long, node long"), simhash.MAX_BITS)
    ).collect()
    got = {k: k for k in nodes.values()} | dict(map(tuple, found))
    want = plain_components({b: [k] for b, k in nodes.items()}, simhash.MAX_BITS)
    assert got == {nodes[b]: c for b, c in want.items()}


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r["component"] for r in simhash.connected_components(links).collect()} == {0}


def test_common_and_rare_fingerprints_keep_every_row(make_docs, monkeypatch):
    monkeypatch.setattr(simhash, "COMMON_SHARE", 3)
    rows = [(k, "the same words in many documents" if k % 2 else f"text {k} of its own, unlike the rest") for k in range(20)]
    got = simhash.near_duplicates(make_docs(rows)).select("doc_id", "component").collect()
    components = plain_components({plain_fingerprint(t): [i for i, u in rows if u == t] for _, t in rows}, simhash.MAX_BITS)
    assert sorted(map(tuple, got)) == [(i, components[plain_fingerprint(t)]) for i, t in rows]


def test_near_duplicates_of_an_empty_table(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0
