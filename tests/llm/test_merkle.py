"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from priceseries.llm import merkle

HASHED = ["doc_id", "source", "text"]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf its siblings before and after, level by level."""
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        level = []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for j, (_, below) in enumerate(run):
                for k in below:
                    proofs[k].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            level.append((digest(d for d, _ in run), [k for _, below in run for k in below]))
        nodes = level
    return nodes[0][0], proofs


def plain_manifest(rows):
    """Every (id, leaf, subroot, root, proof) of (id, source, text) rows, sorted."""
    groups = {}
    for row in rows:
        leaf = digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[s])]) for s in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    manifest = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for (known, id, leaf), proof in zip(sorted(groups[name]), proofs):
            manifest.append((id if known else None, leaf, subroot, root, [*proof, *rest]))
    return sorted(manifest, key=str)


def manifest_rows(docs):
    rows = merkle.build_manifest(docs, HASHED).select("doc.doc_id", "leaf", "subroot", "root", "proof").collect()
    return sorted(((*r[:4], [tuple(step) for step in r[4]]) for r in rows), key=str)


def test_manifest_equals_plain_trees(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(merkle, "_STRETCH", 50)
    rows = [(i, ("b", "é", "Z", None)[i % 4], t) for i, t in enumerate(odd_texts)]
    rows += [(i, "large", f"text {i}") for i in range(3000)]  # more than one block high
    rows += [(7, "b", "again"), (7, "b", "again"), (None, "b", "no id"), (1, "alone", "one leaf")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS tree", "2 AS doc", "3 AS size")
    assert manifest_rows(docs) == plain_manifest(rows)


def test_small_manifests(spark):
    for rows in ([], [(1, "a", "x")], [(1, "a", "x"), (2, "b", None)], [(1, "a", "x"), (2, "a", "y")]):
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
        assert manifest_rows(docs) == (plain_manifest(rows) if rows else [])


def test_a_proof_holds_for_its_own_row_only(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", f"text {i}") for i in range(40)], "doc_id long, source string, text string")
    manifest = merkle.build_manifest(docs, HASHED, kept=HASHED)
    changed = F.when(F.col("doc.doc_id") == 5, F.lit("made up")).otherwise(F.col("doc.text"))
    now = merkle.row_digest([F.col("doc.doc_id"), F.col("doc.source"), changed])
    checked = manifest.select("doc.doc_id", (merkle.fold_proof(now, F.col("proof")) == F.col("root")).alias("holds")).collect()
    assert {r["doc_id"] for r in checked if not r["holds"]} == {5}
