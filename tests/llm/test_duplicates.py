"""Exact and near duplicates against brute force on small invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from shoplane.llm import exact, simhash
from shoplane.llm.components import component_roots

SCHEMA = "doc_id long, text string, row string, digest int"


def frame(spark, rows):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"Wört{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", "One two", "a\x0bb\tc d"]
    for _ in range(12):  # invented texts with copies that differ in few words
        base = rng.choices(words, k=400)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 5))
    found = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: brute_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == brute_groups(prints)


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 4)
    rng = random.Random(2)
    prints = {0: 0}
    for i in range(1, 120):  # chains of fingerprints one or two bits apart
        prints[i] = prints[rng.randrange(i)] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
    prints |= {i: rng.getrandbits(64) for i in range(120, 160)}
    first = {p: i for i, p in reversed(prints.items())}
    signed = [(p - (1 << 64) if p >> 63 else p, i) for p, i in first.items()]
    links = simhash.links(spark.createDataFrame(signed, "fp long, node long"), 3)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    distinct = {i: p & (1 << 64) - 1 for p, i in signed}
    assert {i: roots.get(i, i) for i in distinct} == brute_groups(distinct)


def test_manhattan_distance_is_a_lower_bound(spark):
    rng = np.random.default_rng(3)
    pairs = spark.createDataFrame([tuple(map(int, rng.integers(-2**63, 2**63, 2))) for _ in range(200)], "a long, b long")
    rows = pairs.select("a", "b", simhash.segment_counts(pairs.a).alias("x"), simhash.segment_counts(pairs.b).alias("y"))
    for r in rows.collect():
        ones = lambda v: [bin(v >> 2 * s & 3).count("1") for s in range(32)]
        assert ones(r.x) == ones(r.a)
        distance = sum(abs(p - q) for p, q in zip(ones(r.a), ones(r.b)))
        assert bin((r.x ^ r.y) & (1 << 64) - 1).count("1") == distance <= bin((r.a ^ r.b) & (1 << 64) - 1).count("1")


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert exact.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("run_rows", [2, 256])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, run_rows):
    monkeypatch.setattr(exact, "RUN_ROWS", run_rows)
    long = "long text " * 30_000
    texts = ["a  b", "a b", "a\n\tb", "A b", None, "", " ", "  ", long, long + " ", "a b"] + ["copy of a page"] * 40
    rows = list(enumerate(texts, 3))
    random.Random(4).shuffle(rows)
    content = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i, c in content.items():
        groups.setdefault(c, []).append(i)
    for r in exact.exact_duplicates(frame(spark, rows)).collect():
        group = groups[content[r.row.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.row.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(content[r.row.doc_id].encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    found = exact.exact_duplicates(frame(spark, [(1, "x")] * 3 + [(None, "x"), (None, "y"), (None, "y")])).collect()
    assert sorted((r.row.text, r.keep_id or 0, r.kept) for r in found) == [
        ("x", 1, False), ("x", 1, False), ("x", 1, False), ("x", 1, True), ("y", 0, False), ("y", 0, True)]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_with_missing_or_repeated_ids_are_judged_alone(spark, tmp_path, doc_id):
    rng = random.Random(8)
    one, other, item = (" ".join(rng.choices([f"wort{i}" for i in range(900)], k=300)) for _ in range(3))
    near = f"{one} end"
    docs = frame(spark, [(doc_id, one), (doc_id, near), (doc_id, other), (doc_id, f"{other[:900]} {item}")])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert {r.text for r in clean} == {one, near, other} and len(clean) == 3
    kept = corpus_pipeline.distinct_fingerprints(spark, docs.where(docs.text.isin(one, near, other)), str(tmp_path)).collect()
    assert len(kept) == 2 and other in {r.text for r in kept}
