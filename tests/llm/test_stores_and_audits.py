"""Token stores, filter audits and prefix trees against brute force on small invented rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplane.llm import filter_audit, prefix_trie, token_store
from shoplane.llm.queries import tokenizer_file
from shoplane.llm.running import running_totals


# --- token ids ----------------------------------------------------------------------

def test_perfect_hash_gives_every_key_its_slot():
    rng = np.random.default_rng(1)
    ids = np.unique(rng.integers(-2**63, 2**63, 20_000))
    keys = token_store.Keys(np.concatenate([ids, ids[:500]]), np.concatenate([np.zeros(len(ids), int), np.full(500, 1)]))
    levels = token_store.perfect_levels(keys)
    assert sorted(token_store.slots(levels, keys)) == list(range(len(keys)))
    assert sum(map(len, levels)) < 5 * len(keys)
    values = np.arange(len(keys))
    index = token_store.IndexFile(token_store.pack_index(keys, values % 7, values, values + 1))
    known, found = index.find(keys)
    assert known.all() and (found["at"] == values).all() and (found["shard"] == values % 7).all()
    others = token_store.Keys(rng.integers(-2**63, 2**63, 20_000), np.full(20_000, 5))
    assert not index.find(others)[0].any()


def test_stored_ids_are_read_back_in_order(spark, tmp_path):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["alpha", "Beta,", "gämma", "x1"], k=rng.randrange(60))) for i in rng.sample(range(-50, 900), 200)}
    rows = [*texts.items(), (None, "no id"), (None, None), (7000, None), (7001, ""), (7002, "long " * 100_000)]
    rows += [(8000, f"copy {i % 90}") for i in range(300)]  # rows that repeat an id go to several tasks
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, file string, copy int").repartition(5)
    file = tokenizer_file("word_bpe_49k.json")
    found = token_store.stored_documents(docs, file, f"{tmp_path}/store").collect()
    tokenizer = Tokenizer.from_file(file)
    encoded = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    key = lambda i: (i is not None, i or 0)
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter((i, encoded(t)) for i, t in rows)
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start and 4 * r.length == len(r.ids)
        start += r.length
    assert [key(r.doc_id) for r in sorted(found, key=lambda r: r.start)] == sorted(key(i) for i, _ in rows)
    assert sorted(r.copy for r in found if r.doc_id == 8000) == list(range(300))
    unknown = spark.createDataFrame([(7000, 0), (7000, 1), (12345, 0), (None, 2)], "doc_id long, copy long")
    assert [tuple(r)[:2] for r in token_store.find_documents(unknown, f"{tmp_path}/store").collect()] == [(7000, 0)]


def test_an_empty_store(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_store.stored_documents(docs, tokenizer_file("word_bpe_49k.json"), f"{tmp_path}/store").count() == 0


# --- filters --------------------------------------------------------------------------

def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, failed in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": copy}.items() if failed}


def brute_audit(docs, labels):
    first, parts = {}, defaultdict(list)
    for i, _, text in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, lang, text in docs:
        smallest = first.get(text or "")
        copy = smallest is not None and (i is None or smallest < i)
        parts[lang or ""].append((failures(text or "", copy), labels.get(i, (None, None))))
    rows = {}
    for part, judged in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left, gone = judged, []
            for step, letter in enumerate(order, 1):
                out, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                shapley[letter] += len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(letter in d[0] for d in gone), sum(d[0] == {letter} for d in judged),
                    sum(d[1][0] == 1 for d in out), sum(d[1][1] == 1 for d in out)]
                gone = gone + out
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_filter_audit_matches_all_orders(spark):
    rng = random.Random(3)
    words = [f"wort{i}" for i in range(400)] + ["NOISE", "50%", "ü|ü", "a\x0bb"]
    texts = [None, "", " ", "word " * 120, "A", "é" * 9 + "A", "é" * 10 + "A"] + [
        " ".join(rng.choices(words, k=rng.choice([20, 99, 100, 130]))) for _ in range(25)]
    docs = [(i, rng.choice(["de", "en", None, ""]), rng.choice(texts)) for i in range(150)]
    docs += [(0, "de", docs[0][2]), (None, "en", "only here"), (None, "en", "only here"), (None, "de", docs[3][2])]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, lang string, text string, failed int, part string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2 + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_audit(frame, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == brute_audit(docs, labels)
    assert filter_audit.filter_audit(frame.where("false"), marks).count() == 0


def test_fitted_shapley_values_are_the_mean_over_orders():
    rng = random.Random(4)
    values = [0] + [rng.randrange(1000) for _ in range(15)]
    for player, row in enumerate(filter_audit.shapley_weights(4)):
        orders = list(permutations(range(4)))
        gains = [values[sum(1 << p for p in o[:o.index(player) + 1])] - values[sum(1 << p for p in o[:o.index(player)])] for o in orders]
        assert len(orders) * sum(w * v for w, v in zip(row, values)) == sum(gains)


# --- prefixes -----------------------------------------------------------------------------

def brute_trie(conversations):
    members, children = defaultdict(list), Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest())
                   for node, convs in members.items())


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_TOGETHER", 3)
    rng = random.Random(5)
    # Made-up chat turns, some without a role or text.
    say = lambda n: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "grüß dich", "hi hi"])) for _ in range(n)]
    stems = [say(n) for n in (0, 1, 3, 8, 9, 20)]
    conversations = {i: rng.choice(stems) + say(rng.choice([0, 0, 0, 1, 2, 8, 17])) for i in range(70)}
    conversations |= {i: stems[3] for i in range(100, 130)}
    rows = [(c, None if t == 0 else t, role or None, text or None, 0) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)] + [(None, 1, "user", "hi", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, block int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5, None]], "conv_id long")
    assert Counter(map(tuple, prefix_trie.prefix_trie(turns, ids).collect())) == brute_trie(conversations)
    spoken = {c: turns for c, turns in conversations.items() if turns}
    assert Counter(map(tuple, prefix_trie.prefix_trie(turns).collect())) == brute_trie(spoken)
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0
    assert [r.n_convs for r in prefix_trie.prefix_trie(turns.where("false"), ids).collect()] == [len(conversations)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_totals_of_a_large_group(spark, partitions):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "a", "a", "b"]), i, rng.randrange(9)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "g string, i int, v int").repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.i: r.s for r in running_totals(frame, "g", [frame.i.asc()], {"s": frame.v}).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sums = Counter()
    for g, i, v in rows:
        sums[g] += v
        assert found[i] == sums[g]
