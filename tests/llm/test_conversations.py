"""Repair and trie of conversations, and the exact similarity join, against plain computations over small rows."""

import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from litmine.llm import conversation_repair, prefix_trie, queries, shingle_join

TURNS = "conv_id long, turn long, role string, text string, position string, fault long"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def turns(spark, rows):
    """Rows of (conv_id, turn, role, text) with further columns whose names clash with those that jobs add."""
    return spark.createDataFrame([(*r, "x", 7) for r in rows], TURNS)


def made_up_rows(seed, conversations=25, longest=9):
    """Short chat turns made up for the test: many repeat, some are empty, cut off or without a role."""
    rng = random.Random(seed)
    rows = [(1000, None, None, None), (1001, 0, "system", "Hi."), (None, 0, "user", "No one's turn.")]
    for c in range(conversations):
        for t in range(rng.randint(1, longest)):
            rows.append((c, rng.choice([None, t, t]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
                         rng.choice(["Yes.", "No!", "Why?", "Tell me.", "Go on.", "and then", " \t", "", None, "ü" * 9 + ".", f"{t}."])))
    return rows


def by_conversation(rows):
    found = {}
    for c, t, r, x in rows:
        if c is not None:
            found.setdefault(c, []).append((t is not None, t or 0, r or "", x or ""))
    return {c: [(r, x) for _, _, r, x in sorted(v)] for c, v in found.items()}


def faults_of(rows):
    found = []
    for k, (role, text) in enumerate(rows):
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in rows[:k] else "truncated" if end not in ".!?" else None)
    return found


def cheapest(rows):
    """(cost, audit, lines) of the best of all edit sequences, found by widening a search from the start."""
    faults, states = faults_of(rows), {"": (0, "", ())}

    def inserted(states):
        for _ in range(3):
            for s, (cost, audit, lines) in list(states.items()):
                to, role = NEXT[s], "user" if NEXT[s] == "u" else "assistant"
                states[to] = min(states.get(to, (10**9,)), (cost + 5, audit + "I", (*lines, f"{role}:")))
        return states

    for (role, text), fault in zip(rows, faults, strict=True):
        following = {}
        for s, (cost, audit, lines) in inserted(states).items():
            ways = [(s, cost + 2, "D", ())]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                if role[:1] and role[:1] in {"": "su"}.get(s, NEXT[s]):
                    ways.append((role[0], cost, "K", (f"{role}:{text}",)))
                ways.append((NEXT[s], cost + 1, "R", (("user:" if NEXT[s] == "u" else "assistant:") + text,)))
            for to, c, letter, more in ways:
                following[to] = min(following.get(to, (10**9,)), (c, audit + letter, lines + more))
        states = following
    return min(v for s, v in inserted(states).items() if s in ("", "a"))


def test_repair_is_the_cheapest(spark):
    rows = made_up_rows(1)
    want = {c: (faults_of(v), cheapest(v)) for c, v in by_conversation(rows).items()}
    for stretch in (1, 256):
        edits, costs = conversation_repair.repaired_conversations(turns(spark, rows), shortest_stretch=stretch)
        got = {}
        lines = conversation_repair.repaired_turns(F.col("edits"), F.col("role"), F.col("text"))
        for r in edits.select("*", lines.alias("lines")).orderBy("conv_id", "position").collect():
            fault, script, out = got.setdefault(r.conv_id, ([], [], []))
            fault.append(r.fault)
            script.append(r.edits)
            out += [f"{t.role}:{t.text}" for t in r.lines]
        costs = {r.conv_id: r.cost for r in costs.collect()}
        got = {c: (f, (costs[c], re.sub("[ua]", "I", re.sub("[UA]", "R", "".join(s))), tuple(o))) for c, (f, s, o) in got.items()}
        assert got == want


def test_long_conversation_and_none(spark):
    rows = [(1, k, "user" if k % 3 else "assistant", f"{k}.") for k in range(3_000)]
    edits, costs = conversation_repair.repaired_conversations(turns(spark, rows), shortest_stretch=10)
    assert costs.first().cost == cheapest(by_conversation(rows)[1])[0] and edits.count() == 3_000
    none = queries.conversation_repairs(turns(spark, []), turns(spark, rows[:1])).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in none] == [(1, 0, 0, 0, 0, 0, 0, "", empty)]
    assert not queries.conversation_repairs(turns(spark, []), turns(spark, [])).collect()


def trie_of(rows, conversations):
    begun = {c: by_conversation(rows).get(c, []) for c in conversations}
    members, below = {}, {}
    for c in sorted(begun):
        for d in range(len(begun[c]) + 1):
            members.setdefault(tuple(begun[c][:d]), []).append(c)
    for node in sorted(members, key=len, reverse=True):
        ids, children = members[node], [below[n] for n in members if n[:-1] == node and n]
        saved = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in ids if len(begun[c]) == len(node))
        below[node] = (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children),
                       sum(c[5] for c in children) or 1, saved + sum(c[6] for c in children), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(below.values(), key=str)


def test_trie_totals(spark, monkeypatch):
    rows = [(c, t, r and r[:4], x and x[:3]) for c, t, r, x in made_up_rows(2, 60, 6)]
    rows += [(c, t, "user", "Same start.") for c in range(200, 240) for t in range(3)]
    ids = sorted({r[0] for r in rows if r[0] is not None} | {5_000})
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    for shard_rows, stretch in ((200_000, 1_000), (10, 2)):
        monkeypatch.setattr(prefix_trie, "_STRETCH", stretch)
        nodes, ends = prefix_trie.prefix_trie(turns(spark, rows), known, shard_rows=shard_rows)
        digests = prefix_trie.ending_digests(ends)
        got = nodes.join(digests, ["depth", "key_a", "key_b"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
            F.coalesce("sha256", F.sha2(F.lit(""), 256))).collect()
        assert sorted(map(tuple, got), key=str) == trie_of(rows, ids)
    assert not queries.conversation_prefixes(turns(spark, []), turns(spark, [])).collect()


def test_queue_keeps_its_order_on_disk():
    rng, queue, waiting = random.Random(3), prefix_trie.SpillingQueue(held=5), []
    for step in itertools.count():
        if step < 400 and rng.random() < 0.7:
            item = (step // 10 + 50 + rng.randrange(9), rng.randrange(5))
            if waiting and item < min(waiting):
                continue
            waiting.append(item)
            queue.push(item)
        elif waiting:
            assert queue.first() == min(waiting)
            waiting.remove(queue.pop())
        elif step >= 400:
            break
    assert queue.first() is None


def test_similar_texts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_PAGE", 4)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    bases = [rng.choices(words, k=k) for k in (8, 40, 70, 300)]
    common = rng.choices(words, k=45)
    rows = [(None, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE\ttwo"), (4, "ONE\ttwo"), (None, "one two"), (5, "é " * 9_000), (6, "x" * 30_000)]
    for i in range(10, 150):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, len(text) // 25 + 1)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text if i % 5 else common + text[:rng.randint(5, 30)])))
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    while any(group[i] != group[j] for i, j in linked):
        for i, j in linked:
            group[i] = group[j] = min(group[i], group[j])
    first = {}
    for (i, _), g in zip(rows, group, strict=True):
        first[g] = min(first.get(g) or 10**9, i or 10**9)
    want = [(i, len(s), None if first[g] == 10**9 else first[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, set_id long, component string")
    assert sorted(map(tuple, shingle_join.similar_texts(docs).collect()), key=str) == sorted(want, key=str)
    assert not shingle_join.similar_texts(docs.limit(0)).collect()


def test_similar_sets_that_meet_often_are_passed_on_once():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**64, 200, np.uint64)
    sets = [np.unique(np.append(common, rng.integers(0, 2**64, 15, np.uint64))) for _ in range(6)]
    band = shingle_join.size_band(215, 80)
    page = {"set_id": list(range(6)), "n": [len(s) for s in sets], "component": list(range(6)),
            "bits": [shingle_join.parity_bitmap(s, band, 80) for s in sets], "head": [shingle_join.first_shingles(s) for s in sets]}
    found = [tuple(p) for m in np.sort(common)[:60].view(np.int64) for p in shingle_join.tile_pairs(page, page, 80, int(m)).tolist()]
    assert sorted(found) == [(a, b) for a in range(6) for b in range(a + 1, 6)]
