import random
from hashlib import sha256

import pytest

from siftwork.llm import prefixes


def brute_trie(turns, ids):
    """Every node from plain prefixes. ``turns`` are (conv_id, turn, role, text)."""
    said = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members.setdefault(tuple(said[c][:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if all(len(said[c]) == len(n) for c in members[n])]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(node))
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                  len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, turns, ids=(), **options):
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    found = [tuple(r) for r in prefixes.prefix_trie(rows, listed, **options).collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("queue_rows", [2, 1000])
def test_trie_equals_brute_force(spark, queue_rows):
    draw = random.Random(3)
    turns = []
    for c in [*range(-9, 60), 5000, 9000, 10**12]:
        for t in range(draw.choice([1, 2, 3, 6, 9])):
            turns.append((c, draw.choice([None, t]) if c % 7 == 0 else t, draw.choice(["user", "user", None]),
                          draw.choice(["ja", "né", "", None])))
    ids = [*range(-12, 3), 77]  # some of them have no turns
    assert trie(spark, turns, ids, queue_rows=queue_rows) == brute_trie(turns, ids)


def test_copies_repeated_turns_and_missing_ids(spark):
    same = [(c, t, "user", "hello") for c in range(300) for t in (1, 1, 2)]
    assert trie(spark, same + [(None, 1, "user", "lost")]) == brute_trie(same, [])
    assert trie(spark, [(None, 1, "user", "lost")]) == set()
    assert trie(spark, [(None, 1, "user", "lost")], [4]) == brute_trie([], [4])


def test_queue_returns_rows_in_order_after_spilling():
    queue, rows = prefixes.SpillingQueue(3), [(draw % 7, draw) for draw in range(40)]
    for row in rows[::-1]:
        queue.push(row)
    assert list(queue.pop_upto((3,))) == sorted(r for r in rows if r[0] <= 3)
    queue.push((9, 9))
    assert list(queue.pop_upto((9,))) == sorted(r for r in rows if r[0] > 3) + [(9, 9)]
