"""The trie of conversation beginnings against one built in plain Python from made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from fleetspark.llm.jobs import conversation_prefixes


def plain_trie(walks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in walks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda top: [n for n in members if n[: len(top)] == top]
    out = set()
    for node, convs in members.items():
        inside, ends = below(node), sorted(c for c in convs if len(walks[c]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in inside), sum(len(below(n)) == 1 for n in inside),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in inside if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def test_trie_equals_plain_python(spark):
    rng = random.Random(8)
    turns = [("user", "hi"), ("assistant", "hello ü"), ("user", ""), ("", "hi"), ("us", "erhi")]
    rows, walks = [], {}
    for c in range(120):
        walks[c] = [rng.choice(turns[: rng.choice([1, 2, 5])]) for _ in range(rng.randint(1, 6))]
        # Null roles and texts are empty; the first turn may have no number.
        rows += [(c, None if i == 0 else i * 3, r or None, t or None, 1, "x") for i, (r, t) in enumerate(walks[c])]
    walks |= {c: walks[7] for c in range(120, 400)} | {400: []}
    rows += [(c, *r[1:]) for c in range(120, 400) for r in rows if r[0] == 7]
    rows.append((None, 1, "user", "of no conversation", 1, "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string").repartition(3)
    ids = spark.createDataFrame([(400,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in conversation_prefixes(table, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(walks)


def test_tables_without_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_prefixes(table).count() == 0
    silent = conversation_prefixes(table, spark.createDataFrame([(5,), (4,)], "conv_id long"))
    assert [tuple(r) for r in silent.collect()] == list(plain_trie({4: [], 5: []}))


def test_tied_turns_and_a_long_conversation(spark):
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "b", "x")] + [(3, i, "user", "long") for i in range(5000)]
    got = conversation_prefixes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert got.where("n_convs = 2").count() == 2
    assert got.agg({"depth": "max"}).first()[0] == 5000
