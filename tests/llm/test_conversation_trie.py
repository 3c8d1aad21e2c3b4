import hashlib
import random

import pytest

from auditlake.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``, each worked out from all conversations."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {path: [p for p in members if len(p) == len(path) + 1 and p[: len(path)] == path] for path in members}
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        out.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
            sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, path string, depth int").repartition(3)


def nodes(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("shard", [5, 2_000])
def test_matches_a_trie_built_by_hand(spark, monkeypatch, shard):
    # Made-up turns from a few texts, so that many openings are shared, across ranges too.
    monkeypatch.setattr(trie, "ID_RANGE", 10)
    draw = random.Random(3)
    texts = ["", "hi", "hello", "ä😀b", "long " * 300]
    made = {k * 3: [(draw.choice(["user", "bot"]), draw.choice(texts[: 2 + k % 4])) for _ in range(draw.randint(1, 5))] for k in range(90)}
    made |= {k: made[0] for k in range(1000, 1040)} | {7: [("user", "hi")] * 60}
    rows = [(conv, k, *turn) for conv, turns in made.items() for k, turn in enumerate(turns)]
    assert nodes(trie.conversation_trie(trie.encode_turns(table(spark, rows)), shard)) == expected(made)


def test_turn_order_nulls_and_repeated_rows(spark):
    # Made-up turns: null numbers come first, repeated numbers follow role and text, nulls are empty.
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "z"), (1, 2, "a", "y"), (1, 2, "a", "y"), (None, 1, "a", "y"), (2, 5, "", "")]
    made = {1: [("", ""), ("a", "y"), ("a", "y"), ("a", "z"), ("b", "x")], 2: [("", "")]}
    assert nodes(trie.conversation_trie(trie.encode_turns(table(spark, rows)))) == expected(made)


def test_conversations_without_turns_and_empty_table(spark):
    none = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<string>")
    assert nodes(trie.conversation_trie(none)) == expected({5: [], 3: []})
    assert nodes(trie.conversation_trie(trie.encode_turns(table(spark, [])))) == []


def test_role_and_text_are_told_apart(spark):
    turns = trie.encode_turns(table(spark, [(1, 0, "a", "bc"), (2, 0, "ab", "c"), (3, 0, "a", "bc")])).collect()
    ids = {r.conv_id: r.turns for r in turns}
    assert ids[1] == ids[3] != ids[2]


def test_sorted_input_gives_a_balanced_tree():
    tree = trie.SearchTree()
    for k in trie.medians(1023):
        tree.insert([k])
    depth = {tree.down[0]: 1}
    for at in sorted(range(1, len(tree.value))):
        for side in (tree.low[at], tree.high[at]):
            if side:
                depth[side] = depth[at] + 1
    assert max(depth.values()) == 10
