"""The conversation trie on turns made up here, against a plain walk over all beginnings."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from sandlake.llm import turn_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, from the conversations' turns in order."""
    members = collections.defaultdict(list)
    for name, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, names in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(names) - 1) * words
    return {(names[0], len(path), members[path[:-1]][0] if path else None, len(names), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(str(n) for n in names if len(conversations[n]) == len(path)).encode()).hexdigest())
            for path, names in members.items()}


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.select(*COLUMNS).collect()]
    assert len(found) == len(set(found))
    return set(found)


def made(spark, conversations):
    turns = [(name, at, role, text) for name, own in conversations.items() for at, (role, text) in enumerate(own)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4), ids


@pytest.fixture
def small_shards(monkeypatch):
    """Shards of few conversations, so that beginnings lie in several."""
    def run(batches, walk=turn_trie.walk_shards):
        turn_trie.SHARD_CONVERSATIONS = 7
        yield from walk(batches)

    monkeypatch.setattr(turn_trie, "walk_shards", run)


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_a_plain_walk(spark, small_shards, seed):
    # Turns made up for the test: few different ones, so that many beginnings are shared.
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "assistant", ""]), " ".join(rng.choices(["ka", "lo", "\x0bmi", "é"], k=rng.randrange(3)))) for _ in range(6)]
    conversations = {rng.randrange(-50, 500): rng.choices(turns, k=rng.randrange(6)) for _ in range(120)}
    conversations |= {600 + i: turns[:3] for i in range(40)} | {700: turns * 60}
    assert rows(turn_trie.trie_report(*made(spark, conversations))) == plain_trie(conversations)


def test_odd_turns(spark):
    # Made up for the test: null and repeated turns, a null id, and columns that the trie does not know.
    odd = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "b"), (2, 9, "user", ""), (None, 0, "user", "x")]
    turns = spark.createDataFrame([(*r, "extra", 1) for r in odd], "conv_id long, turn long, role string, text string, node string, N_convs int")
    want = plain_trie({1: [("", "b"), ("user", ""), ("user", "")], 2: [("", "b"), ("user", "")]})
    assert rows(turn_trie.trie_report(turns)) == want
    assert turn_trie.trie_report(turns.where("false")).count() == 0


def test_subtrees_share_a_long_text(spark):
    conversations = {i: [("user", "ka " * 200_000), ("user", str(i % 2))] for i in range(4)}
    assert rows(turn_trie.trie_report(*made(spark, conversations))) == plain_trie(conversations)
