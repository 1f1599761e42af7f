"""Prefix tries and conversation repairs against plain searches. All turns are made up for the tests."""

import hashlib
import random
from itertools import product

import pytest

from kestrel.llm import prefix_trie as tries
from kestrel.llm.conversation_repair import cheapest_repair, repair_conversations
from kestrel.llm.ordered_digests import joined_sha256

TURNS = "conv_id long, turn int, role string, text string, node int, fault string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS).repartition(3)


def sequences(rows, fill):
    """Each conversation's turns in order, as the operators define it."""
    out = {}
    known = [(c, t, fill if r is None else r, fill if x is None else x) for c, t, r, x in rows if c is not None]
    for c, t, r, x in sorted(known, key=lambda k: (k[0], k[1] is not None, k[1] or 0, k[2], k[3])):
        out.setdefault(c, []).append((t, r, x))
    return out


def plain_trie(paths):
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = lambda n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(map(childless, below)), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("shard", [2, 5, 2048])
def test_prefix_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(tries, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(5)
    rows = [(c, t, ["user", "assistant"][t % 2], rng.choice(["hí", "ok", "why?"][:1 + t]))
            for c in range(40) for t in range(rng.randint(1, 5))]
    rows += [(50, None, None, None), (50, 0, "user", "hí"), (51, 0, "user", "hí"), (51, 0, "user", "hí"), (None, 0, "user", "hí"),
             *((60, t, "user", "long") for t in range(300))]
    silent = spark.createDataFrame([(7,), (70,), (70,), (71,), (None,)], "conv_id long")
    paths = {c: tuple((r, x) for _, r, x in turns) for c, turns in sequences(rows, "").items()} | {70: (), 71: ()}
    got = tries.prefix_trie(table(spark, rows), silent).collect()
    assert len({r["node"] for r in got}) == len(got)
    assert {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                        r["saved_bytes"], r["ends_sha256"]) for r in got} == plain_trie(paths)


def test_no_conversations(spark):
    assert tries.prefix_trie(table(spark, [(1, 0, "user", "x")]).limit(0)).count() == 0
    report, turns = repair_conversations(table(spark, [(1, 0, "user", "x")]).limit(0))
    assert report.count() == turns.count() == 0


def plain_repair(turns: str):
    """Least (cost, edits) from the end backwards, with whole edit lists compared."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    settle = lambda best: [best.update({s: min(best[s], (best[n][0] + 3, "I" + best[n][1])) for s, n in following.items()}) for _ in range(4)]
    never = (10**9, "")
    best = {"": (0, ""), "a": (0, ""), "s": never, "u": never}
    settle(best)
    for turn in reversed(turns):
        extra = 3 if turn.isupper() else 0
        here = {}
        for state, speaker in following.items():
            options = [(best[state][0] + 4, "D" + best[state][1])]
            if turn != "x":
                options.append((best[speaker][0] + 3 + extra, "R" + best[speaker][1]))
                if turn.lower() == speaker or turn.lower() == "s" and not state:
                    to = turn.lower()
                    options.append((best[to][0] + extra, "K" + best[to][1]))
            here[state] = min(options)
        settle(here)
        best = here
    return best[""]


def test_cheapest_repair_of_every_short_conversation():
    for n in range(6):
        for turns in product("suaoUAx" if n == 5 else "suaoSUAOx", repeat=n):
            assert cheapest_repair("".join(turns)) == plain_repair("".join(turns))


def test_cheapest_repair_of_a_long_conversation():
    turns = "".join(random.Random(2).choices("uaUAsox", weights=[9, 9, 1, 1, 1, 1, 2], k=20_000))
    cost, audit = cheapest_repair(turns)
    assert cost == plain_cost(turns) and sum(e != "I" for e in audit) == len(turns)


def plain_cost(turns: str) -> int:
    best = {"": 0}
    relax = {"": "u", "s": "u", "u": "a", "a": "u"}

    def insertions(best):
        for _ in range(3):
            for s in list(best):
                best[relax[s]] = min(best.get(relax[s], 10**9), best[s] + 3)
        return best

    for turn in turns:
        best, after = insertions(best), {}
        for s, cost in best.items():
            extra = 3 if turn.isupper() else 0
            moves = [(s, 4)] + ([(relax[s], 3 + extra)] if turn != "x" else [])
            moves += [(turn.lower(), extra)] if turn.lower() == relax[s] or turn.lower() == "s" and not s else []
            for to, more in moves:
                after[to] = min(after.get(to, 10**9), cost + more)
        best = after
    best = insertions(best)
    return min(best[s] for s in ("", "a") if s in best)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes. \n"),
        (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 5, "assistant", "cut off"), (2, 6, "assistant", " \t"),
        (3, None, None, "No role."), (3, 2, "user", None), (4, 0, "user", " "), (None, 1, "user", "Lost."),
    ]
    report, turns = repair_conversations(table(spark, rows), spark.createDataFrame([(9,), (1,)], "conv_id long").union(
        spark.createDataFrame([(2,), (3,), (4,)], "conv_id long")))
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "KDKD"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 1, 0, 4, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    texts = {}
    for r in turns.orderBy("conv_id", "position").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert texts == {1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes. \n")],
                     2: [("user", "One."), ("assistant", "cut off")]}


def test_joined_digests(spark):
    rows = [("a", 2, "y"), ("a", 1, "x"), ("b", 1, None), ("a", 3, ""), (None, 1, "z")]
    got = dict(joined_sha256(spark.createDataFrame(rows, "k string, o int, t string"), "k", ["o"], "t", "\n").collect())
    assert got == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {"a": "x\ny\n", "b": "", None: "z"}.items()}
