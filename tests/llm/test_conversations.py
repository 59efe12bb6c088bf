import hashlib
import random
import re
from functools import lru_cache

import pytest

from firmgraph.llm import conversations

BLANK = " \t\n\x0b\x0c\r"
INF = float("inf")


def plain_repair(rows):
    """Every edit script by recursion: the cheapest, and of those the first in ASCII order."""
    faults, seen = [], set()
    for role, text in rows:
        core = text.rstrip(BLANK)
        faults.append("b" if not core else "d" if (role, text) in seen else "t" if core[-1] not in ".!?" else "-")
        seen.add((role, text))
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    @lru_cache(maxsize=None)
    def best(i, last, inserts):
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, ""))
        if inserts < 3:
            options += [(2 + c, "I" + e) for r in "ua" if (last, r) in follows for c, e in [best(i, r, inserts + 1)]]
        if i < len(rows):
            c, e = best(i + 1, last, 0)
            options.append((3 + c, "D" + e))
            if faults[i] not in "bd":
                extra = faults[i] == "t"
                for letter, cost, roles in (("K", 0, rows[i][0][:1]), ("R", 2, "ua")):
                    for r in roles:
                        if (last, r) in follows:
                            c, e = best(i + 1, r, 0)
                            options.append((cost + extra + c, letter + e))
        return min(options, default=(INF, ""))

    cost, edits = best(0, "", 0)
    out, i = [], 0
    for letter in edits:
        due = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if letter == "I":
            out.append((due, ""))
            continue
        if letter != "D":
            out.append((due if letter == "R" else rows[i][0], rows[i][1]))
        i += 1
    roles = "".join(r[:1] for r, _ in out)
    assert re.fullmatch("(s?(ua)+)?", roles)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"), "illegal": illegal,
            "cost": cost, "audit": edits,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}


def _made_up_conversations(n, longest, seed):
    """Invented chats with many faults, some of them with repeated or missing turn numbers."""
    rng = random.Random(seed)
    for conv in range(n):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "system", "tool", None] if turn else ["system", "user", "assistant"])
            text = rng.choice(["Yes.", "No", "", " \n", "Why?", None, "Good!\n", "é", f"{turn}."])
            yield conv, None if rng.random() < 0.05 else turn + (rng.random() < 0.1), role, text


@pytest.mark.parametrize("bits", [16, 1])
def test_report_equals_all_edit_scripts(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)  # 1: segments of two turns at most
    rows = list(_made_up_conversations(150, 9, seed=bits)) + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r.asDict() for r in conversations.repair_report(turns).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv, row in got.items():
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        want = plain_repair([r[1:] for r in own])
        numbers = {t for t, _, _ in own if t is not None}
        want |= {"conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0}
        assert row == want, own


def test_segments_join_to_the_whole():
    rng = random.Random(5)
    for _ in range(300):
        turns = [(rng.choice("sua-"), rng.choice("--tbd")) for _ in range(rng.randint(2, 14))]
        cut = sorted({0, len(turns), *(rng.randrange(len(turns)) for _ in range(3))})
        parts = [turns[a:b] for a, b in zip(cut, cut[1:])]
        strings = [("".join(i for i, _ in p), "".join(f for _, f in p)) for p in parts]
        cost, states = conversations.join_segments([conversations.segment_costs(*s) for s in strings])
        edits = "".join(conversations.segment_edits(*s, a, b) for s, a, b in zip(strings, states, states[1:]))
        whole = ("".join(i for i, _ in turns), "".join(f for _, f in turns))
        total, ends = conversations.join_segments([conversations.segment_costs(*whole)])
        assert (cost, edits) == (total, conversations.segment_edits(*whole, *ends))


def test_repaired_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", ""), (1, 2, "user", "Well")],
                                  "conv_id long, turn long, role string, text string")
    out = conversations.repaired_turns(turns, conversations.audit(turns)).collect()
    assert [tuple(r) for r in out] == [(1, "K", "user", "Hi."), (1, "D", "user", ""), (1, "R", "assistant", "Well")]
    assert conversations.repair_report(turns.limit(0)).count() == 0
