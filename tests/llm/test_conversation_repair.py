import hashlib
import random
from functools import cache

import pytest

from castellan.llm import conversation_repair

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING, first INT"


def expected(turns):
    """The report of one conversation, by trying all edits; ``turns`` are in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        told = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else "")
        seen.add((role, text))
    turn_of = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, state, inserted):
        """Cost, edits and new roles from turn ``at`` on, after a speaker with initial ``state``."""
        options = []
        if at == len(turns) and state in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:
            cost, edits, roles = best(at, turn_of[state], inserted + 1)
            options.append((cost + 2, "I" + edits, (turn_of[state], *roles)))
        if at < len(turns):
            cost, edits, roles = best(at + 1, state, 0)
            options.append((cost + 3, "D" + edits, (None, *roles)))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                speaker = turns[at][1][:1]
                if speaker == turn_of[state] or (state, speaker) == ("", "s"):
                    cost, edits, roles = best(at + 1, speaker, 0)
                    options.append((cost + more, "K" + edits, ("", *roles)))
                cost, edits, roles = best(at + 1, turn_of[state], 0)
                options.append((cost + 2 + more, "R" + edits, (turn_of[state], *roles)))
        return min(options, default=(10**9, "", ()))

    cost, edits, roles = best(0, "", 0)
    names, rest, lines = {"u": "user", "a": "assistant"}, iter(turns), []
    for edit, role in zip(edits, roles):
        _, old, text = next(rest) if edit != "I" else (None, None, "")
        if edit != "D":
            lines.append(f"{names.get(role, old)}:{text}")
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations of random speakers, with blank, repeated and unfinished turns."""
    rng = random.Random(11)
    out = {}
    for k in range(150):
        turns, turn = [], 0
        for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40])):
            turn += rng.choice([1, 1, 2])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["", " \n", "yes.", "no", f"what {turn}?", f"I say {turn}!  ", f"well {turn}", f"so {turn}."])
            turns.append((turn, role, text))
        out[k] = turns
    return out | {500: [(None, "user", "hi."), (3, "assistant", "ho.")], 501: [(None, "system", "one.")]}


@pytest.mark.parametrize("block_turns", [4096, 3])
def test_repairs_match_trying_all_edits(spark, conversations, block_turns):
    rows = [(k, *turn, "x", 1) for k, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost.", "x", 1)], SCHEMA).repartition(3)
    report = conversation_repair.repair_report(conversation_repair.repair_conversations(turns, block_turns)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in report} == {k: expected(t) for k, t in conversations.items()}
    none = conversation_repair.repair_conversations(turns.limit(0))
    assert none.count() == 0 and conversation_repair.repair_report(none).count() == 0


def test_null_roles_and_texts_count_as_empty(spark):
    rows = [(1, 0, None, None), (1, 0, "user", "hi."), (1, 0, "user", "hi."), (1, 1, None, "ho.")]
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))
    assert [(r.edit, r.role, r.text, r.fault) for r in found.orderBy("step").collect()] == [
        ("D", "", "", "blank"),
        ("K", "user", "hi.", None),
        ("D", "user", "hi.", "duplicate"),
        ("R", "assistant", "ho.", None),
    ]
