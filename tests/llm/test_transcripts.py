import itertools
import random

import numpy as np

from castellan.llm import transcripts

STYLES = [("System: ", "User: ", "Assistant: "), ("### Instructions: ", "### Human: ", "### AI: "), ("[system] ", "[user]: ", "[bot]: ")]


def made_up_chat(rng):
    """A made-up chat, its true states and turns. Some answers lack their marker."""
    style, lines, states, turns = rng.choice(STYLES), [], [], []
    order = ([0] if rng.random() < 0.4 else []) + [1, 2] * rng.randint(1, 4)
    for role in order:
        words = rng.randint(3, 8) if role == 1 else rng.randint(20, 40)
        body = [" ".join("word" for _ in range(words)) + ("?" if role == 1 else ".") for _ in range(1 if role == 1 else rng.randint(1, 3))]
        marker = "" if role == 2 and rng.random() < 0.3 else style[role]
        lines += [marker + body[0], *body[1:]]
        states += [2 * role, *[2 * role + 1] * (len(body) - 1)]
        turns.append((transcripts.ROLES[role], "\n".join(body)))
    return "\n".join(lines), states, turns


def test_roles_are_recovered(spark):
    rng = random.Random(4)
    chats = [made_up_chat(rng) for _ in range(400)]
    model = transcripts.fit(spark.createDataFrame([(t, s) for t, s, _ in chats[:200]], "text STRING, states ARRAY<BIGINT>"))
    raw = spark.createDataFrame([(k, t, "x") for k, (t, _, _) in enumerate(chats[200:])], "conv_id BIGINT, text STRING, roles STRING")
    rows = {r.conv_id: r for r in transcripts.format_transcripts(raw, model).collect()}
    right = sum(rows[k].chat == transcripts.render(turns) for k, (_, _, turns) in enumerate(chats[200:]))
    assert len(rows) == 200 and right >= 190
    assert all(len(r.roles) == r.n_turns for r in rows.values())


def test_odd_transcripts(spark):
    texts = [None, "", " \n\t\n", "User: hi", "hi\n" * 20_000, "User: hi"]
    raw = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "conv_id BIGINT, text STRING")
    untrained = transcripts.fit(spark.createDataFrame([("a\nb", [0])], "text STRING, states ARRAY<BIGINT>"))
    rows = {r.conv_id: r for r in transcripts.format_transcripts(raw, untrained).collect()}
    assert [rows[k].n_turns for k in range(3)] == [0, 0, 0] and rows[0].chat == ""
    assert rows[3].chat == rows[5].chat and "hi" in rows[3].chat and "User" not in rows[3].chat
    assert rows[4].chat.count("hi") == 20_000
    assert transcripts.format_transcripts(raw.limit(0), untrained).count() == 0


def test_decoding_finds_the_most_likely_path():
    states = 2 * len(transcripts.ROLES)
    normal = np.random.default_rng(1).standard_normal
    model = transcripts.RoleModel(normal(states), normal((states, states)), tuple(normal((states, n)) for n in transcripts.FEATURE_SIZES))
    lines = ["User: a?", "b", "", "Bot: c."]
    seen = [sum(t[:, v] for t, v in zip(model.emit, row)) for row in transcripts.features(lines)]

    def score(path):
        return model.start[path[0]] + sum(seen[k][s] for k, s in enumerate(path)) + sum(model.step[a, b] for a, b in zip(path, path[1:]))

    best = max(itertools.product(range(states), repeat=len(lines)), key=score)
    assert tuple(model.decode(lines)) == best
