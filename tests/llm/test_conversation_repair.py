import hashlib
import random
import re

from tallyflow.llm import conversation_repair
from tallyflow.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """All edits by brute force: cost, letters and lines of the best repair of (role, text, must_go, cut) rows."""
    found = []
    limit = 4 * len(rows)
    todo = [(0, "", (), "", 0)]
    while todo:
        at, letters, lines, roles, cost = todo.pop()
        if cost > limit:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters, lines))
        role = "assistant" if roles.endswith("u") else "user"
        options = [("I", 0, role, "", 3)]
        if at < len(rows):
            old, text, must_go, cut = rows[at]
            options.append(("D", 1, None, None, 4))
            if not must_go:
                options += [("K", 1, old, text, 3 * cut), ("R", 1, "user", text, 3 + 3 * cut),
                            ("R", 1, "assistant", text, 3 + 3 * cut)]
        for letter, used, new, text, more in options:
            now = roles if new is None else roles + (new[:1] or "-")
            if re.fullmatch("s?(ua)*u?", now):
                todo.append((at + used, letters + letter, lines if new is None else (*lines, f"{new}:{text}"), now,
                             cost + more))
    return min(found)


def expected(turns):
    convs = {}
    for conv, turn, role, text, _ in turns:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or " " if role is None else role,
                                           " " if text is None else text))
    out = {}
    for conv, rows in convs.items():
        rows.sort()
        seen, faults, marked = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
        for _, _, role, text in rows:
            bare = text.strip(SPACE)
            fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                     else "truncated" if bare[-1] not in ".!?" else None)
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {t for known, t, _, _ in rows if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, letters, lines = cheapest(marked)
        out[conv] = (gaps, *faults.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def repaired(spark, turns):
    found = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(found.turns).collect()}
    none_left = hashlib.sha256().hexdigest()
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, none_left)) for r in found.report.collect()}


def made_up_turns(seed, conversations=40):
    """Chat turns made up for this test, with every fault."""
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        turn = rng.choice([0, 0, 5])
        for _ in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No!", "Why?\n", "and so", "", " \t", None, "é…"]), "x"))
            turn += rng.choice([1, 1, 1, 2])
        if rng.random() < 0.2:
            rows += [rows[-1]] * rng.randint(1, 2)
    return rows


def test_repairs_equal_a_search_of_all_edits(spark):
    rows = made_up_turns(1) + [(None, 1, "user", "Hello there.", None), (None, None, "system", "Be kind.", None)]
    assert repaired(spark, rows) == expected(rows)


def test_blocks_of_a_long_conversation_meet(spark, monkeypatch):
    rows = made_up_turns(2, 20)
    monkeypatch.setattr(conversation_repair, "BLOCK", 2)
    assert repaired(spark, rows) == expected(rows)


def test_checkpoints_give_the_same_edits_as_a_full_table():
    rng = random.Random(3)
    codes = [rng.choice([0, 1, 1, 2, 2, 3, 5, 9, 10]) for _ in range(3000)]
    letters, state = conversation_repair._walk(codes, conversation_repair.END, 0)
    vectors = [conversation_repair.END]
    for code in reversed(codes):
        vectors.append(conversation_repair._before(code, vectors[-1]))
    vectors.reverse()
    now, plain = 0, []
    for code, after in zip(codes, vectors[1:]):
        edits, now = conversation_repair._edits(code, after, now)
        plain.append(edits)
    assert (letters, state) == (plain, now)


def test_empty_table(spark):
    assert repaired(spark, []) == {}
