"""Repairs against a search over all edits in plain Python."""

import random
from functools import lru_cache
from hashlib import sha256

from tillroll.llm.conversations import digests, examine, repair

SPACE = " \t\n\v\f\r"


def expected(rows):
    """The report of one conversation, and its repaired turns."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", sha256((r[2] or "").encode()).digest()))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        faults.append("b" if not text.strip(SPACE) else "d" if (role, text) in seen else "" if text.rstrip(SPACE)[-1] in ".!?" else "t")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, roles, inserted=0):
        """The least cost and audit from turn i on, and the repaired turns."""
        options = []
        if i == len(rows) and roles in ("", "a"):
            options.append((0, "", ()))
        following = {"": ["u", "s"], "s": ["u"], "u": ["a"], "a": ["u"]}[roles]
        if i < len(rows):
            cost, audit, kept = best(i + 1, roles)
            options.append((3 + cost, "D" + audit, kept))
            if faults[i] not in ("b", "d"):
                _, role, text = rows[i]
                flaw = int(faults[i] == "t")
                if role[:1] in following:
                    cost, audit, kept = best(i + 1, role[:1])
                    options.append((flaw + cost, "K" + audit, ((role, text), *kept)))
                cost, audit, kept = best(i + 1, following[0])
                options.append((2 + flaw + cost, "R" + audit, (({"u": "user", "a": "assistant"}[following[0]], text), *kept)))
        if inserted < 3:
            cost, audit, kept = best(i, following[0], inserted + 1)
            options.append((2 + cost, "I" + audit, (({"u": "user", "a": "assistant"}[following[0]], ""), *kept)))
        return min(options) if options else (10**9, "", ())

    cost, audit, kept = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in "bdt"), illegal, cost, audit), kept


def made_up():
    """Invented chat turns in all kinds of disorder."""
    rng = random.Random(4)
    chats = {}
    for i in range(300):
        chats[i] = [(rng.choice([None, *range(8)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(["Hello.", "hello", "Why?\n ", "é!", "", " \t", None, f"{i}."])) for _ in range(rng.randint(1, 7))]
    chats[None] = [(0, "user", "no id."), (1, "assistant", "fine.")]
    chats[-1] = [(t, ("user", "assistant")[t % 2], f"turn {t}.") for t in range(400)]
    chats[-2] = [(0, "user", "long " * 200_000)]
    return chats


def test_equals_a_search_over_all_edits(spark):
    chats = made_up()
    turns = spark.createDataFrame([(x, r, i, t, "x") for i, c in chats.items() for t, r, x in c], "text string, role string, conv_id long, turn long, id string").repartition(6)
    report = examine(turns).cache()
    wanted = {i: expected(c) for i, c in chats.items()}
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {i: w[0] for i, w in wanted.items()}
    repaired = repair(turns, report).cache()
    found = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        found.setdefault(r.id, []).append((r.role, r.text))
    assert found == {i: list(w[1]) for i, w in wanted.items() if w[1]}
    hashes = {i: sha256("\n".join(map(":".join, c)).encode()).hexdigest() for i, c in found.items()}
    assert {r.id: r.digest for r in digests(repair(turns, report)).collect()} == hashes


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report = examine(turns)
    assert report.count() == 0 and digests(repair(turns, report)).count() == 0
