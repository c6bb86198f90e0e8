"""Repairs of made-up conversations against all possible edits."""

import hashlib
import re
from itertools import product

import numpy as np

from geocluster.llm import conversation_repair as cr

STATES = {"s": cr.SYSTEM, "u": cr.USER, "a": cr.ASSISTANT}


def apply(edits, turns):
    """Cost and repaired (role, text) turns of an audit, or None if it doesn't fit."""
    cost, out, left = 0, [], list(turns)
    due = lambda: "assistant" if out and out[-1][0][:1] == "u" else "user"
    for e in edits:
        if e == "I":
            out.append((due(), ""))
            cost += 3
            continue
        if not left:
            return None
        role, text, fault = left.pop(0)
        if e == "D":
            cost += 4
        elif fault in ("blank", "duplicate"):
            return None
        else:
            cost += 3 * (fault == "truncated") + 3 * (e == "R")
            out.append((due() if e == "R" else role, text))
    fits = re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out))
    return None if left or not fits else (cost, out)


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def best(rows):
    turns = [(*row, fault) for row, fault in zip(rows, faults(rows))]
    options = (("".join(e), apply(e, turns)) for n in range(len(rows), len(rows) + 4) for e in product("DIKR", repeat=n))
    return min((found[0], edits, found[1]) for edits, found in options if found)


def test_equals_all_possible_edits(spark):
    rng = np.random.default_rng(3)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["A.", "B!", "cut", " ", None, "C? \n", "D.", "E.", "F."]
    rows = [(c, int(rng.integers(0, 9)) if rng.random() < 0.9 else None, roles[rng.integers(7)], texts[rng.integers(9)], 0) for c in range(1, 120) for _ in range(rng.integers(1, 5))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, record int")
    ids = spark.createDataFrame([(i,) for i in range(121)], "conv_id long")
    found = cr.repair_conversations(df, ids).collect()
    assert len(found) == 121
    for r in found:
        mine = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == r.conv_id))
        plain = [x[2:] for x in mine]
        cost, audit, repaired = best(plain)
        assert (r.cost, r.audit) == (cost, audit), (plain, r)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        kinds, turns = faults(plain), [x[1] for x in mine if x[0]]
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [x[0][:1] for x in plain]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)


def test_long_and_empty_conversations(spark):
    long = spark.range(30_001).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = cr.repair_conversations(long).first()
    assert (row.cost, row.audit) == (3, "K" * 30_001 + "I")
    assert cr.repair_conversations(long.limit(0)).count() == 0
    assert cr.repairs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(2, np.int64))[1] == ["", ""]
