"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or user and assistant take turns, ending with the
assistant, after at most one system turn. Turns can be kept, given the role that is due,
or deleted, and empty turns can be inserted.

A node is a number of turns dealt with and the role that came last. The cost of the best
repair from every node on is found from the end. Where several edits are equally cheap, the
edits' initials decide, the whole audit in ASCII order: the nodes on optimal arcs are
ranked by their next 1, 2, 4, ... initials, each round joining two ranks over pointers that
it doubles. Conversations whose first nodes share a rank share their audit, which is read
once along the doubled pointers. All conversations of a batch go through these steps
together.

One task holds a few numbers for each turn of a conversation, and reads its texts as a
stream; so only the turns' numbers limit a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: States: nothing yet, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due in each state, as the state after it.
DUE = np.array([USER, USER, ASSISTANT, USER])
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Edits by rank of their initials.
INITIALS = "DIKR"
FINE, BLANK, TRUNCATED = range(3)
#: Turns that a task repairs together.
GROUP_TURNS = 50_000


def _optimal(roles: np.ndarray, faults: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost of the best repair from each node on, the rank of its first edit and the node after it.

    Conversation c has turns starts[c] and on; ``roles`` are states (START for any other role),
    and blank or repeated turns have the fault BLANK. Its nodes are 4 for each turn, and 4 at the end.
    """
    first = 4 * (starts + np.arange(len(starts)))
    nodes = 4 * (len(roles) + len(starts))
    cost, edit, after = np.zeros(nodes, np.int64), np.zeros(nodes, np.int8), np.arange(nodes)
    never = np.int64(1) << 40
    order = np.argsort(-lengths, kind="stable")
    for left in range(int(lengths.max(initial=0)) + 1):
        # ``left`` turns are left to deal with, in the conversations that have so many.
        some = order[: np.searchsorted(-lengths[order], -left, "right")]
        here = (first[some] + 4 * (lengths[some] - left))[:, None] + np.arange(4)
        options = np.full((4, len(some), 4), never)
        if left:
            turn = starts[some] + lengths[some] - left
            role, fault = roles[turn][:, None], faults[turn][:, None]
            onward = cost[here + 4]
            extra = np.where(fault == TRUNCATED, CUT_OFF, 0) + np.where(fault == BLANK, never, 0)
            fits = (role == DUE) | ((role == SYSTEM) & (np.arange(4) == START))
            options[0] = DELETE + onward
            options[2] = np.where(fits, extra + np.take_along_axis(onward, np.broadcast_to(role, onward.shape), 1), never)
            options[3] = REROLE + extra + onward[:, DUE]
            best = options.min(0)
        else:
            best = np.where(np.isin(np.arange(4), (START, ASSISTANT)), 0, never) + np.zeros((len(some), 1), np.int64)
        for _ in range(3):  # no optimal repair inserts more in one place
            best = np.minimum(best, INSERT + best[:, DUE])
        options[1] = INSERT + best[:, DUE]
        least = (options == best).argmax(0)  # the first of equally cheap edits has the least initial
        cost[here] = best
        done = (options != best).all(0)
        edit[here] = np.where(done, 0, 1 + least)
        kept = np.broadcast_to(here[:, :1] + 4 + (role if left else 0), here.shape)
        target = np.stack([here + 4, here[:, :1] + DUE, kept, here[:, :1] + 4 + DUE])
        after[here] = np.where(done, here, np.take_along_axis(target, least[None], 0)[0])
    return cost, edit, after


def repairs(roles: np.ndarray, faults: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of the best repair of each conversation; ``lengths`` tells how many turns each has."""
    starts = np.cumsum(lengths) - lengths
    cost, edit, after = _optimal(roles, faults, starts, lengths)
    first = 4 * (starts + np.arange(len(starts)))
    rank, size, pointers = edit.astype(np.int64), (edit > 0).astype(np.int64), [after]
    while (rank[pointers[-1][first]] > 0).any():  # nodes without further edits have rank 0
        jump = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        size = size + size[jump]
        pointers.append(jump[jump])
    _, chosen, which = np.unique(rank[first], return_index=True, return_inverse=True)
    sizes = size[first[chosen]]
    ends = np.cumsum(sizes)
    node = np.repeat(first[chosen], sizes)
    place = np.arange(len(node)) - np.repeat(ends - sizes, sizes)
    for k, jump in enumerate(pointers):
        node = np.where(place >> k & 1, jump[node], node)
    letters = np.frombuffer(INITIALS.encode(), np.uint8)[edit[node] - 1].tobytes().decode()
    audits = [letters[b - n : b] for b, n in zip(ends, sizes)]
    return cost[first], [audits[i] for i in which]


# --- tables ----------------------------------------------------------------------------------

_SPACE = " \t\n\x0b\f\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Marks a row that only names a conversation.
_NO_TURN = -1


def _in_order(rows: DataFrame) -> DataFrame:
    """All rows of a conversation next to each other, by turn, then role and text."""
    keys = ["conversation", "is_turn", "turn", "role", "beginning", "digest"]
    return rows.repartition("conversation").sortWithinPartitions(*keys)


def _record(turns: list, seen: list, roles: np.ndarray, faults: np.ndarray) -> list[int]:
    """The counts of one conversation but its cost; ``seen`` tells which turns repeat an earlier one."""
    numbers = [t for t in turns if t is not None]
    a, b = roles[:-1], roles[1:]
    legal = ((b == USER) & ((a == SYSTEM) | (a == ASSISTANT))) | ((b == ASSISTANT) & (a == USER))
    repeated = np.array(seen, bool) & (faults != BLANK)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return [gaps, int((faults == BLANK).sum()), int(repeated.sum()), int(((faults == TRUNCATED) & ~repeated).sum()), int((~legal).sum())]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation with its counts and audit, from rows in order."""
    states = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    done: list[tuple] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if done:
            ids, records, roles, faults = zip(*done)
            cost, audits = repairs(np.concatenate(roles), np.concatenate(faults), np.array([len(r) for r in roles]))
            columns = [pa.array(c, pa.int64()) for c in zip(*records)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns, pa.array(cost), pa.array(audits)], names=["conversation", *COUNTS, "audit"])
            done.clear()

    def close() -> None:
        role, fault = np.array(roles, np.int64), np.array(faults, np.int64)
        record = _record(turns, repeated, role, fault)
        done.append((current, record, role, np.where(repeated, BLANK, fault) if len(role) else fault))

    current, started, size = None, False, 0
    turns, roles, faults, repeated, known = [], [], [], [], set()
    for batch in batches:
        kind = batch.column("conversation").type
        for conversation, turn, role, fault, digest in zip(*[batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "fault", "digest")]):
            if not started or conversation != current:
                if started:
                    close()
                    if size > GROUP_TURNS:
                        yield from flush()
                        size = 0
                current, started = conversation, True
                turns, roles, faults, repeated, known = [], [], [], [], set()
            if fault != _NO_TURN:
                turns.append(turn)
                roles.append(states.get(role[:1], START))
                faults.append(fault)
                repeated.append(digest in known)
                known.add(digest)
                size += 1
    if started:
        close()
        yield from flush()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's record with the hash of its repaired turns, which follow the record."""
    names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
    states = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    record, sha, state, at, written = None, None, START, 0, False

    def put(line: str) -> None:
        nonlocal written
        sha.update(b"\n" * written + line.encode("utf-8", "replace"))
        written = True

    def insert() -> None:
        nonlocal at, state
        while at < len(record["audit"]) and record["audit"][at] == "I":
            state = int(DUE[state])
            put(names[state] + ":")
            at += 1

    for batch in batches:
        done, schema = [], batch.schema.field("record").type
        for new, role, text in zip(*[batch.column(c).to_pylist() for c in ("record", "role", "text")]):
            if new is not None:
                if record is not None:
                    insert()
                    done.append(record | {"repaired_sha256": sha.hexdigest()})
                record, sha, state, at, written = new, hashlib.sha256(), START, 0, False
                continue
            insert()
            edit = record["audit"][at]
            at += 1
            if edit == "K":
                state = states[role[:1]]
                put(f"{role}:{text}")
            elif edit == "R":
                state = int(DUE[state])
                put(f"{names[state]}:{text}")
        if done:
            yield _records(done, schema)
    if record is not None:
        insert()
        yield _records([record | {"repaired_sha256": sha.hexdigest()}], schema)


def _records(rows: list[dict], kind: pa.StructType) -> pa.RecordBatch:
    fields = [*kind, pa.field("repaired_sha256", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[f.name] for r in rows], f.type) for f in fields], names=[f.name for f in fields])


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the hash of the repaired turns.

    Columns: the id; gaps (turn numbers missing between the least and the greatest); blank,
    duplicate and truncated (turns by their first fault); illegal (neighbours whose roles
    don't follow each other); cost; audit (the edits' initials: Delete, Insert, Keep, Rerole);
    repaired_sha256 (of ``role:text`` lines). Turns come by number, nulls first, then by role
    and text. A null role is none, a null text is blank, rows with a null id are one
    conversation. ``conversations`` may name more ids; without turns they count as empty.
    Other columns are ignored.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("conversation"), F.lit(1).alias("is_turn"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumns({"beginning": F.substring("text", 1, 64), "digest": F.md5(F.concat_ws("\0", "role", "text").cast("binary"))})
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    lean = rows.withColumn("fault", fault).drop("text")
    if conversations is not None:
        named = conversations.select(F.col(id_col).alias("conversation"), F.lit(_NO_TURN).alias("fault")).distinct()
        lean = lean.unionByName(named, allowMissingColumns=True)
    kind = lean.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    records = _in_order(lean).mapInArrow(_audits, f"conversation {kind}, {counts}, audit string")
    records = records.select("conversation", F.lit(0).alias("is_turn"), F.struct("*").alias("record"))
    out = _in_order(rows.unionByName(records, allowMissingColumns=True)).select("record", "role", "text").mapInArrow(_hashes, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")
    return out.withColumnRenamed("conversation", id_col)
