"""Conversations whose turns are missing, damaged or out of order: what is wrong
with them and the cheapest edits that put them right.

A sound conversation alternates between user and assistant, begins with the user,
ends with the assistant and may have a system turn before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, takewhile
from operator import eq, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stages import look_up, written

_SPACE = " \t\n\v\f\r"
#: What the repaired conversation has so far, as places in the grammar:
#: nothing, a system turn, a user's turn last, an assistant's turn last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The place after the only turn that may be written in each place.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Edits: delete, insert, keep, change the role. Equal costs go to the first.
_DELETE, _INSERT, _KEEP, _REROLE = "DIKR"
#: The sign of a turn that has to go.
_LOST = "x"


class _Node(NamedTuple):
    """The signs from one turn to the end of a conversation. For each place in the
    grammar it has the least cost of editing them and the first edit."""

    sign: str
    rest: _Node | None
    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _after(place: int, edit: str, sign: str) -> int:
    if edit == _DELETE:
        return place
    return _SYSTEM if edit == _KEEP and sign in "sS" else _NEXT[place]


def _node(sign: str, rest: _Node | None) -> _Node:
    """The node of a turn followed by ``rest``; without a sign that of the end."""
    best = []
    for place in range(4):
        options = [(3 + rest.costs[place], _DELETE)] if sign else [(0, "")] if place in (_NOTHING, _ASSISTANT) else []
        if sign and sign != _LOST:
            flaw, role = int(sign.isupper()), sign.lower()
            if role == ("a" if place == _USER else "u") or role == "s" and place == _NOTHING:
                options.append((flaw + rest.costs[_after(place, _KEEP, sign)], _KEEP))
            options.append((2 + flaw + rest.costs[_NEXT[place]], _REROLE))
        best.append(min(options, default=(1 << 60, "")))
    for _ in range(3):  # an insertion leads to another place before the same turn
        best = [min(best[place], (2 + best[_NEXT[place]][0], _INSERT)) for place in range(4)]
    return _Node(sign, rest, *zip(*best, strict=True))


def _audit(node: _Node) -> str:
    """The edits along the links that each node has to the next."""
    place, edits = _NOTHING, []
    while edit := node.edits[place]:
        edits.append(edit)
        place = _after(place, edit, node.sign)
        if edit != _INSERT:
            node = node.rest
    return "".join(edits)


def _cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits for signatures that are sorted from their ends.

    Those with the same end follow each other and share its nodes, so every node is
    made once, and only the nodes of the present signature are held."""
    before, nodes = "", [_node("", None)]
    for batch in batches:
        found = []
        for signature in batch.column("signature").to_pylist():
            signs = signature[::-1]
            shared = sum(1 for _ in takewhile(bool, map(eq, before, signs)))
            del nodes[shared + 1 :]
            for sign in signs[shared:]:
                nodes.append(_node(sign, nodes[-1]))
            before = signs
            found.append((nodes[-1].costs[_NOTHING], _audit(nodes[-1])))
        costs, audits = zip(*found, strict=True) if found else ((), ())
        yield pa.record_batch([batch.column("signature"), batch.column("n"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["signature", "n", "cost", "audit"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The id of each conversation, in a tuple as it may be null, with its rows.

    Rows are read as they are needed, so a long conversation is never held whole."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                ids, *columns = (c.to_pylist() for c in batch.slice(start, 200).columns)
                yield from zip(((i,) for i in ids), *columns, strict=True)

    return groupby(rows(), itemgetter(0))


def _batches(rows: Iterator[tuple], kind: pa.DataType, names: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """The rows, led by an id of type ``kind``, in batches of about a megabyte."""
    part, size = [], 0
    for row in chain(rows, [None]):
        if part and (row is None or size > 1 << 20):
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*part, strict=True), (kind, *names.values()), strict=True)], ["id", *names])
            part, size = [], 0
        if row:
            part.append(row)
            size += 100 + len(row[-1])


def _mapped(df: DataFrame, convert, **names: pa.DataType) -> DataFrame:
    """Applies ``convert`` to the conversations of each partition, which are sorted by id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            yield from _batches(convert(_conversations(chain([first], batches))), first.schema.field("id").type, names)

    kinds = {pa.int64(): "long", pa.string(): "string"}
    return df.mapInArrow(run, ", ".join([f"id {df.schema['id'].dataType.simpleString()}", *(f"{n} {kinds[t]}" for n, t in names.items())]))


def _examined(conversations: Iterator[tuple[tuple, Iterator[tuple]]]) -> Iterator[tuple]:
    for (key,), turns in conversations:
        low = high = last = before = None
        different = illegal = 0
        faults, signs = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), []
        for _, turn, initial, fault in turns:
            if turn is not None and turn != last:  # turns ascend
                low, high, last, different = turn if low is None else low, turn, turn, different + 1
            if before is not None:
                illegal += before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            sign = initial if initial in ("s", "u", "a") else "o"
            signs.append(_LOST if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
        gaps = high - low + 1 - different if different else 0
        yield key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(signs)


def _repaired(conversations: Iterator[tuple[tuple, Iterator[tuple]]]) -> Iterator[tuple]:
    for (key,), rows in conversations:
        audit = next(rows)[-1]
        place, edits = 0, iter(audit)
        system = (len(audit) - audit.count(_DELETE)) % 2
        for _, role, text in chain(rows, [(None, None, None)]):  # after the last turn only insertions are left
            for edit in edits:
                if edit != _DELETE:
                    due = ("user", "assistant")[(place - system) % 2]
                    yield key, place, role if edit == _KEEP else due, "" if edit == _INSERT else text
                    place += 1
                if edit != _INSERT:
                    break


def _hashed(conversations: Iterator[tuple[tuple, Iterator[tuple]]]) -> Iterator[tuple]:
    for (key,), rows in conversations:
        digest = sha256()
        for _, place, role, text in rows:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield key, digest.hexdigest()


def _in_order(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """The turns with what orders those of one conversation: ``turn`` (null first), ``role``, ``said``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("said"), text.alias("text"))


def examine(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Reports what is wrong with each conversation, and the cheapest repair.

    Turns are taken in the order of their numbers, null first; those that share
    one are ordered by role and by a digest of the text. A turn is ``blank``, or
    else a ``duplicate`` of an earlier one with the same role and text, or else
    ``truncated``, if its last visible character is none of ``.!?``. ``gaps`` counts
    the missing numbers, ``illegal`` the neighbours whose roles don't follow each
    other. Roles are known by their first letter; null is a role without one, and
    a null text is blank.

    ``audit`` has a letter for each edit: D deletes a turn (cost 3; blank ones and
    duplicates must go), R makes it the user's or the assistant's (2), I inserts
    an empty one of theirs (2), K keeps it. Truncated turns that stay cost 1
    more. Of equally cheap repairs it is the first by the alphabet.

    Conversations with the same signs of role and fault share one repair, and
    those with the same end share its part of the search. One task reads a
    conversation's turns, one after the other.
    """
    rows = _in_order(turns, id_column, turn_column, role_column, text_column)
    visible = F.rtrim("text", F.lit(_SPACE))
    rows = rows.select("id", "turn", "role", "said", F.when(visible == "", "blank").when(F.right(visible, F.lit(1)).isin(*".!?"), "").otherwise("truncated").alias("fault"))
    again = F.row_number().over(Window.partitionBy("id", "role", "said").orderBy("turn")) > 1
    rows = rows.repartition("id").withColumn("fault", F.when(again & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
    rows = rows.sortWithinPartitions("id", "turn", "role", "said").select("id", "turn", F.left("role", F.lit(1)), "fault")
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), pa.int64())
    found = written(_mapped(rows, _examined, **counts, signature=pa.string()))

    ends = found.groupBy("signature").agg(F.count("*").alias("n")).withColumn("end", F.reverse("signature"))
    ends = ends.repartitionByRange("end").sortWithinPartitions("end").select("signature", "n")
    repairs = written(ends.mapInArrow(_cheapest, "signature string, n long, cost long, audit string"))
    placed = look_up(found, repairs, "signature", "n", F.xxhash64("id"))
    return placed.select(F.col("id").alias(id_column), *counts, "fact.cost", "fact.audit")


def repair(turns: DataFrame, report: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns of each conversation after the edits that ``report``, from
    ``examine``, names: ``id``, ``place`` from 0, ``role`` and ``text``.

    The rows of a conversation follow each other in one partition."""
    rows = _in_order(turns, id_column, turn_column, role_column, text_column).withColumn("part", F.lit(1))
    none = lambda c: F.lit(None).cast(rows.schema[c].dataType).alias(c)
    heads = report.select(F.col(id_column).alias("id"), none("turn"), none("role"), none("said"), F.col("audit").alias("text"), F.lit(0).alias("part"))
    both = heads.union(rows).repartition("id").sortWithinPartitions("id", "part", "turn", "role", "said")
    return _mapped(both.select("id", "role", "text"), _repaired, place=pa.int64(), role=pa.string(), text=pa.string())


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that ``repair`` returns, as lines of ``role:text``.

    Conversations without a turn have no row."""
    return _mapped(repaired, _hashed, digest=pa.string())
