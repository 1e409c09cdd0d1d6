"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of order.

A conversation is in order when it is empty, or when a system message, if
there is one, is followed by pairs of a user and an assistant message.  The
repair is the cheapest row of edits that gets it there:

======  ============================================  ====
letter  edit                                          cost
======  ============================================  ====
``D``   delete a message                              4
``I``   insert an empty message of user or assistant  3
``K``   keep a message                                0
``R``   give a message the role user or assistant     3
======  ============================================  ====

Blank and repeated messages have to go, and a cut-off message that stays costs
3 more.  Of equally cheap repairs the first in alphabetical order counts.

It is found by iterative-deepening A*.  A depth-first search tries the edits in
alphabetical order and turns back where the cost so far, plus the least that
the remaining messages need, exceeds a bound; the bound then rises to the
smallest total that exceeded it.  A table of places already searched with as
much left to spend keeps it from failing twice.  The first path that ends in
order is the answer.

A long conversation is searched in segments of 32 messages, in parallel.  A
segment gives its best path from every state it can begin in to every state it
may end in, and the paths are then joined from the end to the beginning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.session import stage_table

SEGMENT_MESSAGES = 32
DELETE, INSERT, CHANGE_ROLE, KEEP_CUT_OFF = 4, 3, 3, 3
SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"

#: States: nothing yet, after the system message, after a user message, after an assistant message.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {BEGIN: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The state after a new or changed message, which takes the role that is due.
DUE = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
IN_ORDER = {BEGIN, ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Any state can be made up for at this cost later, so costlier ways out of a segment are never part of a repair.
STATE_COST = DELETE + INSERT

ROUTE_TYPE = "array<struct<begin:int,end:int,cost:int,edits:string>>"
REPAIR_TYPE = "struct<cost:long,audit:string,messages:array<struct<place:int,role:string>>>"


def _least_cost(code: str) -> int:
    if code == "-":
        return DELETE
    known = code.lower() in "sua"
    return min(DELETE, (0 if known else CHANGE_ROLE) + (KEEP_CUT_OFF if code.isupper() or code == "!" else 0))


def _edits(code: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost, messages used up and new state of every edit possible before or on a message, in order."""
    cut_off = KEEP_CUT_OFF if code and (code.isupper() or code == "!") else 0
    if code:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, DUE[state]
    if code and code != "-":
        if code.lower() in KEPT[state]:
            yield "K", cut_off, 1, KEPT[state][code.lower()]
        yield "R", CHANGE_ROLE + cut_off, 1, DUE[state]


def cheapest_edits(codes: str, begin: int, last: bool) -> dict[int, tuple[int, str]]:
    """Cost and edits of the best way from state ``begin`` through the messages, for each state it may end in.

    A message is one character: ``s``, ``u`` or ``a`` for its role and ``?``
    for any other, in upper case or ``!`` if it is cut off, and ``-`` if it has
    to go.  With ``last`` the conversation ends here and has one way only.
    """
    least = [0]
    for code in reversed(codes):
        least.append(least[-1] + _least_cost(code))
    least.reverse()
    found: dict[int, tuple[int, str]] = {}
    bound, beyond = least[0], math.inf
    failed: dict[tuple[int, int], int] = {}

    def visit(at: int, state: int, cost: int, edits: str) -> bool:
        nonlocal beyond
        if cost + least[at] > bound:
            beyond = min(beyond, cost + least[at])
            return False
        if at == len(codes) and (not last or state in IN_ORDER):
            found.setdefault(state, (cost, edits))
            return last
        if failed.get((at, state), math.inf) <= cost:
            return False
        for letter, price, used, after in _edits(codes[at] if at < len(codes) else None, state):
            if visit(at + used, after, cost + price, edits + letter):
                return True
        failed[at, state] = cost
        return False

    while not visit(0, begin, 0, ""):
        limit = min((cost for cost, _ in found.values()), default=math.inf) + STATE_COST
        if beyond > limit or beyond == math.inf:
            break
        bound, beyond = beyond, math.inf
        failed.clear()
    return found


def _routes(codes, first, last):
    begins = [BEGIN] if first else range(4)
    return [(b, end, cost, edits) for b in begins for end, (cost, edits) in cheapest_edits(codes, b, last).items()]


def _letters(path: tuple | None) -> Iterator[str]:
    while path:
        yield from path[0]
        path = path[1]


def _sooner(a: tuple, b: tuple) -> bool:
    """Whether path ``a`` is cheaper than ``b``, or as cheap and earlier in alphabetical order."""
    if a[0] != b[0]:
        return a[0] < b[0]
    return next((x < y for x, y in zip(_letters(a[1]), _letters(b[1])) if x != y), False)


def joined_routes(segments: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and edits of the best path through all segments, each given by its ways (begin, end, cost, edits)."""
    ahead = {state: (0, None) for state in IN_ORDER}
    for routes in reversed(segments):
        here: dict[int, tuple] = {}
        for begin, end, cost, edits in routes:
            if end in ahead:
                path = (cost + ahead[end][0], (edits, ahead[end][1]))
                if begin not in here or _sooner(path, here[begin]):
                    here[begin] = path
        ahead = here
    cost, path = ahead[BEGIN]
    return cost, "".join(_letters(path))


def _repair(segments):
    cost, audit = joined_routes([[(r["begin"], r["end"], r["cost"], r["edits"]) for r in s["routes"]] for s in segments])
    codes = "".join(s["codes"] for s in segments)
    at, state, messages = 0, BEGIN, []
    for letter in audit:
        if letter == "K":
            state = KEPT[state][codes[at].lower()]
            messages.append((at, None))
        elif letter != "D":
            state = DUE[state]
            messages.append((None if letter == "I" else at, ROLES[state]))
        at += letter != "I"
    return cost, audit, messages


def _text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, joined by newlines; lines come in order."""
    current, digest = None, None

    def row(schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], schema.field("conv_id").type), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    for batch in batches:
        for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
            if digest is None or conversation != current:
                if digest is not None:
                    yield row(batch.schema)
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
        schema = batch.schema
    if digest is not None:
        yield row(schema)


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``conv_id``, where null equals null."""
    return left.join(right.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def examined_messages(messages: DataFrame) -> DataFrame:
    """Every message with its place in the conversation, its first fault, and its code for the search.

    conv_id, place, last, role, text, fault (``blank``, ``duplicate``,
    ``truncated`` or null), code, illegal (whether its role can't follow the
    one before), new_turn, turn.
    """
    known = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(said == "", "blank").when(F.row_number().over(repeats) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    initial = F.left("role", F.lit(1))
    plain = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    code = F.when(F.col("fault") == "truncated", F.translate(F.upper(plain), "?", "!")).when(F.col("fault").isNotNull(), "-").otherwise(plain)
    pair = F.concat(F.lag(initial).over(in_order), initial)
    before = F.lag("turn").over(in_order)
    return known.withColumn("fault", fault).select(
        "conv_id", "turn", "role", "text", "fault", code.alias("code"),
        (F.row_number().over(in_order) - 1).alias("place"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("last"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~before.eqNullSafe(F.col("turn"))).alias("new_turn"),
    )


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256 of each conversation.

    ``messages`` has conv_id, turn, role and text; a conversation's messages
    are ordered by turn (null first), then by role and text.  ``gaps`` counts
    missing turn numbers, the next three the messages by their first fault,
    ``illegal`` the neighbours whose roles can't follow each other; ``audit``
    has the letters of the edits, and the digest is that of the repaired
    ``role:text`` lines.  Null roles and texts are empty ones, and messages
    without a conv_id form one conversation.  ``conversations`` (conv_id) names
    those to report even if they have no messages.  Other columns are ignored.
    """
    rows = stage_table(examined_messages(messages), "conversation_messages")
    turns = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda m: m["code"]), "")
    segments = rows.groupBy("conv_id", F.floor(F.col("place") / SEGMENT_MESSAGES).alias("segment")).agg(codes.alias("codes"), F.max("last").alias("last"))
    searched = segments.select("conv_id", "segment", "codes", F.udf(_routes, ROUTE_TYPE, useArrow=True)("codes", F.col("segment") == 0, "last").alias("routes"))
    whole = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "codes", "routes"))).alias("segments"))
    repairs = stage_table(whole.select("conv_id", F.udf(_repair, REPAIR_TYPE, useArrow=True)("segments").alias("repair")).select("conv_id", "repair.*"), "conversation_repairs")

    edited = repairs.select("conv_id", F.posexplode("messages").alias("step", "message")).select(
        F.col("conv_id").alias("_id"), "step", F.col("message.place").alias("_place"), F.col("message.role").alias("new_role"))
    at = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("place") == F.col("_place"))
    line = F.concat(F.coalesce("new_role", "role"), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = edited.join(rows.select("conv_id", "place", "role", "text"), at, "left").select(F.col("_id").alias("conv_id"), "step", line.alias("line"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(_text_digests, f"conv_id {id_type}, repaired_sha256 string")

    ids = (conversations if conversations is not None else rows).select("conv_id").distinct()
    found = _with(_with(_with(ids, faults), repairs.select("conv_id", "cost", "audit")), digests)
    numbers: list[Column] = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
