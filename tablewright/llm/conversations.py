"""Repair of damaged conversations: the cheapest edits that make roles alternate.

A repaired conversation is an optional system row and then pairs of a user and
an assistant row. Every row is kept, deleted or given the other role, and empty
rows may be inserted; a dynamic programme over the four states that a
conversation can be in finds the cheapest edits, from the last row to the first.

Rows lie in order, cut into chunks, and chunks are solved side by side. Each
starts from a guess of what the rows after it cost in each state. Costs that
differ by a constant lead to the same edits, so a guess is right as soon as it
matches the chunk behind up to a constant; the few chunks whose guess was wrong
are solved again in further passes. The joined costs then lead the way from the
first row to the last. Most conversations are one chunk and need no second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.workspace import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
CHUNK_ROWS, CHUNK_CHARS = 4096, 1 << 22
ROWS_AT_ONCE, CHARS_AT_ONCE = 2048, 1 << 23

RIGHT, BLANK, DUPLICATE, TRUNCATED = range(4)
#: States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: What a conversation costs that ends in each state: rows are inserted until every user has an answer.
AT_END = (0, 4, 2, 0)
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
NEVER = 1 << 30
LEGAL = {"su", "ua", "au"}


def _options(fault: int, role: str, state: int, after: tuple[int, ...], here: tuple[int, ...]) -> Iterator[tuple[str, int, int, int]]:
    """(edit, its cost, next state, cost from there on) for a row in ``state``, in the order of the edits' letters."""
    yield "D", DELETE, state, after[state]
    yield "I", INSERT, NEXT[state], here[NEXT[state]]
    if fault in (RIGHT, TRUNCATED):
        more = UNFINISHED if fault == TRUNCATED else 0
        if (state, role) in KEPT:
            yield "K", more, KEPT[state, role], after[KEPT[state, role]]
        yield "R", REROLE + more, NEXT[state], after[NEXT[state]]


def costs_before(fault: int, role: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a row, given those after it."""
    barred = (NEVER,) * 4
    plain = tuple(min(cost + rest for _, cost, _, rest in _options(fault, role, s, after, barred)) for s in range(4))
    # Two insertions in a row lead back to the same state, so looking one ahead is enough but for the first two states.
    once = tuple(min(plain[s], INSERT + plain[NEXT[s]]) for s in range(4))
    return tuple(min(once[s], INSERT + once[NEXT[s]]) for s in range(4))


def _level(costs: Iterable[int]) -> tuple[int, ...]:
    costs = tuple(costs)
    return tuple(c - min(costs) for c in costs)


def solve(faults: bytes, roles: str, at_end: Iterable[int] = AT_END) -> list[tuple[int, ...]]:
    """The costs before each row and after the last; each is less by a constant, so that numbers stay small."""
    costs = [_level(at_end)]
    for fault, role in zip(reversed(faults), reversed(roles)):
        costs.append(_level(costs_before(fault, role, costs[-1])))
    return costs[::-1]


def trace(faults: bytes, roles: str, costs: list[tuple[int, ...]], state: int, last: bool) -> tuple[str, int, int]:
    """The alphabetically first of the cheapest edits, the state they end in and their cost. The ``last`` chunk also completes the conversation."""
    edits, paid = [], 0
    for i, (fault, role) in enumerate(zip(faults, roles)):
        here = costs_before(fault, role, costs[i + 1])
        edit = ""
        while edit in ("", "I"):
            edit, cost, state = next((e, c, to) for e, c, to, rest in _options(fault, role, state, costs[i + 1], here) if c + rest == here[state])
            edits.append(edit)
            paid += cost
    while last and AT_END[state]:
        edits.append("I")
        paid, state = paid + INSERT, NEXT[state]
    return "".join(edits), state, paid


def repaired(edits: str, roles: list[str | None], texts: list[str | None], state: int) -> list[dict[str, str]]:
    """The rows that ``edits`` leave, from ``state`` on."""
    out, rows = [], zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = KEPT[state, role[:1]] if edit == "K" else NEXT[state]
        out.append({"role": role if edit == "K" else "user" if state == USER else "assistant", "text": text or ""})
    return out


def _batches(rows: Iterable[dict], schema: pa.Schema, chars) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += chars(row)
        if len(held) >= ROWS_AT_ONCE or size >= CHARS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _pieces(rows: Iterable[tuple], most_rows: int) -> Iterator[list[tuple]]:
    piece, size = [], 0
    for row in rows:
        piece.append(row)
        size += len(row[3] or "")
        if len(piece) >= most_rows or size >= CHUNK_CHARS:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _faulty_rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, turn, role, text, fault, same): rows with their fault; of rows with the same turn and content, ``same`` agrees."""
    text = F.rtrim(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(SPACES))
    found = rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"), F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"),
        F.when(text == "", BLANK).when(~F.substring(text, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(RIGHT).alias("fault"),
    )
    content = [F.coalesce(F.col(c), F.lit("\0")) for c in ("role", "text")]
    found = found.withColumn("same", F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b")))
    turns = found.groupBy("id", "same").agg(F.min("turn").alias("first"), F.max("turn").alias("last"), F.bool_or(F.col("turn").isNull()).alias("untimed"))
    again = turns.where("first < last or (untimed and first is not null)").select(F.col("id").alias("__id"), F.col("same").alias("__same"), "first", "untimed")
    joined = found.join(again, F.col("id").eqNullSafe(F.col("__id")) & (F.col("same") == F.col("__same")), "left")
    later = F.coalesce((F.col("turn") > F.col("first")) | (F.col("untimed") & F.col("turn").isNotNull()), F.lit(False))
    fault = F.when((F.col("fault") != BLANK) & later, DUPLICATE).otherwise(F.col("fault")).alias("fault")
    return joined.select("id", "turn", "role", "text", fault, F.col("same.a").alias("same_a"), F.col("same.b").alias("same_b"))


def _chunks(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Chunks of neighbouring rows, each with the costs before it if nothing followed."""
    order = ["id", "turn", "role", F.substring("text", 1, 64), "same_a", "same_b"]
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("id"), ("chunk", pa.int64()), ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("initials", pa.string()), ("faults", pa.binary()), ("before", pa.list_(pa.int32()))])

        def chunks() -> Iterator[dict]:
            number, previous = TaskContext.get().partitionId() << 40, None

            def stream():
                yield from _rows([first])
                yield from _rows(batches)

            for conversation, its_rows in groupby(stream(), key=itemgetter(0)):
                previous = None
                for piece in _pieces(its_rows, chunk_rows):
                    faults = bytearray()
                    for _, turn, _, _, fault, a, b in piece:
                        now = (turn, a, b)
                        faults.append(DUPLICATE if now == previous and fault != BLANK else fault)
                        previous = now
                    turns = [r[1] for r in piece]
                    known = {t for t in turns if t is not None}
                    initials = "".join((r[2] or " ")[:1] or " " for r in piece)
                    number += 1
                    yield {
                        "id": conversation, "chunk": number, "turns": [min(known), max(known), len(known)] if known else [], "roles": [r[2] for r in piece], "texts": [r[3] for r in piece],
                        "initials": initials, "faults": bytes(faults), "before": solve(bytes(faults), initials)[0],
                    }

        yield from _batches(chunks(), schema, lambda c: sum(len(t or "") for t in c["texts"]))

    return in_order.mapInArrow(cut, f"id {kind}, chunk bigint, turns array<bigint>, roles array<string>, texts array<string>, initials string, faults binary, before array<int>")


def _joined_costs(chunks: DataFrame) -> DataFrame:
    """(chunk, after, entry, last) for the chunks of conversations that have several: the costs after the chunk and the state before it."""
    several = chunks.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("id").alias("__id"))
    own = chunks.select("id", "chunk", "initials", "faults", "before").join(several, F.col("id").eqNullSafe(F.col("__id")), "left_semi")
    known = own.withColumn("after", F.array(*map(F.lit, AT_END))).checkpoint()
    in_order = Window.partitionBy("id").orderBy("chunk")

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["wrong"]:
                    row["before"] = solve(row["faults"], row["initials"], row["after"])[0]
            yield pa.RecordBatch.from_pylist(rows, batch.schema).drop_columns(["wrong"])

    schema = known.schema
    while True:
        behind = F.coalesce(F.lead("before").over(in_order), F.array(*map(F.lit, AT_END)))
        seen = known.withColumn("behind", behind).withColumn("wrong", F.col("behind") != F.col("after")).withColumn("after", F.col("behind")).drop("behind").checkpoint()
        if seen.where("wrong").isEmpty():
            break
        known = seen.mapInArrow(again, schema).checkpoint()

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for row in batch.select(["initials", "faults", "after", "last"]).to_pylist():
                costs = solve(row["faults"], row["initials"], row["after"])
                ends.append([trace(row["faults"], row["initials"], costs, s, row["last"])[1] for s in range(4)])
            yield batch.drop_columns(["initials", "faults"]).append_column("ends", pa.array(ends, pa.list_(pa.int32())))

    last = F.lead("chunk").over(in_order).isNull()
    kind = schema["id"].dataType.simpleString()
    mapped = known.select("id", "chunk", "after", last.alias("last"), "initials", "faults").mapInArrow(ways, f"id {kind}, chunk bigint, after array<int>, last boolean, ends array<int>")
    # The state before a chunk follows from the chunk in front, as soon as that one's own is known or doesn't matter.
    mapped = mapped.withColumn("entry", F.when(F.lag("chunk").over(in_order).isNull(), START)).checkpoint()
    while not mapped.where("entry is null").isEmpty():
        certain = F.when(F.array_min("ends") == F.array_max("ends"), F.array_min("ends")).otherwise(F.get("ends", F.col("entry")))
        mapped = mapped.withColumn("leaves", certain).withColumn("entry", F.coalesce("entry", F.lag("leaves").over(in_order))).drop("leaves").checkpoint()
    return mapped.select(F.col("chunk").alias("__chunk"), "after", "entry", "last")


RESULT = "chunk bigint, turns array<bigint>, initials string, faults binary, edits string, cost bigint, rows array<struct<role:string,text:string>>"
RESULT_FIELDS = [("chunk", pa.int64()), ("turns", pa.list_(pa.int64())), ("initials", pa.string()), ("faults", pa.binary()), ("edits", pa.string()), ("cost", pa.int64()), ("rows", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


def _repaired_chunks(rows: DataFrame, columns: tuple[str, str, str, str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    checkpoint_root(rows.sparkSession)
    chunks = _chunks(_faulty_rows(rows, *columns), chunk_rows).checkpoint()
    joined = chunks.drop("before").join(_joined_costs(chunks), F.col("chunk") == F.col("__chunk"), "left").drop("__chunk")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                alone, state = row["after"] is None, row["entry"] or START
                costs = solve(row["faults"], row["initials"], AT_END if alone else row["after"])
                edits, _, cost = trace(row["faults"], row["initials"], costs, state, alone or row["last"])
                out.append(row | {"edits": edits, "cost": cost, "rows": repaired(edits, row["roles"], row["texts"], state)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([batch.schema.field("id"), *RESULT_FIELDS]))

    return joined.mapInArrow(repair, f"id {chunks.schema['id'].dataType.simpleString()}, {RESULT}")


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, chunk, place, role, text) of every repaired conversation, whose rows are in the order of chunk and place.

    Rows are taken by turn, null turns first; rows of one turn by role and
    text. A row without anything but white space, or with role and text of an
    earlier one, is deleted. A null or unknown role fits nowhere. Inserted rows
    have an empty text. Other columns are ignored; an empty table gives no rows.
    """
    found = _repaired_chunks(rows, (id_col, turn_col, role_col, text_col))
    return found.select(F.col("id").alias(id_col), "chunk", F.posexplode("rows").alias("place", "row")).select(id_col, "chunk", "place", "row.*")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its chunks in order; texts pass through one by one."""
    first = next(batches, None)
    if first is None:
        return
    fields = [first.schema.field("id"), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def chunks():
        yield from first.to_pylist()
        for batch in batches:
            yield from batch.to_pylist()

    def reports():
        for conversation, parts in groupby(chunks(), key=itemgetter("id")):
            digest, audit, counts, previous, between = hashlib.sha256(), [], [0] * 4, "", ""
            cost = illegal = distinct = 0
            low = high = None
            for part in parts:
                audit.append(part["edits"])
                cost += part["cost"]
                for fault in range(4):
                    counts[fault] += part["faults"].count(fault)
                initials = previous + part["initials"]
                illegal += sum(initials[i : i + 2] not in LEGAL for i in range(len(initials) - 1))
                previous = initials[-1:]
                if part["turns"]:
                    lowest, highest, n = part["turns"]
                    distinct += n - (lowest == high)
                    low, high = lowest if low is None else low, highest
                for row in part["rows"]:
                    digest.update(f"{between}{row['role']}:{row['text']}".encode())
                    between = "\n"
            yield {
                "id": conversation, "gaps": 0 if low is None else high - low + 1 - distinct, "blank": counts[BLANK], "duplicate": counts[DUPLICATE], "truncated": counts[TRUNCATED],
                "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(),
            }

    yield from _batches(reports(), pa.schema(fields), lambda r: len(r["audit"]))


def conversation_report(
    rows: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Faults, cheapest edits and a checksum of the repaired text of every conversation.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbouring rows whose roles don't follow each other; each row counts
    for its first fault only. ``audit`` has a letter for each edit: K keep, D
    delete, R change the role, I insert. ``ids`` adds conversations of which no
    row is left; they have zeros, no edits and the checksum of an empty text.
    A conversation of more than ``chunk_rows`` rows is solved in several parts.
    """
    found = _repaired_chunks(rows, (id_col, turn_col, role_col, text_col), chunk_rows).repartition("id").sortWithinPartitions("id", "chunk")
    kind = rows.schema[id_col].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = found.mapInArrow(_report, f"id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string").withColumnRenamed("id", id_col)
    if ids is None:
        return report
    wanted = ids.select(F.col(id_col).alias("__id")).distinct()
    filled: list[Column] = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    joined = wanted.join(report, F.col("__id").eqNullSafe(F.col(id_col)), "left")
    return joined.select(F.col("__id").alias(id_col), *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
