"""Repair of conversations: the cheapest edits that give every one an orderly sequence of roles.

A good conversation has an optional system turn and then user and assistant turns in pairs; it may be
empty.  Blank and repeated turns must go.  Edits and costs: K keeps a turn (0), R makes it a user or
assistant turn (2), D deletes it (3), I inserts an empty user or assistant turn (2); a turn that stays
though it breaks off without a full stop costs 1 more.  Of equally cheap edits those stay whose letters
come first in the alphabet.

What the rest of a conversation costs is a vector: one cost for each state in which its first part may
end.  Less its smallest entry, only few such vectors exist, so a table tells for each of them and each
block of four turns the vector before the block (the method of four Russians).  Conversations are read
from the end, a lookup for each block; then each block is expanded backward from its known vector and
its edits are chosen forward.

The turns of all conversations lie in one order, cut into sections of similar size.  A conversation
that runs over several sections gives each of its parts a table of its own, which tells how the part
turns any vector and state into the next; joining those is all that is left to do in one place.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.session import ship_package, stored

BLOCK_TURNS = 4
DELETE, INSERT, CHANGE, BREAKS_OFF = 3, 2, 2, 1

#: States by the role of the last turn: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLE = (None, "system", "user", "assistant")
#: The state after an inserted or changed turn.
NEXT = (USER, USER, ASSISTANT, USER)
#: The state after a kept turn by the initial of its role; other turns can't stay as they are.
KEPT = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
#: Symbols of a turn: 0 for none, else by initial and whether it breaks off.
SYMBOLS = [None, *[(initial, breaks) for initial in KEPT for breaks in (0, 1)]]
SYMBOL_OF = {symbol: k for k, symbol in enumerate(SYMBOLS) if symbol}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    if not symbol:
        return after
    initial, breaks = SYMBOLS[symbol]
    costs = []
    for state in range(4):
        options = [DELETE + after[state], CHANGE + breaks * BREAKS_OFF + after[NEXT[state]]]
        if state in KEPT[initial]:
            options.append(breaks * BREAKS_OFF + after[KEPT[initial][state]])
        costs.append(min(options))
    return _with_inserts(costs)


#: Costs at the end: nothing is missing after no turn or an assistant's.
END = _with_inserts([0, 99, 99, 0])


@functools.cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All vectors that occur, and for each of them and each block the vector before the block."""
    less_smallest = lambda costs: tuple(c - min(costs) for c in costs)
    vectors, steps = [END], []
    for vector in vectors:  # grows while new vectors are found
        row = [less_smallest(_before(symbol, vector)) for symbol in range(len(SYMBOLS))]
        vectors += [v for v in dict.fromkeys(row) if v not in vectors]
        steps.append([vectors.index(v) for v in row])
    step = np.array(steps)
    blocks = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK_TURNS):  # another turn in front: the first turn of a block is its lowest digit
        blocks = step[blocks].reshape(len(vectors), -1)
    return vectors, blocks


def blocks_of(symbols: list[int]) -> list[int]:
    """Numbers of the blocks of turns, the last one filled up."""
    symbols = symbols + [0] * (-len(symbols) % BLOCK_TURNS)
    base = len(SYMBOLS)
    return [functools.reduce(lambda number, s: number * base + s, reversed(symbols[k : k + BLOCK_TURNS]), 0) for k in range(0, len(symbols), BLOCK_TURNS)]


@functools.cache
def expanded(block: int, vector: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of a block's turns, inserts before each included, and the state after them."""
    base = len(SYMBOLS)
    symbols = [block // base**k % base for k in range(BLOCK_TURNS)]
    costs = [tables()[0][vector]]
    for symbol in reversed(symbols):
        costs.append(_before(symbol, costs[-1]))
    costs.reverse()
    edits = []
    for symbol, now, after in zip(symbols, costs, costs[1:]):
        if not symbol:
            continue
        initial, breaks = SYMBOLS[symbol]
        letters = ""
        while not letters or letters[-1] == "I":
            if now[state] == DELETE + after[state]:
                letters += "D"
            elif now[state] == INSERT + now[NEXT[state]]:
                letters, state = letters + "I", NEXT[state]
            elif state in KEPT[initial] and now[state] == breaks * BREAKS_OFF + after[KEPT[initial][state]]:
                letters, state = letters + "K", KEPT[initial][state]
            else:
                letters, state = letters + "R", NEXT[state]
        edits.append(letters)
    return tuple(edits), state


def part_table(symbols: list[int]) -> tuple[list[int], list[int]]:
    """What a part of a conversation does, for every vector after it: the vector before it, and for
    each state before it the state after it."""
    vectors, table = tables()
    now = list(range(len(vectors)))
    ends = [list(range(4)) for _ in vectors]
    for block in reversed(blocks_of(symbols)):
        ends = [[end[expanded(block, v, state)[1]] for state in range(4)] for v, end in zip(now, ends)]
        now = [int(table[v, block]) for v in now]
    return now, [state for end in ends for state in end]


def chosen_edits(symbols: list[int], vector: int = 0, state: int = NONE) -> tuple[list[str], int]:
    """The cheapest edits of each turn, from the vector after and the state before them."""
    table, after = tables()[1], []
    blocks = blocks_of(symbols)
    for block in reversed(blocks):
        after.append(vector)
        vector = int(table[vector, block])
    edits = []
    for block, vector in zip(blocks, reversed(after)):
        letters, state = expanded(block, vector, state)
        edits += letters
    return edits, state


# --- all conversations -----------------------------------------------------------------------


def _conversations(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Where each conversation of a sorted table starts and ends."""
    ids = table.column("conv_id").combine_chunks()
    if len(ids):
        runs = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(ids)]
        yield from zip(borders, borders[1:])


def _part_tables(table: pa.Table) -> pa.Table:
    """The tables of a section's first and last conversation, which may run on in its neighbours."""
    table = table.sort_by("place")
    parts = list(_conversations(table))
    rows = []
    for a, b in dict.fromkeys([parts[0], parts[-1]]):
        symbols = [s for s in table.column("symbol").slice(a, b - a).to_pylist() if s]
        before, ends = part_table(symbols)
        rows.append({"section": table.column("section")[0].as_py(), "first": a == 0, "before": before, "ends": ends, "initial": table.column("initial")[b - 1].as_py()})
    return pa.Table.from_pylist(rows, pa.schema([("section", pa.int32()), ("first", pa.bool_()), ("before", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("initial", pa.string())]))


def _joined(ordered: DataFrame) -> dict[tuple[int, bool], tuple[int, int, str | None, bool]]:
    """For parts of conversations that lie in several sections: the vector after, the state before,
    the initial before, and whether the conversation goes on.

    Two rows of each section come to the driver, whatever the size of the section.
    """
    ends = ordered.groupBy("section").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last")).orderBy("section").collect()
    runs: list[list[tuple[int, bool]]] = []
    for before, now in zip(ends, ends[1:]):
        if before["last"] == now["first"]:
            start = (before["section"], before["first"] == before["last"])
            if not runs or runs[-1][-1] != start:
                runs.append([start])
            runs[-1].append((now["section"], True))
    if not runs:
        return {}
    schema = "section int, first boolean, before array<int>, ends array<int>, initial string"
    tables_of = ordered.select("section", "place", "conv_id", "symbol", "initial").groupBy("section").applyInArrow(_part_tables, schema)
    known = {(row["section"], row["first"]): row for row in tables_of.collect()}
    found = {}
    for run in runs:
        after, vector = [], 0
        for part in reversed(run):
            after.append(vector)
            vector = known[part]["before"][vector]
        state, initial = NONE, None
        for part, vector in zip(run, reversed(after)):
            found[part] = (vector, state, initial, part != run[-1])
            state, initial = known[part]["ends"][4 * vector + state], known[part]["initial"]
    return found


EDITS = "conv_id {kind}, place long, step int, edit string, times long, role string, fault string, cost long, illegal long, said binary, turn {turn}"


def _edit_rows(table: pa.Table, joined: dict) -> Iterator[dict]:
    table = table.sort_by("place")
    section = table.column("section")[0].as_py()
    for a, b in _conversations(table):
        rows = table.slice(a, b - a).to_pylist()
        # a conversation in the middle of a section is whole
        at_end = joined.get((section, a == 0)) if a == 0 or b == table.num_rows else None
        vector, state, before, goes_on = at_end or (0, NONE, None, False)
        edits, _ = chosen_edits([row["symbol"] for row in rows if row["symbol"]], vector, state)
        edits = iter(edits)
        for row in rows:
            letters = next(edits) if row["symbol"] else "D"
            step = 0
            shared = {k: row[k] for k in ("conv_id", "place", "said", "turn")}
            for letter in letters:
                own = letter != "I"
                if letter == "K":
                    state, role = KEPT[row["initial"]][state], None
                elif letter == "D":
                    role = None
                else:
                    state = NEXT[state]
                    role = ROLE[state]
                times = row["copies"] if own and not row["symbol"] else 1
                cost = {"K": 0, "I": INSERT, "R": CHANGE, "D": DELETE * times}[letter] + (letter in "KR" and row["fault"] == "truncated")
                illegal = 0
                if own:
                    orderly = before is None or before + row["initial"] in ("su", "ua", "au")
                    illegal = (not orderly) + times - 1
                    before = row["initial"]
                yield shared | {"step": step, "edit": letter, "times": times, "role": role, "fault": row["fault"] if own else None, "cost": cost, "illegal": illegal}
                step += 1
            if row["symbol"] and row["copies"] > 1:
                more = row["copies"] - 1
                yield shared | {"step": step, "edit": "D", "times": more, "role": None, "fault": "duplicate", "cost": DELETE * more, "illegal": more}
                step += 1
        while not goes_on and state in (SYSTEM, USER):
            state = NEXT[state]
            yield shared | {"step": step, "edit": "I", "times": 1, "role": ROLE[state], "fault": None, "cost": INSERT, "illegal": 0}
            step += 1


def _edits_of(table: pa.Table, joined: dict) -> pa.Table:
    kinds = {"conv_id": table.schema.field("conv_id").type, "turn": table.schema.field("turn").type, "said": pa.binary(), "step": pa.int32()}
    number = dict.fromkeys(("place", "times", "cost", "illegal"), pa.int64())
    names = [column.split()[0] for column in EDITS.split(", ")]
    return pa.Table.from_pylist(list(_edit_rows(table, joined)), pa.schema([(n, (kinds | number).get(n, pa.string())) for n in names]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    Turns are ordered by `turn`, null first; different ones with the same number by role and digest.
    Nulls in role and text count as one space.  A turn's first fault counts: `blank` (nothing but
    ASCII white space), `duplicate` (role and text were there before) or `truncated` (its last
    character other than white space is none of . ! ?).

    Returns a row per edit: `conv_id`, `place` and `step` (its order), `edit` (K, R, D or I), `times`
    (equal turns that are deleted together), `role` and `text` of the turn that it leaves (null if
    deleted), `fault`, `cost`, `illegal` (pairs of neighbouring turns, this one the second, that no
    orderly conversation has) and the `turn` it belongs to.  Other columns are not carried.
    """
    ship_package(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = turns.select("conv_id", "turn", text("role"), text("text"))
    turns = turns.withColumn("said", F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text")))))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*$", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault")
    # equal turns are counted before anything moves, so that many copies cost no more than one
    narrow = turns.select("conv_id", "turn", "role", "said", fault).groupBy("conv_id", "turn", "role", "said", "fault").agg(F.count("*").alias("copies"))
    narrow = stored(narrow, "turns")
    repeated = narrow.groupBy("said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    later = F.col("first").isNotNull() & (F.col("fault").isNull() | (F.col("fault") != "blank")) & (F.struct("turn") > F.col("first"))
    marked = narrow.join(repeated, "said", "left").withColumn("fault", F.when(later, "duplicate").otherwise(F.col("fault")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("")
    symbols = F.create_map(*[F.lit(x) for (i, breaks), k in SYMBOL_OF.items() for x in (f"{i}{breaks}", k)])
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(symbols[F.concat("initial", F.when(F.col("fault").isNull(), "0").otherwise("1"))])
    order = ["conv_id", "turn", "role", "said"]
    ordered = marked.drop("first").withColumn("initial", initial).withColumn("symbol", symbol).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumns({"place": F.monotonically_increasing_id(), "section": F.spark_partition_id()}), "sections")

    joined = _joined(ordered)
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = EDITS.format(kind=kinds["conv_id"], turn=kinds["turn"])
    edits = ordered.groupBy("section").applyInArrow(lambda table: _edits_of(table, joined), schema)

    texts = turns.select("said", F.col("role").alias("own_role"), "text").distinct()
    stays = F.col("edit").isin("K", "R")
    return edits.join(texts, "said").select(
        "conv_id", "place", "step", "edit", "times",
        F.when(F.col("edit") == "K", F.col("own_role")).otherwise(F.col("role")).alias("role"),
        F.when(stays, F.col("text")).when(F.col("edit") == "I", "").alias("text"),
        "fault", "cost", "illegal", "turn",
    )


REPORT = "conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order, a batch at a time."""
    report, conv_type = None, None
    for batch in batches:
        conv_type = batch.schema.field("conv_id").type
        done = []
        for row in batch.to_pylist():
            if report is None or report["conv_id"] != row["conv_id"]:
                if report:
                    done.append(report)
                report = {"conv_id": row["conv_id"], "turns": None, "audit": [], "digest": hashlib.sha256(), "any": False, **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)}
            if row["turn"] is not None and row["turn"] != report["turns"]:
                report["gaps"] += row["turn"] - report["turns"] - 1 if report["turns"] is not None else 0
                report["turns"] = row["turn"]
            if row["fault"]:
                report[row["fault"]] += row["times"]
            report["illegal"] += row["illegal"]
            report["cost"] += row["cost"]
            report["audit"].append(row["edit"] * row["times"])
            if row["edit"] != "D":
                report["digest"].update(("\n" * report["any"] + f"{row['role']}:{row['text']}").encode())
                report["any"] = True
        if done:
            yield _report_batch(done, conv_type)
    if report:
        yield _report_batch([report], conv_type)


def _report_batch(reports: list[dict], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = {"conv_id": pa.array([r["conv_id"] for r in reports], conv_type)}
    columns |= {n: pa.array([r[n] for r in reports], pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    columns |= {"audit": ["".join(r["audit"]) for r in reports], "repaired_sha256": [r["digest"].hexdigest() for r in reports]}
    return pa.RecordBatch.from_pydict(columns)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: faults, cost and edits of its repair, and a digest of what it leaves.

    `gaps` counts the numbers missing between the first and last turn, `illegal` the pairs of
    neighbouring roles that don't belong together; `audit` lists the edits and `repaired_sha256`
    digests the lines `role:text`.  A digest takes its lines in order, so each conversation's last
    step is a stream through one task, which holds a batch of turns at a time.
    """
    edits = repair_conversations(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(_reports, REPORT.format(kind=kind))
