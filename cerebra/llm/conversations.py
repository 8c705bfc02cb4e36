"""Cheapest repair of conversations whose turns were lost, repeated, cut or given the wrong role."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerebra.session import new_work_dir

SPACES = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# A sound conversation is empty, or an optional system turn and then pairs of user and assistant turns.
# State: (turn that may come next, state after it).
START, SYSTEM, USER, ASSISTANT = range(4)
GRAMMAR = [("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER)]

# A node of the automaton: for each state, the cost to finish from here and the first edit on the way.
Node = tuple[list[int], list[str]]
END: Node = ([0, 2 * INSERT, INSERT, 0], ["", "I", "I", ""])


def _plain(turns: DataFrame) -> DataFrame:
    """The columns of ``turns`` that matter here, with null roles and texts as empty ones."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with position in the conversation and first fault.

    Turns are ordered by turn (null first), role and text.  ``fault`` is blank
    for a text without a visible character, duplicate for a role and text seen
    earlier, truncated for a text that does not end in ``.``, ``!`` or ``?``,
    else null.
    """
    turns = turns.withColumn("position", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
    copy_no = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position"))
    shown = F.rtrim("text", F.lit(SPACES))
    return turns.withColumn("fault", F.when(shown == "", "blank").when(copy_no > 1, "duplicate")
                            .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _signature(role: Column, fault: Column) -> Column:
    """One letter for what a turn means to the repair: its role, upper case if truncated; - if it has to go."""
    initial = F.left(role, F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(letter)).otherwise(letter)


def prepend(letter: str, rest: Node) -> Node:
    """The node for a turn followed by what ``rest`` stands for."""
    onward, _ = rest
    must_go, role = letter == "-", letter.lower()
    penalty = TRUNCATED if letter.isupper() else 0
    edits = []
    for state, (expected, then) in enumerate(GRAMMAR):
        found = {"D": onward[state] + DELETE}
        if not must_go:
            found["R"] = onward[then] + RELABEL + penalty
            if role == expected:
                found["K"] = onward[then] + penalty
            elif role == "s" and state == START:
                found["K"] = onward[SYSTEM] + penalty
        edits.append(found)
    cost = [min(found.values()) for found in edits]
    for _ in GRAMMAR:  # inserted turns lead from state to state before the same turn
        cost = [min(c, INSERT + cost[then]) for c, (_, then) in zip(cost, GRAMMAR)]
    first = []
    for state, (_, then) in enumerate(GRAMMAR):
        edits[state]["I"] = INSERT + cost[then]
        first.append(min(e for e, c in edits[state].items() if c == cost[state]))
    return cost, first


def walk(signature: str, nodes: list[Node]) -> tuple[int, str, list[int], list[str]]:
    """(cost, audit, source, roles): ``nodes[k]`` is the node of the last k turns.

    ``source`` has the position of each repaired turn, 0 for an inserted one, and
    ``roles`` its new role letter, null where the turn keeps its role.
    """
    state, left, audit, source, roles = START, len(signature), [], [], []
    cost = nodes[left][0][START]
    while edit := nodes[left][1][state]:
        audit.append(edit)
        expected, then = GRAMMAR[state]
        if edit != "D":
            source.append(0 if edit == "I" else len(signature) - left + 1)
            roles.append(None if edit == "K" else expected)
            kept_system = edit == "K" and signature[-left].lower() == "s"
            state = SYSTEM if kept_system else then
        left -= edit != "I"
    return cost, "".join(audit), source, roles


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of conversations that come sorted by their reversed signature.

    Signatures with a common ending are neighbours, so the automaton is a stack:
    the nodes of the common ending stay, and each node is computed once.
    """
    last, nodes, repair = "", [END], walk("", [END])
    for batch in batches:
        found, kept = [], [c for c in batch.schema.names if c != "backwards"]
        for backwards in batch.column("backwards").to_pylist():
            if backwards != last:
                shared = next((i for i, (a, b) in enumerate(zip(last, backwards)) if a != b), min(len(last), len(backwards)))
                del nodes[shared + 1:]
                for letter in backwards[shared:]:
                    nodes.append(prepend(letter, nodes[-1]))
                last, repair = backwards, walk(backwards[::-1], nodes)
            found.append(repair)
        cost, audit, source, roles = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
             pa.array(source, pa.list_(pa.int32())), pa.array(roles, pa.list_(pa.string()))],
            [*kept, "cost", "audit", "source", "roles"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns.  Before the turns of each conversation comes a row with its edits."""
    conv_id, edits, position, done = None, [], 0, 0
    names = {"u": "user", "a": "assistant"}

    def inserted_last() -> list[tuple]:
        return [(conv_id, i + 1, names[edits[i][1]], "") for i in range(done, len(edits))]

    def rows(out: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        types = [like.schema.field("conv_id").type, pa.int32(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])

    batch = None
    for batch in batches:
        out = []
        for key, role, text, sources, roles in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "source", "roles"))):
            if sources is not None:
                out += inserted_last()
                conv_id, edits, position, done = key, list(zip(sources, roles)), 0, 0
                continue
            position += 1
            while done < len(edits) and edits[done][0] in (0, position):
                source, letter = edits[done]
                done += 1
                out.append((conv_id, done, names.get(letter, role), text if source else ""))
                if source:
                    break
        yield rows(out, batch)
    if batch is not None:
        yield rows(inserted_last(), batch)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cheapest edits that turn each conversation of ``turns`` (conv_id, turn, role, text) into a sound one.

    A sound conversation is an optional system turn and then one or more pairs
    of user and assistant turns, or nothing.  Keeping a turn is free, changing
    its role costs 1, deleting it 2, inserting an empty one 5.  Blank and
    duplicate turns have to go; a truncated turn that stays costs 5 more.  Of
    equally cheap repairs the one whose audit sorts first is taken.

    Returns two tables.  The report has a row for each conversation: conv_id;
    gaps, the turn numbers missing between its first and last; blank, duplicate
    and truncated, its turns by first fault; illegal, neighbours whose roles may
    not follow each other; cost; and audit, the initials of the edits (Keep,
    Rerole, Delete, Insert) in order.  The repaired turns are conv_id, position,
    role and text; those of a conversation follow each other in one partition.

    Rows without conv_id are one conversation.  Null roles and texts count as
    empty; repeated rows are duplicates; an empty table gives empty results;
    other columns are ignored.  Long texts take part in sorts only, never in a
    group held in memory; of a conversation one task holds a letter a turn.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "conversations")
    turns = _plain(turns)

    in_order = Window.partitionBy("conv_id").orderBy("position")
    both = F.concat(F.left(F.lag("role").over(in_order), F.lit(1)), F.left("role", F.lit(1)))
    seen = placed_turns(turns).select(
        "conv_id", "position", "turn", "fault", _signature(F.col("role"), F.col("fault")).alias("letter"),
        (F.lag("position").over(in_order).isNotNull() & ~both.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"))
    letters = F.sort_array(F.collect_list(F.struct((-F.col("position")).alias("from_end"), "letter")))
    seen.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), F.array_join(letters["letter"], "").alias("backwards")).write.parquet(f"{folder}/reports")
    reports = spark.read.parquet(f"{folder}/reports")

    dealt = reports.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards")
    kept = [f for f in reports.schema if f.name != "backwards"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    dealt.mapInArrow(_repairs, f"{schema}, cost long, audit string, source array<int>, roles array<string>").write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")

    # The edits of a conversation come before its turns, which come in their order.
    together = repairs.select("conv_id", "source", "roles").unionByName(turns, allowMissingColumns=True)
    together = together.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("source").isNull(), F.asc_nulls_first("turn"), "role", "text")
    repaired = together.mapInArrow(_apply, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position int, role string, text string")
    return repairs.drop("source", "roles"), repaired
