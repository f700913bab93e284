"""Repair of conversations with missing, repeated, empty or cut-off turns and wrong roles.

A sound conversation may open with a system turn; user and assistant turns
follow in pairs.  Turns are kept (cost 0), given another role (1) or deleted
(2), and empty turns are inserted (5).  Blank and repeated turns must go; a
cut-off turn that stays costs 5.  The cheapest edits win, and of equally cheap
ones those whose letters (K, R, D, I) come first in ASCII order.

Each conversation becomes a string with one symbol per turn.  Re-Pair replaces
the pairs that are frequent among all conversations of a batch by rules.  Every
rule has one min-plus matrix: the cheapest edits between each two states of the
role automaton.  A rule's matrix is the product of those of its two parts, so
what conversations have in common is worked out once.  Edits are ropes that
share their parts; they are spelled out only for the result.

Turns are ordered by turn number (nulls first), role and text.  Null roles and
texts count as one space; a role that starts with none of s, u and a can't be
kept.  Rows with a null conv_id form one conversation.  Equal rows are repeated
turns.  Other columns are ignored, and an empty table gives an empty result.
A conversation's edits are one string, so they must fit in a row; its texts are
only streamed through.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: White space: blank, tab, line breaks, vertical tab and form feed.
SPACES = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: States: nothing yet, after a system, a user and an assistant turn.  What each role leads to.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES = range(4)
SOUND = (0, 3)

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def mark_turns(conversations: DataFrame) -> DataFrame:
    """The turns without their texts, each with its first fault and its symbol.

    Symbols: x for a turn that must go; else the role's initial, or o for
    another role, as a capital if the turn is cut off.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text).alias("text_key"),
                                F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).alias("last"))
    within = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text_key")
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    initial = F.left("role", F.lit(1))
    fault = (F.when(F.col("last") == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (rows.withColumn("fault", fault)
            .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
            .withColumn("position", F.row_number().over(within))
            .withColumn("illegal", ~F.concat(F.lag(initial).over(within), initial).isin("su", "ua", "au"))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(within)))
            .drop("text_key", "last"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: how many faults of each kind it has, and its cheapest repair."""
    turns = mark_turns(conversations)
    count = lambda condition: F.count_if(condition)
    symbols = F.array_sort(F.collect_list(F.struct("position", "symbol")))
    per = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"), F.array_join(F.transform(symbols, lambda x: x["symbol"]), "").alias("symbols"))
    schema = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return per.mapInArrow(_planned, schema.format(per.schema["conv_id"].dataType.simpleString()))


def repair_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair, in order within each partition; conversations are never split over partitions.

    Returns conv_id, turn (null for an inserted one), role, text and edit.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = conversations.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", F.md5("text"))
            .mapInArrow(_repaired, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, edit string"))


def hash_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``turns`` come from :func:`repair_turns`."""
    return turns.mapInArrow(_hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_sequences(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each string of symbols."""
    distinct = sorted(set(sequences))
    matrices = {x: _symbol_matrix(x) for x in "xsuaoSUAO"}
    packed, rules = _re_pair("\n".join(distinct))
    for new, (left, right) in rules.items():
        matrices[new] = _product(matrices[left], matrices[right])
    best = {}
    for sequence, short in zip(distinct, packed.split("\n")):
        parts = [matrices[x] for x in short] + [_ending()]
        while len(parts) > 1:
            parts = [_product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        cost, rope = parts[0][0, 3]
        best[sequence] = cost, "".join(_letters(rope))
    return [best[x] for x in sequences]


def _re_pair(text: str) -> tuple[str, dict[str, str]]:
    """Replace the most frequent pair of symbols by a new one until no pair occurs twice."""
    rules = {}
    while len(text) > 1:
        pairs = Counter(map("".join, zip(text, text[1:])))
        pair, times = max(((p, n) for p, n in pairs.items() if "\n" not in p), key=lambda x: (x[1], x[0]), default=("", 0))
        if times < 2:
            break
        new = chr(0x10000 + len(rules))
        text, rules[new] = text.replace(pair, new), pair
    return text, rules


def _least(found: Matrix, key: tuple[int, int], cost: int, rope: Rope) -> None:
    if key not in found or cost < found[key][0] or cost == found[key][0] and _before(rope, found[key][1]):
        found[key] = cost, rope


@lru_cache
def _inserts() -> Matrix:
    """The fewest inserted turns that lead from one state to another."""
    found: Matrix = {(i, i): (0, "") for i in STATES}
    for _ in STATES:
        for (i, j), (cost, rope) in list(found.items()):
            for role in "ua":
                if j in STEPS[role]:
                    _least(found, (i, STEPS[role][j]), cost + INSERT, rope + "I")
    return found


def _symbol_matrix(symbol: str) -> Matrix:
    """Insert what is needed before a turn, then edit the turn.

    So all edits of the same turns end in a letter other than I, and of two
    different ones neither starts with the other.  Their order then stays the
    same whatever follows.
    """
    edits = [(j, j, DELETE, "D") for j in STATES]
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        edits += [(i, j, extra, "K") for i, j in STEPS.get(symbol.lower(), {}).items()]
        edits += [(i, j, extra + RELABEL, "R") for role in "ua" for i, j in STEPS[role].items()]
    found: Matrix = {}
    for (i, m), (cost, rope) in _inserts().items():
        for start, j, more, letter in edits:
            if start == m:
                _least(found, (i, j), cost + more, rope + letter)
    return found


@lru_cache
def _ending() -> Matrix:
    """Inserts that complete a conversation; both sound ends count as state 3."""
    found: Matrix = {}
    for (i, j), (cost, rope) in _inserts().items():
        if j in SOUND:
            _least(found, (i, 3), cost, rope)
    return found


def _product(left: Matrix, right: Matrix) -> Matrix:
    found: Matrix = {}
    for (i, m), (cost, rope) in left.items():
        for j in STATES:
            if (m, j) in right:
                more, rest = right[m, j]
                _least(found, (i, j), cost + more, (rope, rest))
    return found


def _letters(rope: Rope) -> Iterator[str]:
    parts = [rope]
    while parts:
        part = parts.pop()
        if isinstance(part, str):
            yield from part
        else:
            parts += part[::-1]


def _before(a: Rope, b: Rope) -> bool:
    return a is not b and next((x < y for x, y in zip(_letters(a), _letters(b)) if x != y), False)


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repairs = repair_sequences(batch["symbols"].to_pylist())
        columns = {name: batch[name] for name in batch.schema.names if name != "symbols"}
        yield pa.RecordBatch.from_pydict({**columns, "cost": pa.array([x[0] for x in repairs], pa.int64()), "audit": pa.array([x[1] for x in repairs], pa.string())})


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each plan through the turns that come after it."""
    conv_id, letters, before = None, iter(""), ""

    def inserted() -> Iterator[tuple]:
        """Inserted turns up to the next edit of a given turn, then that edit."""
        nonlocal before
        for letter in letters:
            if letter != "I":
                yield letter
                return
            before = "assistant" if before == "user" else "user"
            yield conv_id, None, before, "", "I"

    batch = None
    for batch in batches:
        out = []
        for row in zip(*(batch[x].to_pylist() for x in ("conv_id", "audit", "turn", "role", "text"))):
            _, audit, turn, role, text = row
            if audit is not None:
                out += inserted()
                conv_id, letters, before = row[0], iter(audit), ""
                continue
            *new, edit = inserted()
            out += new
            if edit == "R":
                role = "assistant" if before == "user" else "user"
            if edit != "D":
                before = {"s": "system", "u": "user", "a": "assistant"}[role[0]]
                out.append((conv_id, turn, role, text, edit))
        yield _turns(out, batch.schema)
    if batch is not None:
        yield _turns(list(inserted()), batch.schema)


def _turns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    kinds = {"conv_id": schema.field("conv_id").type, "turn": schema.field("turn").type, "role": pa.string(), "text": pa.string(), "edit": pa.string()}
    return pa.RecordBatch.from_pylist([dict(zip(kinds, row)) for row in rows], pa.schema(kinds.items()))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, schema = None, None, None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
        done = []
        for conv_id, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest:
                    done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, "repaired_sha256": digest.hexdigest()}], schema)
