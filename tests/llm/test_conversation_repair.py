"""Repairs against a search through all edits.  All conversations here are made up for the test."""

import hashlib
import itertools
import random
import re

from lakeforge.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, position string, symbol string"


def conversations(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA)


def every_repair(symbols):
    """Cost and letters of each sound outcome with at most two inserted turns in a row."""
    options = []
    for symbol in symbols:
        extra = 5 * symbol.isupper()
        edits = [("D", "", 2)]
        if symbol != "x":
            edits += [("R", role, 1 + extra) for role in "ua"] + [("K", symbol.lower(), extra)]
        options.append(edits)
    inserts = [("I" * n, role, 5 * n) for n, role in ((0, ""), (1, "u"), (1, "a"), (2, "ua"), (2, "au"))]
    steps = [inserts] + [x for edits in options for x in (edits, inserts)]
    for choice in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(x[1] for x in choice)):
            yield sum(x[2] for x in choice), "".join(x[0] for x in choice)


def test_repairs_are_the_cheapest_and_first_of_all():
    short = ["".join(x) for n in range(3) for x in itertools.product("xsuaoSUAO", repeat=n)]
    rng = random.Random(1)
    short += ["".join(rng.choices("xsuaoUA", k=3)) for _ in range(25)]
    assert repair.repair_sequences(short) == [min(every_repair(x)) for x in short]


def test_shared_rules_change_nothing():
    rng = random.Random(2)
    many = ["".join(rng.choices("xsuaUA", [1, 1, 8, 8, 1, 1], k=rng.randrange(40))) for _ in range(200)] + ["ua" * 20_000 + "u"]
    assert repair.repair_sequences(many) == [repair.repair_sequences([x])[0] for x in many]
    packed, rules = repair._re_pair("\n".join(many))
    for new in reversed(rules):
        packed = packed.replace(new, rules[new])
    assert packed == "\n".join(many)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "assistant", "and"),
            (2, None, "system", "Be kind."), (2, 1, "assistant", "Yes?\n"), (3, 1, None, None), (None, 7, "user", "Ok."), (None, 8, "tool", "Done.")]
    data = conversations(spark, rows).repartition(4)
    plans = repair.plan_repairs(data)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {1: (2, 0, 1, 1, 2, 4, "KDKD"), 2: (0, 0, 0, 0, 1, 1, "RK"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "KR")}
    turns = repair.repair_turns(data, plans)
    assert [tuple(r) for r in turns.where("conv_id IS NULL").collect()] == [(None, 7, "user", "Ok.", "K"), (None, 8, "assistant", "Done.", "R")]
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in repair.hash_conversations(turns).collect()}
    assert hashes == {1: hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest(), 2: hashlib.sha256(b"user:Be kind.\nassistant:Yes?\n").hexdigest(),
                      None: hashlib.sha256(b"user:Ok.\nassistant:Done.").hexdigest()}


def test_inserted_turns_stand_in_their_place(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(8)]
    data = conversations(spark, rows)
    plans = repair.plan_repairs(data)
    turns = [tuple(r) for r in repair.repair_turns(data, plans).collect()]
    assert [x[2] for x in turns] == ["user", "assistant"] * (len(turns) // 2)
    assert plans.first()["audit"] == "".join(["D", "K" * 6, "D"])


def test_empty_table(spark):
    data = conversations(spark, [])
    plans = repair.plan_repairs(data)
    assert plans.count() == 0 and repair.hash_conversations(repair.repair_turns(data, plans)).count() == 0
