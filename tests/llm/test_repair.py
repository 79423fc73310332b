"""Small invented transcripts, checked against all possible repairs."""

import hashlib
import random

import pytest

from moodstream.llm import repair

ROWS = "conv_id long, turn long, role string, text string, audit string, cost int"


def all_repairs(roles, faults):
    """Every repair with at most two insertions in a row, as (price, letters, roles)."""

    def go(at, out, price, letters, inserted):
        if at == len(roles):
            body = out[1:] if out[:1] == "s" else out
            if body == "ua" * (len(body) // 2) and (body or not out):
                yield price, letters, out
        if inserted < 2:
            for role in "ua":
                yield from go(at, out + role, price + 5, letters + "I", inserted + 1)
        if at < len(roles):
            yield from go(at + 1, out, price + 2, letters + "D", 0)
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                yield from go(at + 1, out + roles[at], price + extra, letters + "K", 0)
                for role in "ua":
                    yield from go(at + 1, out + role, price + extra + 1, letters + "R", 0)

    return min(go(0, "", 0, "", 0))


@pytest.mark.parametrize("window", [1, 2, 32])
def test_cheapest_and_first_repair(monkeypatch, window):
    monkeypatch.setattr(repair, "WINDOW_ROWS", window)
    r = random.Random(window)
    for _ in range(60):
        n = r.randrange(4)
        roles, faults = ("".join(r.choices(x, k=n)) for x in ("suuaaax", "bdt-----"))
        assert repair.cheapest_repair(roles, faults) == all_repairs(roles, faults)[:2]


def test_faults_edits_and_texts(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x", 1),
        (1, 1, "user", "Hi!", "x", 1),
        (1, 1, "user", "Hi!", "x", 1),
        (1, 4, "user", "Well. ", "x", 1),
        (2, None, "user", "Why?", None, None),
        (2, 7, "assistant", "Because", None, None),
        (3, 0, None, None, None, None),
        (None, 0, "", "No role.", None, None),
        (None, 1, "assistant", "Yes.", None, None),
    ]
    table = spark.createDataFrame(rows, ROWS)
    plans = repair.plan_repairs(spark, table)
    assert {tuple(r) for r in plans.collect()} == {
        (1, 2, 0, 1, 0, 2, 3, "KKDR"),
        (2, 0, 0, 0, 1, 0, 4, "DD"),
        (3, 0, 1, 0, 0, 0, 2, "D"),
        (None, 0, 0, 0, 0, 1, 1, "RK"),
    }
    turns = repair.repaired_turns(table, plans)
    texts = {1: "system:Be kind.\nuser:Hi!\nassistant:Well. ", None: "user:No role.\nassistant:Yes."}
    assert "\n".join(f"{r['role']}:{r['text']}" for r in turns.filter("conv_id = 1").orderBy("place").collect()) == texts[1]
    assert {tuple(r) for r in repair.transcript_digests(turns).collect()} == {
        (k, hashlib.sha256(v.encode()).hexdigest()) for k, v in texts.items()
    }


def test_a_long_transcript_and_an_empty_table(spark):
    long = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0 OR id % 31 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    plans = repair.plan_repairs(spark, long)
    assert plans.first()["audit"].count("R") == plans.first()["cost"] > 300
    assert repair.repaired_turns(long, plans).count() == 20_000
    none = spark.createDataFrame([], ROWS)
    assert repair.repaired_turns(none, repair.plan_repairs(spark, none)).count() == 0
