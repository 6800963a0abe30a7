import random
import re

from pyspark.sql import functions as F

from storelens.llm import conversations
from storelens.llm.conversations import best_way, piece_edits, repair_conversations

# All turns in this file are made up for the tests.


def brute_force(turns):
    """Cost and letters of the first of the cheapest edits, by trying all."""
    best = (4 * len(turns), "D" * len(turns))

    def go_on(k, inserted, cost, edits, roles):
        nonlocal best
        if cost > best[0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if inserted <= len(turns):
            for role in "ua":
                go_on(k, inserted + 1, cost + 3, edits + "I", roles + role)
        if k < len(turns):
            role, fault = turns[k]
            go_on(k + 1, inserted, cost + 4, edits + "D", roles)
            if fault not in "bd":
                more = 3 * (fault == "t")
                go_on(k + 1, inserted, cost + more, edits + "K", roles + role)
                for role in "ua":
                    go_on(k + 1, inserted, cost + more + 3, edits + "R", roles + role)

    go_on(0, 0, 0, "", "")
    return best


def test_edits_equal_those_of_trying_all_in_one_piece_or_many():
    rng = random.Random(6)
    for _ in range(400):
        turns = [rng.choice("suau?") + rng.choice("---tbd") for _ in range(rng.randrange(1, 6))]
        for size in (1, 2, 9):
            ways = [piece_edits("".join(turns[k : k + size])) for k in range(0, len(turns), size)]
            assert "".join(edits for _, edits in best_way(ways)) == brute_force(turns)[1]


def repaired(rows):
    steps = sorted(repair_conversations(rows).collect(), key=lambda r: (r.conv_id, r.place, r.step))
    return {conv: [(r.edit, r.turn, r.role, r.text, r.fault, r.misplaced, r.cost) for r in steps if r.conv_id == conv] for conv in {r.conv_id for r in steps}}


def test_each_fault_and_edit(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi!"),
        (2, 1, "user", "One."), (2, 2, "user", "One."), (2, 2, "user", "One."), (2, 3, "assistant", " \n"), (2, None, "assistant", "Early."),
        (3, 0, "user", "And then"), (3, 1, None, None), (4, 0, "tool", "Ten."), (4, 1, "assistant", "Ten it is."), (None, 0, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("own"))
    assert repaired(turns) == {
        1: [("K", 0, "system", "Be brief.", None, False, 0), ("K", 1, "user", "Hello?", None, False, 0), ("K", 3, "assistant", "Hi!", None, False, 0)],
        2: [("I", None, "user", "", None, False, 3), ("K", None, "assistant", "Early.", None, False, 0), ("K", 1, "user", "One.", None, False, 0),
            ("D", 2, "user", "One.", "duplicate", True, 4), ("D", 2, "user", "One.", "duplicate", True, 4), ("D", 3, "assistant", " \n", "blank", False, 4),
            ("I", None, "assistant", "", None, False, 3)],
        3: [("D", 0, "user", "And then", "truncated", False, 4), ("D", 1, "", "", "blank", True, 4)],
        4: [("R", 0, "user", "Ten.", None, False, 3), ("K", 1, "assistant", "Ten it is.", None, True, 0)],
    }
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations_are_repaired_piece_by_piece(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(conv, k, rng.choice(["user", "assistant"]), f"Text {k if rng.random() < 0.9 else 0}" + rng.choice([".", ".", ""])) for conv in (1, 2) for k in range(3 * conversations.PIECE)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    split = repaired(turns)
    monkeypatch.setattr(conversations, "PIECE", 10**9)
    assert split == repaired(turns.coalesce(1)) and len(split[1]) >= 3000
