"""Conversation repair; all chat turns are made up for the test."""

import hashlib
import random
from itertools import product

from rollcall.llm.conversation_repair import COSTS, _Conversation, lightest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, step string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_repair(turns, longest):
    """Cost and edits of all repairs with at most so many edits."""
    for length in range(len(turns), longest + 1):
        for edits in product("DIKR", repeat=length):
            if length - edits.count("I") != len(turns):
                continue
            cost, at, last = sum(COSTS[e] for e in edits), 0, ""
            for edit in edits:
                turn = "x" if edit == "I" else turns[at]
                at += edit != "I"
                if edit == "D":
                    continue
                cost += 3 * (turn.isupper() and edit != "I")
                said = turn.lower() if edit == "K" else NEXT[last][-1]
                if turn == "-" or said not in NEXT[last]:
                    break
                last = said
            else:
                if last in ("", "a"):
                    yield cost, "".join(edits)


def test_lightest_edits_equal_all_edits_tried():
    for length in range(5):
        for turns in product("suaUx-" if length < 4 else "suU-", repeat=length):
            (cost, _, edits), = lightest_edits("".join(turns), ((0, 0, ""),), True)
            assert (cost, edits) == min(every_repair(turns, length + 2)), turns


def test_pieces_of_a_long_conversation_equal_the_whole():
    chance = random.Random(5)
    for _ in range(20):
        codes = "".join(chance.choice("uauauauaUAsx-") for _ in range(700))
        conversation, steps = _Conversation(1), []
        role = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
        for i, code in enumerate(codes):
            steps += conversation.add(i, role[code.lower()], "" if code == "-" else f"{i}" if code.isupper() else f"{i}.", False)
        steps += conversation.settle(True)
        (cost, _, edits), = lightest_edits(codes, ((0, 0, ""),), True)
        assert ("".join(step[2] for step in steps), sum(step[3] for step in steps)) == (edits, cost)


def test_report_by_hand(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Yes"),          # truncated, and no answer
            (2, 0, "user", "A."), (2, 0, "user", "A."), (2, 1, "assistant", " \n"), (2, None, "system", "S."),
            (3, None, None, None), (None, 7, "assistant", "So.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 0, 1, 0, 4, "KKD", sha("user:Hi.", "assistant:Yes.")),
        2: (0, 1, 1, 0, 1, 11, "KKDDI", sha("system:S.", "user:A.", "assistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha()),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:", "assistant:So.")),
    }


def test_repaired_turns_are_whole(spark):
    long_text = "word " * 200_000 + "end."
    turns = spark.createDataFrame([(1, 0, "assistant", "First!", "x"), (1, 1, "assistant", long_text, "x")], SCHEMA)
    got = [(r.edit, r.role, r.text) for r in repaired_turns(turns).collect()]
    assert got == [("R", "user", "First!"), ("K", "assistant", long_text)]
    assert repaired_turns(turns.limit(0)).count() == 0
