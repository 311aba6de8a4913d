"""Repair of conversations against a search over all edits; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from cropcast.llm.conversation_repair import KINDS, MUST_GO, cheapest_edits, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def by_search(kinds):
    """The least (cost, edits) of all ways to edit a conversation, as an unpruned search by state finds them."""
    best = {("", ""): (0, "")}  # (roles that matter, unused) -> cost and edits

    def state(roles):
        return "s" if roles == "s" else roles[-1:]

    def with_inserts(found):
        for _ in range(3):
            for roles, (cost, edits) in list(found.items()):
                role = "a" if roles == "u" else "u"
                found[role] = min(found.get(role, (10**9, "")), (cost + 5, edits + "I"))
        return found

    best = with_inserts({"": (0, "")})
    for kind in kinds:
        found = {}

        def reach(roles, option):
            found[roles] = min(found.get(roles, (10**9, "")), option)

        for roles, (cost, edits) in best.items():
            reach(roles, (cost + 2, edits + "D"))
            if KINDS[kind]:
                letter, broken = KINDS[kind]
                if (roles, letter) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                    reach(letter, (cost + 5 * broken, edits + "K"))
                reach("a" if roles == "u" else "u", (cost + 1 + 5 * broken, edits + "R"))
        best = with_inserts(found)
    return min(best[roles] for roles in ("", "a") if roles in best)


def test_edits_equal_a_search():
    rng = random.Random(5)
    some = [kinds for n in range(4) for kinds in itertools.product(range(len(KINDS)), repeat=n)]
    some += [[rng.randrange(len(KINDS)) for _ in range(rng.randint(4, 23))] for _ in range(1500)]
    some += [[rng.choice([0, 2, 4, MUST_GO]) for _ in range(rng.randint(4, 40))] for _ in range(1500)]
    for kinds in some:
        cost, edits = cheapest_edits(bytes(kinds))
        assert (cost, "".join(edits)) == by_search(kinds), kinds


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 3, "user", "What?"), (2, 3, "user", "What?"), (2, 5, "assistant", " \t"), (2, 6, "assistant", "This is cut"), (2, 7, "assistant", "That. \n"),
    (3, None, None, None), (4, 1, "assistant", "Alone."), (5, 0, "tool", "42."), (5, 1, "user", "So?"),
    (None, 0, "user", "No id."), (None, 1, "assistant", "Still one."),
]


def test_report_and_turns(spark):
    turns = spark.createDataFrame([(*row, "x") for row in ROWS], "conv_id long, turn long, role string, text string, place string").repartition(4)
    more = spark.createDataFrame([(k,) for k in [1, 1, 2, 3, 4, 5, 9, None]], "conv_id long")
    found = {row["conv_id"]: row for row in repair_report(turns, more).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {k: [row[name] for name in names] for k, row in found.items()} == {
        1: [0, 0, 0, 0, 0, 0, "KKK"],
        2: [1, 1, 1, 1, 3, 6, "KDDDK"],
        3: [0, 1, 0, 0, 0, 2, "D"],
        4: [0, 0, 0, 0, 0, 2, "D"],
        5: [0, 0, 0, 0, 1, 2, "RR"],
        9: [0, 0, 0, 0, 0, 0, ""],
        None: [0, 0, 0, 0, 0, 0, "KK"],
    }
    texts = {k: [] for k in found}
    for row in repaired_turns(turns).orderBy("conv_id", "place").collect():
        assert row["place"] == len(texts[row["conv_id"]])
        texts[row["conv_id"]].append(f"{row['role']}:{row['text']}")
    assert texts[2] == ["user:What?", "assistant:That. \n"] and texts[5] == ["user:42.", "assistant:So?"] and texts[3] == []
    for k, row in found.items():
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(texts[k]).encode()).hexdigest()
    assert repair_report(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(40_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = repair_report(turns.where("turn % 1000 <> 5")).first()
    assert (row["gaps"], row["cost"], row["illegal"]) == (40, 80, 40) and len(row["audit"]) == 39_960
