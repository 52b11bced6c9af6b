"""Repairs of damaged conversations against an exhaustive search."""

import hashlib
import heapq
import itertools

from cinerank.llm import conversation_repair as repair


def cheapest_of_all(marks):
    """Cost and edits of the best repair, by trying every way in order of cost, then edits."""
    tried = [(0, "", 0, "")]
    while True:
        cost, edits, place, roles = heapq.heappop(tried)
        if place == len(marks) and roles.removeprefix("s") == "ua" * (len(roles.removeprefix("s")) // 2) and roles != "s":
            return cost, edits
        for role in "ua":
            heapq.heappush(tried, (cost + 3, edits + "I", place, roles + role))
        if place < len(marks):
            mark = marks[place]
            heapq.heappush(tried, (cost + 4, edits + "D", place + 1, roles))
            if mark != "x":
                extra = 3 * mark.isupper()
                heapq.heappush(tried, (cost + extra, edits + "K", place + 1, roles + mark.lower()))
                for role in "ua":
                    heapq.heappush(tried, (cost + extra + 3, edits + "R", place + 1, roles + role))
        tried = [t for t in tried if t[3] == "" or t[3].removeprefix("s") == ("ua" * len(t[3]))[:len(t[3].removeprefix("s"))]]
        heapq.heapify(tried)


def test_plans_equal_an_exhaustive_search(monkeypatch):
    for marks in map("".join, itertools.chain.from_iterable(itertools.product("suaUx", repeat=n) for n in range(5))):
        cost, edits = cheapest_of_all(marks)
        for piece in (2, 16):
            monkeypatch.setattr(repair, "PIECE_TURNS", piece)
            assert repair.plan_edits(marks) == edits, marks
            assert sum(step[1] for step in repair.carry_out(marks)) == cost


def test_long_conversations_are_repaired():
    assert repair.plan_edits("ua" * 50_000) == "KK" * 50_000
    assert sum(step[1] for step in repair.carry_out("u" * 1000)) == 1500


def test_report_of_made_up_turns(spark):
    """Turns made up for the test, with every fault, nulls and repeated rows."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, 0, "user", "Hi."), (2, 3, "user", "  "),
            (2, 3, "user", "Hi."), (2, 4, "assistant", "so"), (3, None, None, None), (None, 7, "assistant", "Ok!"),
            (4, 1, "system", "S."), (4, 1, "system", "S."), (4, 2, "tool", "T?\n")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as place")
    listed = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,), (None,)], "conv_id bigint")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(turns, listed).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Yes.")),
        2: (2, 1, 1, 1, 2, 11, "KDDK", digest("user:Hi.\nassistant:so")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 1, 0, 2, 10, "KDIR", digest("system:S.\nuser:\nassistant:T?\n")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Ok!"))}
    repaired = repair.repair_conversations(turns).where("conv_id = 2").orderBy("step").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [
        ("K", "user", "Hi."), ("D", "user", "  "), ("D", "user", "Hi."), ("K", "assistant", "so")]
    assert repair.repair_report(turns.where("false"), listed.where("false")).count() == 0
