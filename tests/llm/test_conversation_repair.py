"""Conversation repair against trying all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from monsoon.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def every_edit(turns):
    """Least cost and edits of ``(initial, fault)`` turns, by trying all edits with up to three insertions at a place."""

    @cache
    def ways(at, roles):
        if at == len(turns):
            endings = [(2 * n, "I" * n, roles + more) for n, more in insertions()]
            return [(cost, edits) for cost, edits, whole in endings if SOUND.fullmatch(whole)]
        initial, fault = turns[at]
        found = []
        for n, more in insertions():
            before = roles + more
            options = [(3, "D", before)]
            if fault != repair.WORTHLESS:
                extra = int(fault == repair.BROKEN_OFF)
                options += [(extra, "K", before + initial), (2 + extra, "R", before + "u"), (2 + extra, "R", before + "a")]
            for cost, edit, then in options:
                if re.fullmatch(r"s?(ua)*u?", then):
                    found += [(2 * n + cost + c, "I" * n + edit + e) for c, e in [min(ways(at + 1, then))]]
        return found or [(10**6, "")]

    def insertions():
        return [(0, ""), (1, "u"), (1, "a"), (2, "ua"), (2, "au"), (3, "uau"), (3, "aua")]

    return min(ways(0, ""))


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(4)
    cases = [[(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randint(0, 6))] for _ in range(600)]
    symbols = [bytes(4 * fault + repair.ROLES.get(initial, 0) for initial, fault in case) for case in cases]
    for case, found in zip(cases, repair.cheapest_edits(symbols), strict=True):
        assert found == every_edit(tuple(case)), case


def test_long_conversations_are_cut_without_a_seam(monkeypatch):
    rng = random.Random(6)
    symbols = [bytes(rng.choices(range(12), k=rng.choice([3, 40, 900]))) for _ in range(30)]
    whole = repair.cheapest_edits(symbols)
    monkeypatch.setattr(repair, "BLOCK", 17)
    assert repair.cheapest_edits(symbols) == whole


def test_repaired_tables(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Yes?"),
        (2, 0, "assistant", "So."),
        (2, 3, "assistant", "So."),
        (2, 4, "user", "cut"),
        (2, None, "user", " \t"),
        (3, 5, None, None),
        (None, 1, "system", "Be kind!"),
        (None, 2, "user", "Hi."),
        (None, 3, "user", "Hi there."),
    ]
    turns = spark.createDataFrame([(*r, "old") for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_digests(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Yes?")),
        2: (2, 1, 1, 1, 1, 11, "DIKDD", digest("user:\nassistant:So.")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 1, 2, "KKR", digest("system:Be kind!\nuser:Hi.\nassistant:Hi there.")),
    }
    assert repair.repair_digests(turns.limit(0)).count() == 0
