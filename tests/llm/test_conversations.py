"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

import random
from functools import cache

from cerebra.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def slow_repair(rows):
    """(faults, cost, audit, repaired) of (turn, role, text) rows by trying every edit at every turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if any(r[1:] == (role, text) for r in rows[:i])
                      else "truncated" if shown[-1] not in ".!?" else None)

    @cache
    def best(i, last, inserted):
        """Least (cost, audit, turns) from row i on, after a turn of role initial ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, edit, turn, at, inserts):
            if turn and turn[0][:1] not in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                return
            rest = best(at, turn[0][:1] if turn else last, inserts)
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((turn,) if turn else ()) + rest[2]))

        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", None, i + 1, 0)
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role[:1] in ("s", "u", "a"):
                    add(more, "K", (role, text), i + 1, 0)
                for new in ("user", "assistant"):
                    add(1 + more, "R", (new, text), i + 1, 0)
        if inserted < 3:
            for new in ("user", "assistant"):
                add(5, "I", (new, ""), i, inserted + 1)
        return min(found) if found else None

    return faults, *best(0, "", 0)


def results(turns):
    report, repaired = repair_conversations(turns)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, texts


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(5)
    data = {}
    for conv in range(400):
        data[conv] = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                       rng.choice(["Yes.", "No!", "Why?", "cut off", "so \n", " \t", None, f"Turn {i}."]))
                      for i in range(rng.randint(1, 7))]
    rows = [(c, *r) for c, rs in data.items() for r in rs]
    report, texts = results(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert len(report) == len(data)
    for conv, rs in data.items():
        faults, cost, audit, repaired = slow_repair(rs)
        got = report[conv]
        assert (got.cost, got.audit) == (cost, audit), rs
        assert tuple(texts.get(conv, ())) == repaired
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        known = {r[0] for r in rs} - {None}
        assert got.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        initials = "".join((r[1] or " ")[0] for r in sorted(rs, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")))
        assert got.illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_long_conversations_and_rows_without_id(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(5000)] + [(None, 1, "user", "Hello."), (None, 2, None, None)]
    report, texts = results(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS cost", "'x' AS position"))
    assert report[1].audit == "K" * 5000 and report[1].cost == 0 and len(texts[1]) == 5000
    assert report[None].audit == "DD" and report[None].cost == 4
    assert all(t.count() == 0 for t in repair_conversations(spark.createDataFrame([], SCHEMA)))
