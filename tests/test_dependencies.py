"""Nearly determined columns, against a count of every rule in Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from vigil.operators import dependencies
from vigil.operators.dependencies import nearly_determined
from vigil.plans.rule_suggestions import quality_rule_suggestions


def counted(rows: list[tuple], share: float = 0.98) -> list[tuple]:
    """All rules by their definition."""
    n, width, found = len(rows), len(rows[0]) if rows else 0, {}
    for size in range(3):
        for chosen in combinations(range(width), size):
            keys = [tuple(r[c] for c in chosen) for r in rows]
            for d in set(range(width)) - set(chosen):
                best: dict = {}
                for (key, _), count in Counter(zip(keys, (r[d] for r in rows), strict=True)).items():
                    best[key] = max(best.get(key, 0), count)
                kept = sum(best.values())
                smaller = any((s, d) in found for k in range(size) for s in combinations(chosen, k))
                if kept / n >= share and not smaller and (not size or 2 * len(best) <= n):
                    found[chosen, d] = n - kept
    return [(chosen, d, e, (n - e) / n) for (chosen, d), e in sorted(found.items())]


def test_rules_equal_a_full_count(spark):
    draw = random.Random(3)
    rows = []
    for i in range(600):
        a, b = draw.choice(["x", "y", "", None]), draw.choice("pqrst")
        rows.append((a, b, f"{a}{b}" if i % 60 else "odd", str(a) if i % 150 else None, "same" if i % 80 else None, str(i % 290), str(i)))
    rows += rows[:20]
    names = ["a", "b.c", "both", "from a", "constant", "often", "key"]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in names))
    got = nearly_determined(table)
    assert got == counted(rows)
    assert {((), 4), ((0,), 3), ((0, 1), 2)} <= {rule[:2] for rule in got}
    assert nearly_determined(table.where("false")) == []
    assert nearly_determined(table.limit(1)) == [((), d, 0, 1.0) for d in range(len(names))]


def test_unrelated_columns_are_never_grouped(spark, monkeypatch):
    grouped, count = [], dependencies._exceptions

    def noted(cells, rules, parts):
        grouped.extend(rules)
        return count(cells, rules, parts)

    monkeypatch.setattr(dependencies, "_exceptions", noted)
    # Rows lie in the order of their day, as flights do.
    table = spark.range(20000).selectExpr("id div 2500 as day", "pmod(xxhash64(id, 1), 5) as a", "pmod(xxhash64(id, 2), 4) as b")
    assert nearly_determined(table) == []
    assert grouped == []


def test_suggestions_for_raw_tables(spark, sf0001):
    got = {tuple(r) for r in quality_rule_suggestions(spark, sf0001).collect()}
    for name in ("airports", "planes", "retail"):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        names = table.column_names
        rows = list(zip(*(table[c].to_pylist() for c in names), strict=True))
        expected = {(name, *(*(names[c] for c in chosen), None, None)[:2], names[d], e, s) for chosen, d, e, s in counted(rows)}
        assert {r for r in got if r[0] == name} == expected
