"""Duplicate cases against a comparison of all pairs of made-up cases."""

import random

from vigil.operators.components import components

SCHEMA = "case_id long, sex string, country string, age double, drugs array<string>, reactions array<string>"


def _plain_groups(cases):
    group = {c[0]: c[0] for c in cases}
    linked = set()

    def top(c):
        while group[c] != c:
            c = group[c]
        return c

    for i, x in enumerate(cases):
        for y in cases[:i]:
            if None in x[1:4] or x[1:4] != y[1:4]:
                continue
            a, b = ({("d", n) for n in c[4]} | {("r", n) for n in c[5]} for c in (x, y))
            if 5 * len(a & b) >= 4 * len(a | b):
                linked |= {x[0], y[0]}
                low, high = sorted((top(x[0]), top(y[0])))
                group[high] = low
    tops = [top(c) for c in sorted(linked)]
    return {(c, t, tops.count(t)) for c, t in zip(sorted(linked), tops)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(3, 40)] + [(-5, 100), (100, -5), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 3) for i in range(3, 41)} | {(-5, -5), (100, -5)}
