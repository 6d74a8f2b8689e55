"""Misspelt names and drug interactions against plain loops over all names and reports."""

import math
import random
import re
from itertools import combinations

import pytest

from pharmasig.operators.interactions import drug_interactions
from pharmasig.operators.spelling import misspelt_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, name, n):
    for _ in range(n):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "X", "É", " ", "7"]) + name[at + rng.randrange(2) :]
    return name


def test_every_misspelling_is_found(spark):
    rng = random.Random(9)
    # Made-up names of one to sixty characters, and up to three edits of each.
    common = ["A", "AB", "ÇA", "ALPHA", "ALPHAS", "DRUG 20 MG", "DRUG 40 MG"] + ["".join(rng.choices("ABEILMNOX ", k=k)).strip() + "Q" for k in (3, 6, 7, 8, 9, 12, 20, 60) for _ in range(3)]
    names = {name: rng.randrange(10, 400) for name in common}
    for name in common:
        for n in (1, 1, 2, 2, 3):
            names.setdefault(changed(rng, name, n), rng.randrange(1, 12))
    want = set()
    for name, reports in names.items():
        found = []
        for other, more in names.items():
            far = edits(name, other)
            if other != name and more >= 10 * reports and far <= (2 if len(name) >= 8 else 1) and re.findall("[0-9]", name) == re.findall("[0-9]", other):
                found.append((far, -more, other.encode(), other))
        if found:
            far, more, _, other = min(found)
            want.add((name, other, far, reports, -more))
    got = misspelt_names(spark.createDataFrame(list(names.items()), "name string, reports long")).collect()
    assert len(want) > 40 and {tuple(r) for r in got} == want


def made_up_reports():
    """Reports with up to four drugs, one with sixty, repeated rows and nulls. C and D together bring on R1."""
    rng = random.Random(3)
    rows = []
    for report in range(900):
        drugs = rng.sample("ABCDEFGH", rng.choice([1, 1, 2, 3, 4]))
        reactions = set(rng.sample(["R1", "R2", "R3", "R4", None], rng.choice([1, 2])))
        reactions |= {"R1"} if {"C", "D"} <= set(drugs) else set()
        rows += [(report, d, r) for d in drugs for r in reactions]
    rows += [(5000, f"K{n}", r) for n in range(60) for r in ("R1", "R2")] + [(5001, None, "R1"), (5002, "A", None)]
    rows += [(n, d, "RARE") for n in range(6000, 6004) for d in ("ONE", "TWO")]
    return rows + rows[:300]


def test_interactions_equal_counts_over_all_reports(spark):
    rows = made_up_reports()
    reports = {}
    for report, drug, reaction in rows:
        own = reports.setdefault(report, (set(), set()))
        own[0].update({drug} - {None})
        own[1].update({reaction} - {None})

    def odds(group, reaction):
        hits = sum(reaction in r[1] for r in group)
        return 0.0 if not group else math.inf if hits == len(group) else hits / (len(group) - hits)

    want = {}
    every = list(reports.values())
    for one, two in combinations(sorted(set().union(*(r[0] for r in every))), 2):
        both = [r for r in every if {one, two} <= r[0]]
        for reaction in set().union(*(r[1] for r in both)) if len(both) >= 3 else ():
            n = sum(reaction in r[1] for r in both)
            if n >= 3:
                o1, o2, o0 = (odds([r for r in every if (one in r[0], two in r[0]) == have], reaction) for have in ((True, False), (False, True), (False, False)))
                t = len(both)
                expected = t if math.inf in (o0, o1, o2) else t * (1 - 1 / (max(o0, o1) + max(o0, o2) - o0 + 1))
                want[one, two, reaction] = (n, expected, math.log2((n + 0.5) / (expected + 0.5)))
    found = drug_interactions(spark.createDataFrame(rows, "report_id long, drug string, reaction string")).collect()
    got = {(r.drug_1, r.drug_2, r.reaction): (r.reports, r.expected, r.interaction) for r in found}
    assert set(got) == set(want) and len(found) == len(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values)
    assert max(found, key=lambda r: r.interaction_lower)[:3] in {("C", "D", "R1"), ("ONE", "TWO", "RARE")}
