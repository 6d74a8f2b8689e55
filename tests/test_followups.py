"""Follow-up flag changes on rows built here, checked against a brute-force count."""

from collections import defaultdict

from pharmasig.operators.cleaning import prepare_reports
from pharmasig.options import NOTEBOOK
from pharmasig.plans.cleaning import find_followup_flag_changes
from pharmasig.sources.tables import MENTIONS_SCHEMA


def _row(line, report, drug, rxn, fatal, lt, hosp, dis):
    return (line, report, "2020-01-01", drug, rxn, fatal, lt, hosp, dis, 40.0, None, "2", "Adult", "m", "US",
            "ORAL", "1", None)


ROWS = [
    _row(10, 1, "alpha", "rash", 0, 0, 0, 0),
    _row(10, 1, "alpha", "rash", 0, 0, 0, 0),        # exact re-delivery: not a follow-up
    _row(15, 1, " ALPHA ", "RASH", 0, 0, 1, 0),      # follow-up that sets hospitalisation
    _row(16, 1, "ALPHA", "rash", 0, 0, 1, None),     # another; null disabling reads as not set
    _row(20, 2, None, "COUGH", 1, 0, 0, 0),          # null drug: its own triple, keys match each other
    _row(25, 2, None, "COUGH", 0, 0, 0, 0),          # follow-up that clears death
    _row(30, 3, "BETA", "FEVER", 0, 1, 0, 0),        # no follow-ups
    _row(5, 4, "GAMMA", "NAUSEA", 0, 0, 0, 1),
    _row(7, 4, "GAMMA", "NAUSEA", 0, 0, 0, 1),       # follow-up, nothing changed
]

FLAGS = ("death", "life_threatening", "hospitalised", "disabling")


def _brute(rows):
    def norm(v):
        return None if v is None else " ".join(v.upper().split())

    groups = defaultdict(list)
    for r in rows:
        groups[(r[1], norm(r[3]), norm(r[4]))].append((r[0], [x == 1 for x in r[5:9]]))
    out = {f: [0, 0, 0, 0] for f in FLAGS}
    for members in groups.values():
        kept_line, kept = min(members, key=lambda m: m[0])
        follow = [m for m in members if m[0] > kept_line]
        for i, f in enumerate(FLAGS):
            changed = [m for m in follow if m[1][i] != kept[i]]
            out[f][0] += bool(follow)
            out[f][1] += bool(changed)
            out[f][2] += len(follow)
            out[f][3] += len(changed)
    return {f: tuple(v) for f, v in out.items()}


def test_counts_match_brute_force(spark):
    raw = spark.createDataFrame(ROWS, MENTIONS_SCHEMA)
    got = {r.flag: (r.triples_with_followups, r.triples_changed, r.followup_rows, r.rows_changed)
           for r in find_followup_flag_changes(prepare_reports(raw, ["ZZZ"], NOTEBOOK)).collect()}
    assert got == _brute(ROWS)
    assert got["hospitalised"] == (3, 1, 4, 2)
    assert got["death"] == (3, 1, 4, 1)
