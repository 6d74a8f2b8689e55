"""License scans against plain Python over every block of words."""

import re
from math import ceil

from pharmasig.llm.license_scan import NOTICES, PHRASES, Notice, scan_licenses

SCHEMA = "doc_id long, text string, id string, mark string, words string, label string"


def words(text):
    return [w for w in re.split(r"[^0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def plain_scan(text, notices, percent):
    """Labels and best share, from comparing every template with every block."""
    own = words(text)
    best = {}
    for notice in notices:
        every = words(notice.text)
        wanted = set(every)
        width = 1
        while width < len(every):
            width *= 2
        for start in range(0, max(len(own) - width, 1), width):
            common = len(wanted & set(own[start : start + 2 * width]))
            if common >= ceil(len(wanted) * percent / 100):
                key = (width, start, notice.family)
                best[key] = max(best.get(key, (0, 0, "")), (common / len(wanted), common, notice.label))
    return sorted({b[2] for b in best.values()}), max((b[0] for b in best.values()), default=0.0)


def plain_places(text):
    own = words(text)
    return sorted((at, label) for phrase, label in PHRASES for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split())


def check(spark, texts, notices=NOTICES, percent=90):
    rows = spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in scan_licenses(rows, notices, percent=percent).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        labels, score = plain_scan(text, notices, percent)
        assert got[i].n_words == len(words(text))
        assert [tuple(p) for p in got[i].phrases] == plain_places(text)
        assert (got[i].notices, round(got[i].score, 9)) == (labels, round(score, 9)), text[:80]
    return got


def test_notices_and_phrases_equal_plain_python(spark):
    filler = " ".join(f"w{n}" for n in range(70))
    texts = [f"{filler[: 37 * n]} // {x.text.upper()}\n* {filler}" for n, x in enumerate(NOTICES)]
    texts += [x.text.replace(" the ", "\n# a ").replace("under", "below") for x in NOTICES]
    # The Kelvin sign's small letter is k, but it is no ASCII letter here.
    texts += [None, "", " .,\n", "mit license " * 300, "MIT-License; Apache license", "mit licenses", "cc", "ÉCC by", "mit Kicense license", filler * 40]
    got = check(spark, texts)
    assert all(x.label in got[n].notices for n, x in enumerate(NOTICES))


def test_a_looser_threshold_finds_edited_notices(spark):
    notice = Notice("own", "own", "all rows of this made up notice may be copied by anyone at any time for free")
    texts = [notice.text, notice.text.replace("copied", "sold"), " ".join(notice.text.split()[:11]), "all rows may be free"]
    got = check(spark, texts, [notice], 80)
    assert [bool(got[n].notices) for n in range(4)] == [True, True, False, False]


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "Released under the MIT License"), (None, "nothing"), (3, "mit license"), (3, "mit license"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, len(r.phrases), r.notices) for r in scan_licenses(docs).collect())
    assert got == [(0, 1, 0, []), (0, 5, 1, ["mit"]), (3, 0, 0, []), (3, 2, 1, []), (3, 2, 1, [])]
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs, notices=()).count() == 5
