"""Corrected names against comparing every pair of spellings."""

from __future__ import annotations

import random

from areametrics.plans import names
from tests.oracle import assert_same_rows


def test_equals_comparing_every_pair_on_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same_rows(names.requests_name_corrections(spark, folder), names.REQUESTS_NAME_CORRECTIONS_SQL, folder)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_every_pair_of_made_up_names(spark):
    chance, rows = random.Random(3), {}
    for _ in range(60):
        name = "".join(chance.choices("abé𝒳", k=chance.randint(3, 11)))
        rows[name] = rows.get(name, 0) + chance.choice([1, 12, 150])
    for name in list(rows):
        letters = list(name)
        for _ in range(chance.randrange(4)):
            at = chance.randrange(len(letters) + 1)
            letters[at:at + chance.randrange(2)] = chance.choices("abé𝒳", k=chance.randrange(2))
        rows["".join(letters)] = rows.get("".join(letters), 0) + 1
    rows.pop("", None)
    raw = spark.createDataFrame([(n[:1].upper() + " " + n[1:], None) for n, k in rows.items() for _ in range(k)], "city string, complaint_type string")
    got = {r["spelling"]: (r["corrected"], r["rows"]) for r in names.name_corrections(raw).collect()}
    want = {}
    for a, k in rows.items():
        near = [(-m, edits(a, b), b) for b, m in rows.items() if len(a) >= 5 <= len(b) and m >= 10 * k and edits(a, b) <= 2]
        want[a] = (min(near)[2] if near else a, k)
    assert got == want and sum(a != c for a, (c, _) in want.items()) > 10
