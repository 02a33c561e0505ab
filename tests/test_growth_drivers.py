"""Growth drivers against least squares with every constant written out as a column."""

from __future__ import annotations

import numpy as np
import pytest

from areametrics.plans.combined import growth_drivers

SCHEMA = "zip string, year int, requests long, permit_jobs long, value_growth double"


def panel(seed: int = 1, zips: int = 25) -> list[tuple]:
    """Made-up activity of each zip and year; some growth is missing, and some zips have one year of it."""
    chance = np.random.default_rng(seed)
    rows = []
    for z in range(zips):
        for year in range(2010, 2020):
            growth = None if chance.random() < (0.95 if z % 6 == 0 else 0.2) else float(chance.normal(z, 1))
            rows.append((f"{10000 + z}", year, int(chance.integers(0, 5000)), int(chance.integers(0, 40)), growth))
    return rows


def least_squares(rows: list[tuple]) -> dict[str, tuple]:
    before = {(z, year): (np.log1p(r), np.log1p(p)) for z, year, r, p, _ in rows}
    used = [r for r in rows if 2011 <= r[1] <= 2018 and r[4] is not None]
    names = sorted({r[0] for r in used})
    x = np.array([[*before[z, year - 1], *[z == n for n in names], *[year == y for y in range(2011, 2019)]]
                  for z, year, *_ in used], dtype=float)
    y = np.array([r[4] for r in used])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    spread = ((y - x @ fit) ** 2).sum() / (len(y) - np.linalg.matrix_rank(x))
    errors = np.sqrt(np.diag(np.linalg.pinv(x.T @ x)) * spread)
    return {t: (fit[i], errors[i], len(y)) for i, t in enumerate(("requests", "permit_jobs"))}


def fitted(spark, rows: list[tuple]) -> dict[str, tuple]:
    return {r["term"]: tuple(r)[1:] for r in growth_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equals_least_squares_and_ignores_constants(spark):
    rows = panel()
    want = least_squares(rows)
    moved = [(z, y, r, p, g if g is None else g + 7 * (z == "10003") - 3 * (y == 2014)) for z, y, r, p, g in rows]
    for got in (fitted(spark, rows), fitted(spark, moved[::-1])):
        assert got.keys() == want.keys()
        for term, values in want.items():
            assert got[term] == pytest.approx(values, rel=1e-8)


def test_terms_that_the_data_do_not_determine(spark):
    rows = panel(2)
    steady = [(z, y, int(z), p, g) for z, y, _, p, g in rows]
    yearly = [(z, y, y - 2000, p, g) for z, y, _, p, g in rows]
    for changed in (steady, yearly):
        got = fitted(spark, changed)
        assert got["requests"][:2] == (None, None)
        assert got["permit_jobs"] == pytest.approx(least_squares(changed)["permit_jobs"], rel=1e-8)
    same = fitted(spark, [(z, y, p, p, g) for z, y, _, p, g in rows])
    assert {v[:2] for v in same.values()} == {(None, None)}
    nothing = fitted(spark, [(z, y, r, p, None) for z, y, r, p, _ in rows])
    assert nothing == {"requests": (None, None, 0), "permit_jobs": (None, None, 0)}


def test_no_error_is_given_without_spare_rows(spark):
    rows = [(z, y, r, 1, float(r) if y in (2011, 2012) else None)
            for z, counts in (("10001", (5, 9, 7)), ("10002", (50, 9, 70))) for y, r in zip((2010, 2011, 2012), counts)]
    got = fitted(spark, rows)
    assert got["requests"][0] is not None and got["requests"][1:] == (None, 4)
