"""Stays, turning points and stored summaries against exact answers."""

import numpy as np
import pytest

from grantline.plans import cube as C
from grantline.plans import histories as H
from grantline.plans.sqltext import over_raw

from golden import write_raw
from support import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stays_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(H.inventor_stays(spark, folder), folder, H.INVENTOR_STAYS_SQL)


def test_stays_of_the_hand_written_tables(spark, tmp_path):
    rows = H.inventor_stays(spark, write_raw(spark, str(tmp_path / "raw"))).orderBy("inventor_id", "stay").collect()
    got = [(r.inventor_id, r.stay, r.location_id, r.country, str(r.first_date), str(r.last_date), r.patents) for r in rows]
    assert got == [  # the first inventor moves away and comes back
        ("I1", 1, "L1", "US", "2019-01-08", "2019-01-08", 1), ("I1", 2, "L2", "JP", "2019-06-04", "2019-06-04", 1),
        ("I1", 3, "L1", "US", "2021-03-02", "2021-03-02", 1), ("I2", 1, "L2", "JP", "2019-01-08", "2019-01-08", 1),
        ("I3", 1, "L3", None, "2021-03-02", "2021-03-02", 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_turning_points_equal_a_search_of_all_splits(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, rows = duck_rows(folder, over_raw("""SELECT c.mainclass_id, p.year, count(DISTINCT p.patent_id) FROM classifications c JOIN patents p
        ON c.patent_id = p.patent_id WHERE c.mainclass_id IS NOT NULL AND p.year BETWEEN 1976 AND 2014 GROUP BY 1, 2"""))
    series = {}
    for name, year, n in rows:
        series.setdefault(name, np.zeros(39))[year - 1976] = n

    def line(x, y):
        slope = np.polyfit(x - x.mean(), y - y.mean(), 1)[0]
        return slope, float((((y - y.mean()) - slope * (x - x.mean())) ** 2).sum())

    got = {r.mainclass_id: tuple(r)[1:] for r in H.class_turning_points(spark, folder).collect()}
    assert set(got) == set(series)
    for name, y in series.items():
        x = np.arange(1976.0, 2015)
        fits = {1976 + s: (*line(x[:s], y[:s]), *line(x[s:], y[s:])) for s in range(3, 37)}
        least = min(f[1] + f[3] for f in fits.values())
        year = min(s for s, f in fits.items() if f[1] + f[3] <= least + 1e-6)
        best, error = fits[year], line(x, y)[1]
        assert got[name] == pytest.approx((year, best[0], best[2], 1 - (best[1] + best[3]) / error if error >= 1e-6 else 0), abs=2e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cube_counts_are_close_to_exact_ones(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    ranges = ((1976, 2024), (2005, 2009), (1800, 1801))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in C.patent_cube(spark, folder, ranges, str(tmp_path)).collect()}
    want = {}
    for lo, hi in ranges:
        _, rows = duck_rows(folder, over_raw(f"""SELECT i.country, c.mainclass_id, count(DISTINCT l.patent_id), count(DISTINCT l.inventor_id), count(DISTINCT l.company_id)
            FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id LEFT JOIN inventors i ON l.inventor_id = i.inventor_id
            LEFT JOIN classifications c ON l.patent_id = c.patent_id AND c.mainclass_id IS NOT NULL
            WHERE p.year BETWEEN {lo} AND {hi} GROUP BY GROUPING SETS ((i.country), (c.mainclass_id), ())
            HAVING count(*) > 0 AND (grouping(i.country) = 1 OR i.country IS NOT NULL) AND (grouping(c.mainclass_id) = 1 OR c.mainclass_id IS NOT NULL)"""))
        want |= {(lo, hi, country, name): tuple(counts) for country, name, *counts in rows}
    assert set(got) == set(want)
    assert all(abs(a - b) <= max(1, 0.02 * b) for key in want for a, b in zip(got[key], want[key], strict=True))
    assert spark.read.parquet(f"{tmp_path}/cube").select("country", "mainclass_id", "year").distinct().count() > 100
