"""Property tests on made-up rows: windows, first-row-wins and ids against brute force."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from santelake.operators.ids import assign_ids
from santelake.operators.validate import keep_first
from santelake.plans.sql_access import SQL_WINDOW_FRAMES, SQL_WINDOW_RANKING

T0 = datetime(2024, 3, 30, 20, 0, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Appointments of two facilities; starts on a coarse grid so ties and day edges are common.
appointments = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 40)),
                        min_size=1, max_size=40)


def _frames_brute_force(rows):
    out = {}
    for fac in {f for _, f, _ in rows}:
        mine = sorted((t, i) for i, f, t in rows if f == fac)
        for pos, (t, i) in enumerate(mine):
            out[i] = (i, fac, mine[pos - 1][1] if pos else None,
                      mine[pos + 1][1] if pos + 1 < len(mine) else None, pos + 1,
                      sum(1 for u, _ in mine if t - timedelta(hours=24) <= u <= t))
    return out


@SETTINGS
@given(appointments)
def test_window_frames_match_brute_force(spark, draws):
    rows = [(i + 1, fac, T0 + timedelta(hours=3 * k)) for i, (fac, k) in enumerate(draws)]
    spark.createDataFrame(rows, "id long, structure_id long, date_heure_debut timestamp") \
        .createOrReplaceTempView("rendez_vous")
    got = {r["id"]: tuple(r) for r in spark.sql(SQL_WINDOW_FRAMES).collect()}
    assert got == _frames_brute_force(rows)


results = st.lists(st.tuples(st.sampled_from([7, 7, 7, 8]), st.one_of(st.none(),
                                                                      st.integers(0, 5))),
                   min_size=1, max_size=40)


@SETTINGS
@given(results)
def test_window_ranking_matches_brute_force(spark, draws):
    base = datetime(2024, 1, 1).date()
    # Ids spread over several blocks of 65,536 so ties cross block edges.
    rows = [((i + 1) * 30011, p, None if d is None else base + timedelta(days=d))
            for i, (p, d) in enumerate(draws)]
    spark.createDataFrame(rows, "id long, patient_id long, date_resultat date") \
        .createOrReplaceTempView("analyse_resultat")
    got = {r["id"]: tuple(r) for r in spark.sql(SQL_WINDOW_RANKING).collect()}

    def key(row):  # date descending, NULL last
        return (row[2] is None, -(row[2].toordinal()) if row[2] else 0)

    expected = {}
    for p in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: (key(r), r[0]))
        for pos, r in enumerate(mine):
            rank = 1 + sum(1 for o in mine if key(o) < key(r))
            dense = 1 + len({key(o) for o in mine if key(o) < key(r)})
            expected[r[0]] = (r[0], p, r[2], rank, dense, pos + 1)
    assert got == expected


# Made-up keyed rows: a hot key, NULL key parts, and a partial rule on `open`.
keyed = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", None]),
                           st.sampled_from([1, 2, None]), st.booleans()),
                 min_size=1, max_size=40)


@SETTINGS
@given(keyed)
def test_keep_first_matches_brute_force(spark, draws):
    rows = [(i * 7 % 41 + 1, k1, k2, is_open) for i, (k1, k2, is_open) in enumerate(draws)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 long, open boolean")
    kept, dropped = keep_first(df, ["k1", "k2"], where=F.col("open"))
    expected = set()
    firsts = {}
    for row in sorted(rows):
        rid, k1, k2, is_open = row
        if k1 is None or k2 is None or not is_open:
            expected.add(row)
        elif (k1, k2) not in firsts:
            firsts[(k1, k2)] = row
            expected.add(row)
    assert {tuple(r) for r in kept.collect()} == expected
    assert {tuple(r)[:4] for r in dropped.collect()} == set(rows) - expected


@SETTINGS
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=60, unique=True),
       st.integers(0, 10**12))
def test_assign_ids_is_the_global_order(spark, keys, after):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["new_id"] for r in assign_ids(df, ["k"], after=after, buckets=4).collect()}
    assert got == {k: after + i + 1 for i, k in enumerate(sorted(keys))}
