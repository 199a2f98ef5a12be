"""Block-split running aggregates equal plain record-at-a-time computations."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators import ordering

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)

# Rows: (seq, key, ts offset in seconds, amount); key 0 is hot, None is a key of
# its own, and ts jumps around to make late and early records.
rows_strategy = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 1, 2, None]), st.integers(0, 300), st.integers(-50, 50)),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(i * 7 + 3, k, T0 + timedelta(seconds=t), a) for i, (k, t, a) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k long, ts timestamp, a long"), data


@SETTINGS
@given(rows=rows_strategy, blocks=st.integers(1, 5), parts=st.integers(1, 4))
def test_running_max(spark, rows, blocks, parts):
    df, data = frame(spark, rows)
    df = df.repartition(parts)
    splits = ordering.seq_splits(df, blocks=blocks)
    got = {r.seq: r.clock for r in ordering.running_max(df, splits, "ts", "clock").collect()}
    best, want = None, {}
    for seq, _, ts, _ in sorted(data):
        best = ts if best is None else max(best, ts)
        want[seq] = best
    assert {s: v.timestamp() for s, v in got.items()} == {s: v.timestamp() for s, v in want.items()}


@SETTINGS
@given(rows=rows_strategy, blocks=st.integers(1, 5))
def test_running_totals(spark, rows, blocks):
    df, data = frame(spark, rows)
    splits = ordering.seq_splits(df, blocks=blocks)
    run = ordering.running_totals(df, ["k"], splits, count_as="n", sums={"s": "a"}, ids=("a", "ids"))
    got = {r.seq: (r.n, r.s, r.ids) for r in run.collect()}
    state, want = {}, {}
    for seq, k, _, a in sorted(data, key=lambda r: r[0]):
        n, s, ids = state.get(k, (0, 0, []))
        state[k] = (n + 1, s + a, ids + [a])
        want[seq] = state[k]
    assert got == want


@SETTINGS
@given(points=st.lists(st.integers(0, 100), min_size=1, max_size=25),
       queries=st.lists(st.integers(-10, 120), min_size=1, max_size=10), blocks=st.integers(1, 4))
def test_first_reaching(spark, points, queries, blocks):
    clock, best = [], None
    for i, v in enumerate(points):
        best = v if best is None else max(best, v)
        clock.append((i + 1, T0 + timedelta(seconds=best)))
    p = spark.createDataFrame(clock, "seq long, clock timestamp")
    q = spark.createDataFrame([(i, T0 + timedelta(seconds=v)) for i, v in enumerate(queries)],
                              "_qid long, d timestamp")
    vs = ordering.seq_splits(p.selectExpr("unix_micros(clock) AS t"), "t", blocks)
    got = {r._qid: r.first for r in
           ordering.first_reaching(p, q, vs, "clock", "seq", "d", "first").collect()}
    want = {}
    for i, v in enumerate(queries):
        hits = [s for s, c in clock if c >= T0 + timedelta(seconds=v)]
        want[i] = min(hits) if hits else None
    assert got == want
