"""Property tests: operators against plain-Python models on generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.payloads import bar, capture, frame, info
from tickerforge.operators.latest import latest_per_key
from tickerforge.operators.numbering import dense_numbers
from tickerforge.plans.gold import summarize_by_bank
from tickerforge.plans.landing import load_runs, run_history

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
# The third symbol is longer than the 10 characters a landing symbol may have, so its run is rejected.
SYMBOLS = ["AAA", "BBB", "TOOLONGSYMB"]

captures = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 3), st.integers(0, 59), st.sampled_from(SYMBOLS),
              st.lists(st.tuples(st.integers(1, 4), st.integers(1, 50)), max_size=3)),
    min_size=1, max_size=8)


def landing_model(rows):
    """Apply runs one by one: (run start, run id) order, all or nothing, later records overwrite."""
    starts = {}
    for cid, (run, hour, sec, sym, hist) in enumerate(rows, 1):
        ts = T0 + dt.timedelta(hours=hour, seconds=sec)
        starts[run] = min(starts.get(run, ts), ts)
    accepted, prices, history = {}, {}, {}
    for run in sorted(starts, key=lambda r: (starts[r], r)):
        caps = sorted((T0 + dt.timedelta(hours=h, seconds=s), cid, sym, hist)
                      for cid, (r, h, s, sym, hist) in enumerate(rows, 1) if r == run)
        accepted[run] = all(len(sym) <= 10 for _, _, sym, _ in caps)
        if accepted[run]:
            touched = set()
            for _, _, sym, hist in caps:
                for day, close in hist:
                    touched.add((sym, dt.date(2024, 2, day)))
                    prices[(sym, dt.date(2024, 2, day))] = float(close)
            new = touched - history.get("seen", set())
            history[run] = (len(new), len(touched) - len(new))
            history["seen"] = history.get("seen", set()) | touched
    history.pop("seen", None)
    return accepted, prices, history


@settings(max_examples=6, deadline=None)
@given(captures)
def test_landing_load_equals_run_by_run_model(spark, rows):
    payload_rows = [capture(cid, run, T0 + dt.timedelta(hours=hour, seconds=sec), sym, info(),
                            [bar(f"2024-02-{day:02d}", float(close)) for day, close in hist])
                    for cid, (run, hour, sec, sym, hist) in enumerate(rows, 1)]
    result = load_runs(frame(spark, payload_rows))
    accepted, prices, history = landing_model(rows)
    assert {r.run_id: r.accepted for r in result.runs.collect()} == accepted
    table = result.tables["price_data"].collect()
    assert {(r.symbol, r.date): r.close for r in table} == prices
    assert sorted(r.id for r in table) == list(range(1, len(table) + 1))
    counts = run_history(result.records, result.runs).where("table_name = 'price_data'").collect()
    assert {r.run_id: (r.inserted, r.updated) for r in counts} == history


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3), st.integers(0, 3)),
                max_size=60))
def test_latest_per_key_equals_brute_force(spark, keys):
    rows = [(k, t, u, f"v{i:03d}") for i, (k, t, u) in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, t int, u int, v string")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["t", "u"], null_keys_distinct=True).collect()),
                 key=str)
    best = {}
    for r in rows:
        if r[0] is not None and (r[0] not in best or r[1:] > best[r[0]][1:]):
            best[r[0]] = r
    assert got == sorted(list(best.values()) + [r for r in rows if r[0] is None], key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["AAA", "BBB"]), st.integers(1, 60), st.integers(0, 4000),
                          st.integers(0, 10 ** 9)), min_size=1, max_size=80),
       st.integers(2, 7))
def test_gold_does_not_depend_on_partitioning(spark, bars, parts):
    # Prices are multiples of half a cent, so many means sit exactly on a rounding half.
    rows = [(sym, dt.date(2024, 1, 1) + dt.timedelta(days=day), k * 0.005, k * 0.005 + 1, v)
            for sym, day, k, v in bars]
    df = spark.createDataFrame(rows, "symbol string, date date, open_price double, close_price double, volume bigint")
    one = sorted(tuple(r) for r in summarize_by_bank(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in summarize_by_bank(df.repartition(parts)).collect())
    reversed_order = sorted(tuple(r) for r in summarize_by_bank(df.orderBy(df.date.desc()).repartition(parts))
                            .collect())
    assert one == many == reversed_order
    groups = {}
    for sym, day, o, _, v in rows:
        groups.setdefault((sym, day.replace(day=1)), []).append((o, v))
    for sym, month, avg_open, _, avg_volume in one:
        vals = groups[(sym, month)]
        assert abs(avg_open - sum(o for o, _ in vals) / len(vals)) <= 0.0051
        assert abs(avg_volume - sum(v for _, v in vals) / len(vals)) <= 0.0051


@settings(max_examples=6, deadline=None)
@given(st.sets(st.tuples(st.integers(1, 3), st.integers(0, 500)), min_size=1, max_size=200), st.integers(1, 6))
def test_dense_numbers_do_not_depend_on_partition_count(spark, keys, parts):
    df = spark.createDataFrame(sorted(keys), "run int, k int")
    got = {(r.run, r.k): r.id for r in dense_numbers(spark, df, ["run", "k"], "id", start=7, partitions=parts)
           .collect()}
    want = {key: 7 + i for i, key in enumerate(sorted(keys))}
    assert got == want
