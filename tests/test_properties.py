"""Properties checked on generated rows against plain-Python brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.defaults import BLACK_SPELLINGS, LISTED_STREETS
from tallyframe.plans import shots, tickets
from tallyframe.sources.schemas import shot_log_schema, ticket_schema

# Generated values mix listed and unlisted spellings and codes, odd times and nulls.
COLORS = st.one_of(st.none(), st.sampled_from(list(BLACK_SPELLINGS) + ["BLACK", "bk", " BK", "WH", ""]))
CODES = st.one_of(st.none(), st.sampled_from(list(LISTED_STREETS) + [0, 10010, 24890]))
TIMES = st.one_of(st.none(), st.text(alphabet="0129:AP a", max_size=7))
TICKETS = st.lists(st.tuples(COLORS, CODES, CODES, CODES, TIMES), max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def ticket_rows(spark, rows, partitions):
    names = [f.name for f in ticket_schema().fields]
    full = []
    for i, (color, c1, c2, c3, time) in enumerate(rows):
        v = dict(summons_number=i, issue_date="01/01/2023", vehicle_color=color,
                 street_code1=c1, street_code2=c2, street_code3=c3, violation_time=time)
        full.append(tuple(v.get(n) for n in names))
    return spark.createDataFrame(full, ticket_schema()).repartition(partitions)


def brute_key(t):
    return t[:2] + t[-1:] if t else ""


@SETTINGS
@given(rows=TICKETS, partitions=st.integers(1, 5))
def test_hour_counts_and_share_match_brute_force(spark, rows, partitions):
    df = ticket_rows(spark, rows, partitions)
    counts = {r.hour_key: r.n for r in tickets.hour_key_counts(df).collect()}
    want = Counter(brute_key(r[4]) for r in rows if r[4] is not None)
    assert counts == dict(want)
    assert sum(counts.values()) == sum(1 for r in rows if r[4] is not None)

    ranked = [(r.hour_key, r.n) for r in tickets.busiest_hours(df, k=5).collect()]
    assert ranked == sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:5]

    share = tickets.black_car_share(df).first()
    complete = [r for r in rows if None not in r[:4]]
    matched = [r for r in complete if r[0] in BLACK_SPELLINGS and set(r[1:4]) & set(LISTED_STREETS)]
    assert (share.matched, share.total) == (len(matched), len(complete))
    assert share.matched <= share.total
    assert share.share == (len(matched) / len(complete) if complete else None)


RESULTS = st.one_of(st.none(), st.sampled_from(["made", "missed", "Made", " made"]))
SHOTS = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["a", "b"]), RESULTS), max_size=40)


@SETTINGS
@given(rows=SHOTS, partitions=st.integers(1, 5))
def test_hit_rates_stay_in_range_and_match_brute_force(spark, rows, partitions):
    names = [f.name for f in shot_log_schema().fields]
    full = [tuple(dict(player_id=p, player_name=n, shot_result=r, game_id=1, shot_dist=1.0).get(c) for c in names)
            for p, n, r in rows]
    df = spark.createDataFrame(full, shot_log_schema()).repartition(partitions)
    got = {(r.player_id, r.player_name): r for r in shots.hit_rates(df).collect()}
    attempts = Counter((p, n) for p, n, _ in rows if p is not None)
    made = Counter((p, n) for p, n, r in rows if p is not None and r == "made")
    assert set(got) == set(attempts)
    for key, r in got.items():
        assert (r.successes, r.attempts) == (made[key], attempts[key])
        assert 0 <= r.successes <= r.attempts
        assert 0.0 <= r.rate_pct <= 100.0


GROUPED = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["K", "Q", "BX"])), TIMES), max_size=40)


@SETTINGS
@given(rows=GROUPED, partitions=st.integers(1, 4))
def test_top_hours_per_group_match_brute_force(spark, rows, partitions):
    df = ticket_rows(spark, [(None, None, None, None, t) for _, t in rows], 1)
    df = df.drop("violation_county").join(
        spark.createDataFrame([(i, g) for i, (g, _) in enumerate(rows)], "summons_number long, violation_county string"),
        "summons_number",
    ).repartition(partitions)
    got = sorted(((r.violation_county or ""), r.rank, r.hour_key, r.n)
                 for r in tickets.busiest_hours_per_group(df, "violation_county").collect())
    want = []
    for group in {g for g, t in rows if t is not None}:
        counts = Counter(brute_key(t) for g, t in rows if g == group and t is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want += [((group or ""), i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert got == sorted(want)


VERSIONS = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.sampled_from(["a", "b"]))), max_size=30)


@SETTINGS
@given(rows=VERSIONS, partitions=st.integers(1, 4))
def test_repeated_keys_match_brute_force(spark, rows, partitions):
    from tallyframe.operators import repeated_keys

    df = spark.createDataFrame(rows, "k long, v string").repartition(partitions)
    got = {(r.k, r.n_rows, r.n_versions) for r in repeated_keys(df, "k").collect()}
    per_key = Counter(k for k, _ in rows)
    want = {(k, n, len({v for kk, v in rows if kk == k})) for k, n in per_key.items() if n >= 2}
    assert got == want


@SETTINGS
@given(rows=TICKETS, partitions=st.integers(1, 4))
def test_listed_street_counts_match_brute_force(spark, rows, partitions):
    df = ticket_rows(spark, rows, partitions)
    got = {r.street_code: r.n for r in tickets.listed_street_counts(df).collect()}
    want = Counter()
    for color, *codes, _ in rows:
        if None in (color, *codes) or color not in BLACK_SPELLINGS:
            continue
        for code in set(codes) & set(LISTED_STREETS):
            want[code] += 1
    assert got == dict(want)
