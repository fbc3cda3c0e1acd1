import itertools
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import fit_profile_clusters, label_agreement
from tallyframe.plans import shots
from tallyframe.sources.schemas import shot_log_schema
from tests.reference import assert_matches_reference

# Made-up shots: (player_id, player_name, shot_dist, close_def_dist, shot_clock, shot_result)
EDGE_SHOTS = [
    (1, "ash", 10.0, 2.0, 12.0, "made"),
    (1, "ash", 20.0, 4.0, None, "Made"),
    (1, "ash", 30.0, 6.0, 6.0, None),
    (2, "bo", 4.0, 1.0, 20.0, "made"),
    (2, "Bo", 6.0, 3.0, 22.0, "missed"),
    (3, "cy", 25.0, 5.0, None, "made"),
]


def shot_frame(spark, rows):
    names = [f.name for f in shot_log_schema().fields]
    filled = []
    for i, (pid, name, dist, dd, clock, result) in enumerate(rows):
        values = dict(player_id=pid, player_name=name, shot_dist=dist, close_def_dist=dd,
                      shot_clock=clock, shot_result=result, game_id=1, matchup="JAN 1, 2025 - AAA vs. BBB",
                      location="H", period=1, game_clock="1:00", shot_number=i + 1, pts_type=2)
        filled.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(filled, shot_log_schema())


def test_profiles_skip_nulls_per_measure(spark):
    got = {r.player_id: r for r in shots.player_profiles(shot_frame(spark, EDGE_SHOTS)).collect()}
    assert (got[1].avg_shot_dist, got[1].avg_close_def_dist, got[1].avg_shot_clock) == (20.0, 4.0, 9.0)
    assert (got[2].avg_shot_dist, got[2].avg_close_def_dist, got[2].avg_shot_clock) == (5.0, 2.0, 21.0)
    assert got[3].avg_shot_clock is None and got[3].n_shots == 1
    assert got[1].n_shots == 3


def test_hit_rates_per_name_spelling_count_odd_results_as_misses(spark):
    got = {(r.player_id, r.player_name): (r.successes, r.attempts, r.rate_pct)
           for r in shots.hit_rates(shot_frame(spark, EDGE_SHOTS)).collect()}
    assert got[(1, "ash")][:2] == (1, 3) and got[(1, "ash")][2] == pytest.approx(33.33)
    assert got[(2, "bo")] == (1, 1, 100.0)
    assert got[(2, "Bo")] == (0, 1, 0.0)
    assert got[(3, "cy")] == (1, 1, 100.0)


def test_chosen_players_are_matched_numerically_from_text(spark):
    df = shot_frame(spark, EDGE_SHOTS + [(None, "zed", 1.0, 1.0, 1.0, "made")])
    assert {r.player_id for r in shots.chosen_player_shots(df, ["2", " 3", "404"]).collect()} == {2, 3}
    with pytest.raises(ValueError):
        shots.chosen_player_shots(df, ["abc"])


def test_default_players_are_in_the_log(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    for job in (shots.chosen_player_hit_rates, shots.chosen_player_rows):
        assert job(spark, tables_dir).select("player_id").distinct().count() == 4
    assert_matches_reference(shots.chosen_player_hit_rates(spark, tables_dir), "chosen_player_hit_rates", tables_dir)


def test_clustering_rejects_too_few_complete_profiles(spark):
    with pytest.raises(ValueError, match="at least 4 distinct"):
        shots.fit_player_clusters(shot_frame(spark, EDGE_SHOTS))


def test_clustering_reports_a_fit_that_did_not_converge(spark):
    points = spark.createDataFrame([(i, float(i * i % 97)) for i in range(200)], "id int, x double")
    with pytest.raises(ValueError, match="did not converge"):
        fit_profile_clusters(points, "id", ["x"], k=4, max_iter=1)


def test_name_variants_sort_names_by_code_point(spark):
    rows = [(7, "zoe", 1.0, 1.0, 1.0, "made"), (7, "Zoë", 1.0, 1.0, 1.0, "made"), (7, None, 1.0, 1.0, 1.0, "made"),
            (7, "zoe", 1.0, 1.0, 1.0, "made"), (8, "al", 1.0, 1.0, 1.0, "made")]
    got = shots.player_name_variants(shot_frame(spark, rows)).collect()
    assert [(r.player_id, r.n_names, r.names, r.n_shots) for r in got] == [(7, 2, ["Zoë", "zoe"], 4)]


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    shot_log = shots.shots_table(spark, str(data_dir / "sf0.01"))
    clusters = shots.fit_player_clusters(shot_log)
    yield shot_log, clusters
    clusters.release()


def test_every_profile_sits_in_its_nearest_centre(fitted):
    _, clusters = fitted
    centers = clusters.model.centers
    for r in clusters.assignments().collect():
        x = (r.avg_shot_dist, r.avg_close_def_dist, r.avg_shot_clock)
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers]
        assert d[r.cluster] == min(d)
        assert r.cluster == d.index(min(d))


def test_centres_are_member_means_and_no_cluster_is_empty(fitted):
    _, clusters = fitted
    means = clusters.assignments().groupBy("cluster").agg(
        F.count(F.lit(1)).alias("m"), *[F.avg(f).alias(f) for f in shots.FEATURES]
    ).collect()
    summary = {r.cluster: r for r in clusters.centers().collect()}
    assert len(summary) == 4 and all(r.members > 0 for r in summary.values())
    for r in means:
        assert summary[r.cluster].members == r.m
        for f in shots.FEATURES:
            assert r[f] == pytest.approx(summary[r.cluster][f], rel=1e-3)
    profiles = clusters.profiles.dropna(subset=list(shots.FEATURES)).count()
    assert sum(r.members for r in summary.values()) == profiles


def test_within_ss_is_sum_of_squared_distances(fitted):
    _, clusters = fitted
    centers = clusters.model.centers
    want = [0.0] * 4
    for r in clusters.assignments().collect():
        x = (r.avg_shot_dist, r.avg_close_def_dist, r.avg_shot_clock)
        want[r.cluster] += sum((a - b) ** 2 for a, b in zip(x, centers[r.cluster]))
    got = {r.cluster: r.within_ss for r in clusters.centers().collect()}
    assert [got[j] for j in range(4)] == pytest.approx(want)


def test_hit_rate_by_cluster_covers_all_clustered_shots(fitted):
    shot_log, clusters = fitted
    rows = shots.hit_rate_per_cluster(clusters).collect()
    clustered = clusters.labels().select("player_id")
    expected = shot_log.join(clustered, shot_log.player_id.eqNullSafe(clustered.player_id), "left_semi").count()
    assert sum(r.attempts for r in rows) == expected
    assert sum(r.players for r in rows) == clustered.count()


def test_cluster_report_joins_labels_for_every_spelling(spark, fitted):
    shot_log, clusters = fitted
    variants = shots.player_name_variants(shot_log).limit(2).collect()
    chosen = [str(r.player_id) for r in variants]
    report = shots.cluster_report(clusters, chosen).collect()
    labels = {r.player_id: r.cluster for r in clusters.labels().collect()}
    assert {r.player_id for r in report} == {int(c) for c in chosen}
    assert len(report) == sum(r.n_names for r in variants)
    for r in report:
        assert r.cluster == labels[r.player_id]


def test_fit_does_not_depend_on_upstream_partitioning(spark, fitted):
    shot_log, clusters = fitted
    again = shots.fit_player_clusters(shot_log.repartition(5))
    flat = [x for c in clusters.model.centers for x in c]
    assert [x for c in again.model.centers for x in c] == pytest.approx(flat)
    again.release()


def brute_force_ari(a, b):
    n = len(a)
    pairs = list(itertools.combinations(range(n), 2))
    same_a = [a[i] == a[j] for i, j in pairs]
    same_b = [b[i] == b[j] for i, j in pairs]
    both = sum(x and y for x, y in zip(same_a, same_b))
    sa, sb, total = sum(same_a), sum(same_b), len(pairs)
    expected = sa * sb / total
    maximum = (sa + sb) / 2
    return 1.0 if maximum == expected else (both - expected) / (maximum - expected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_label_agreement_equals_pairwise_count(spark, seed):
    rng = random.Random(seed)
    a = [rng.randrange(4) for _ in range(40)]
    b = [x if rng.random() < 0.7 else rng.randrange(4) for x in a]
    df = spark.createDataFrame(list(zip(a, b)), "a int, b int")
    got = label_agreement(df.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "a", "b").first()
    assert got.items == 40
    assert got.same_label_share == pytest.approx(sum(x == y for x, y in zip(a, b)) / 40)
    assert got.adjusted_rand == pytest.approx(brute_force_ari(a, b))


SHOT_JOBS = [
    ("player_shot_profiles", shots.player_shot_profiles),
    ("player_hit_rates", shots.player_hit_rates),
    ("chosen_player_hit_rates", shots.chosen_player_hit_rates),
    ("chosen_player_shots", shots.chosen_player_rows),
    ("shot_made_flags", shots.shot_made_flags),
    ("player_name_variants", shots.name_spellings),
    ("shot_log_dedup", shots.distinct_shots),
    ("player_feature_vectors", shots.player_feature_vectors),
    ("incomplete_player_profiles", shots.incomplete_player_profiles),
    ("hit_rate_by_shot_type", shots.shot_type_hit_rates),
    ("hit_rate_by_defender_distance", shots.defender_distance_hit_rates),
    ("roster_name_mismatches", shots.roster_mismatches),
]


def test_cost_curve_matches_a_direct_fit(spark, fitted):
    shot_log, clusters = fitted
    rows = {r.k: r for r in shots.cost_by_k(shot_log, ks=(2, 4)).collect()}
    assert set(rows) == {2, 4}
    direct = sum(r.within_ss for r in clusters.centers().collect())
    assert rows[4].within_ss == pytest.approx(direct)
    assert rows[2].smallest_cluster >= 1 and rows[4].smallest_cluster >= 1
    assert rows[2].within_ss >= rows[4].within_ss


def test_an_identical_refit_agrees_completely(spark, fitted):
    shot_log, _ = fitted
    row = shots.cluster_stability(shot_log, partitions=1, variants=((1, 1),)).first()
    assert (row.same_label_share, row.adjusted_rand) == (1.0, 1.0)
    assert row.items == shots.player_profiles(shot_log).dropna(subset=list(shots.FEATURES)).count()


def test_cost_curve_keeps_k_beyond_the_distinct_profiles(spark):
    rows = [(i, "p", float(d), 1.0, 10.0, "made") for i, d in enumerate([1, 2, 3, 50, 51], start=1)]
    got = shots.cost_by_k(shot_frame(spark, rows), ks=(2, 3, 5, 6)).collect()
    assert [r.k for r in got] == [2, 3, 5, 6]
    assert (got[3].within_ss, got[3].smallest_cluster) == (None, None)
    assert [r for r in got if r.k == 5][0].within_ss == pytest.approx(0.0)


def test_label_agreement_of_a_single_item(spark):
    df = spark.createDataFrame([(0, 3, 1)], "a int, b int, n long")
    got = label_agreement(df, "a", "b").first()
    assert (got.items, got.same_label_share, got.adjusted_rand) == (1, 0.0, 1.0)


def test_roster_mismatches_keep_unknown_ids_and_null_names(spark):
    rows = [(1, "ash", 1.0, 1.0, 1.0, "made"), (1, "Ash", 1.0, 1.0, 1.0, "made"), (1, "Ash", 1.0, 1.0, 1.0, "made"),
            (2, None, 1.0, 1.0, 1.0, "made"), (9, "zed", 1.0, 1.0, 1.0, "made"), (None, "x", 1.0, 1.0, 1.0, "made")]
    roster = spark.createDataFrame([(1, "ash"), (2, "bo")], "player_id bigint, player_name string")
    got = sorted(tuple(r) for r in shots.roster_name_mismatches(shot_frame(spark, rows), roster).collect())
    assert got == [(1, "Ash", "ash", 2), (2, None, "bo", 1), (9, "zed", None, 1)]


def test_reports_after_the_fit_do_not_scan_the_shots_again(fitted):
    _, clusters = fitted
    for df in (shots.cluster_report(clusters, ["1"]), shots.hit_rate_per_cluster(clusters), clusters.centers()):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" not in plan
        assert "SortMergeJoin" not in plan
