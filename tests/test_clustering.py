"""Clustering tests. There is no single correct clustering, so results are checked against invariants."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.clusters import (
    ALL_FEATURES,
    DenseCatalog,
    assert_valid_centroids,
    assert_valid_clustering,
    best_kmeans_cost,
    run_lloyd_kmeans,
    compute_centroids,
    sq_distances,
    words_by_release,
)
from tests.support.compare import collect_sorted_rows, run_reference_sql
from tests.support.datasets import write_tables
from waxledger.operators import kmeans
from waxledger.operators.kmeans import points, seeding
from waxledger.plans.clustering import fitting, profiles, quality
from waxledger.plans.clustering.model import BASELINE_CENTRES, ClusterModel
from waxledger.plans.features.vectors import releases_with_terms
from waxledger.queries import QUERIES
from waxledger.sources import versions
from waxledger.sources.tables import create_local_dataframe

NUMERIC_FEATURES = ("year", "rating")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def harvested_labels(data_dir, label_type):
    """Return the (release ID, label name) pairs of the given label type extracted from the raw pages."""
    links = collect_sorted_rows(run_reference_sql(data_dir, "extract_label_links"))
    return [
        (record_id, name)
        for kind, record_id, link_type, name in links
        if (kind, link_type) == ("release", label_type)
    ]


def check_assignments(assignments_df, catalog, k=8):
    ids, clusters, distances = zip(*collect_sorted_rows(assignments_df))
    assert list(ids) == catalog.ids
    np.testing.assert_allclose(
        distances, assert_valid_clustering(catalog.matrix, clusters, k), atol=1e-9
    )


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (fitting.cluster_releases, ALL_FEATURES),
        (fitting.cluster_releases_numeric, NUMERIC_FEATURES),
        (fitting.cluster_releases_by_genre, ["genre"]),
        (fitting.cluster_releases_by_style, ["style"]),
    ],
)
def test_release_clustering_is_valid(spark, data_dir, query, features):
    check_assignments(query(spark, data_dir), DenseCatalog(data_dir, features))


@pytest.mark.parametrize(
    ("k", "features"),
    [(3, ["year"]), (4, ["rating"]), (5, ["rating", "style"]), (1, ALL_FEATURES)],
)
def test_supports_custom_k_and_features(spark, tiny_dir, tmp_path, k, features):
    assignments_df = fitting.run_clustering(spark, tiny_dir, str(tmp_path), k, features)
    check_assignments(assignments_df, DenseCatalog(tiny_dir, features), k)


def test_clusters_releases_from_raw_pages(spark, tiny_dir, tmp_path):
    labels = {
        f"release_{label_type}s": harvested_labels(tiny_dir, label_type)
        for label_type in ("genre", "style")
    }
    harvested_dir = write_tables(
        tmp_path,
        releases=collect_sorted_rows(run_reference_sql(tiny_dir, "extract_releases")),
        **labels,
    )
    check_assignments(
        fitting.cluster_harvested_releases(spark, tiny_dir), DenseCatalog(harvested_dir)
    )


@pytest.fixture(scope="module")
def rare_groups(tmp_path_factory):
    """Return the data directory, feature matrix and best cost per k for dense releases with a few outliers."""
    values = [(1900 + i % 109, Decimal(400 + i % 41) / 100) for i in range(200_000)]
    values += [(0, Decimal(4)), (2991, Decimal(4))]
    values += [(None, Decimal(400 + i) / 100) for i in range(20)]
    values += [(1950 + i, None) for i in range(20)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("rare"),
        releases=[
            (release_id, 1, None, *features)
            for release_id, features in enumerate(values)
        ],
        release_genres=[(release_id, "Pulse") for release_id in range(len(values))],
        release_styles=[(release_id, "Deep") for release_id in range(len(values))],
    )
    matrix = DenseCatalog(data_dir, NUMERIC_FEATURES).matrix
    unique_vectors, weights = np.unique(matrix, axis=0, return_counts=True)
    return (
        data_dir,
        matrix,
        {
            k: best_kmeans_cost(unique_vectors, k, weights)
            for k in quality.SWEEP_K_VALUES
        },
    )


@pytest.mark.parametrize(
    "name",
    [
        "cluster_releases",
        "cluster_releases_numeric",
        "cluster_silhouettes",
        "assign_harvested_releases",
    ],
)
def test_outlier_groups_get_separate_clusters(spark, rare_groups, name):
    data_dir, matrix, best_costs = rare_groups
    clusters = (
        QUERIES[name](spark, data_dir)
        .toArrow()
        .sort_by("id_release")["cluster"]
        .to_numpy()
    )
    assert (
        np.square(matrix - compute_centroids(matrix, clusters)[clusters]).sum()
        <= 1.1 * best_costs[8]
    )


def test_outlier_groups_get_centroids_for_every_k(spark, rare_groups):
    data_dir, _, best_costs = rare_groups
    costs = (
        quality.cluster_count_sweep(spark, data_dir).groupBy("k").sum("cost").collect()
    )
    assert all(cost <= 1.1 * best_costs[k] for k, cost in costs)
    saved_costs = dict(
        fitting.cluster_centres(spark, data_dir).select("cluster", "cost").collect()
    )
    assert sum(saved_costs.values()) <= 1.1 * best_costs[8]


def test_multi_pass_fits_match_single_pass(spark, monkeypatch):
    vectors_df = create_local_dataframe(
        spark,
        [([], [float(n * n)]) for n in range(9)],
        "indices array<int>, numbers array<double>",
    )
    dataset = kmeans.Points(vectors_df, 0, 1)
    expected = [
        fit.centres.tolist() for fit in dataset.fit_many([(2, 0), (3, 1)], tries=1)
    ]
    monkeypatch.setattr(points, "COORDINATES_PER_PASS", 1)
    assert [
        fit.centres.tolist() for fit in dataset.fit_many([(2, 0), (3, 1)], tries=1)
    ] == expected


def test_result_is_independent_of_row_order_and_query_plan(
    spark, sample_dir, tmp_path, request
):
    expected = collect_sorted_rows(fitting.cluster_releases(spark, sample_dir))
    for name in ("releases", "release_genres", "release_styles"):
        reversed_table = pq.read_table(f"{sample_dir}/{name}.parquet")[::-1]
        pq.write_to_dataset(
            reversed_table,
            tmp_path / f"{name}.parquet",
            max_rows_per_file=400,
            row_group_size=400,
        )
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(fitting.cluster_releases(spark, str(tmp_path))) == expected
    )


@pytest.mark.parametrize(
    ("k", "features"),
    [(0, NUMERIC_FEATURES), (-1, NUMERIC_FEATURES), (2, []), (2, ["year", "colour"])],
)
def test_rejects_invalid_options_before_reading_input(spark, tmp_path, k, features):
    with pytest.raises(ValueError, match="at least"):
        fitting.run_clustering(
            spark, str(tmp_path / "missing"), str(tmp_path), k, features
        )


def test_empty_vocabulary_yields_single_cluster(spark, tmp_path):
    releases = [(release_id, 1, None, 1990, None) for release_id in (1, 2)]
    data_dir = write_tables(
        tmp_path, releases=releases, release_genres=[(1, "Q & Z"), (2, "")]
    )
    assert collect_sorted_rows(fitting.cluster_releases_by_genre(spark, data_dir)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]


@pytest.mark.parametrize("years", [(1990, 1990), (None, None)])
def test_constant_or_null_years_are_treated_as_missing(spark, tmp_path, years):
    releases = [
        (release_id, 1, None, year, Decimal(release_id))
        for release_id, year in enumerate(years)
    ]
    data_dir = write_tables(tmp_path, releases=releases)
    assert sorted(
        row[1:3]
        for row in collect_sorted_rows(profiles.cluster_profiles(spark, data_dir))
    ) == [(-1, 0), (-1, 0.2)]


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        seeding, "starting_centres", lambda *_: [np.array([[0.0], [50.0], [60.0]])]
    )
    rows = [([], [value]) for value in (0.0, 0.1, 1.0, 2.0)]
    vectors_df = create_local_dataframe(
        spark, rows, "indices array<int>, numbers array<double>"
    )
    fit = kmeans.Points(vectors_df, 0, 1).fit(3)
    assert sorted(zip(fit.centres[:, 0], fit.sizes)) == [(0.05, 2), (1, 1), (2, 1)]


@pytest.mark.parametrize("whole_labels", [False, True])
def test_saved_model_reproduces_training_assignments(
    spark, tiny_dir, tmp_path, whole_labels
):
    model_dir = str(tmp_path)
    assignments = collect_sorted_rows(
        fitting.run_clustering(spark, tiny_dir, model_dir, 4, whole_labels=whole_labels)
    )
    model = ClusterModel.load(spark, model_dir)
    assert model.space.vocabulary.terms[0].startswith("genre:") == whole_labels
    assert (
        collect_sorted_rows(
            model.assign(
                model.space.vectors(
                    releases_with_terms(spark, tiny_dir, model.space.choice)
                )
            )
        )
        == assignments
    )
    metadata = json.loads(
        Path(versions.latest_version(spark, model_dir), "model.json").read_text()
    )
    assert metadata["total_cost"] == pytest.approx(
        sum(distance for *_, distance in assignments), rel=0.002
    )


def test_centroids_have_feature_names_and_match_cluster_members(spark, data_dir):
    catalog = DenseCatalog(data_dir)
    rows = collect_sorted_rows(fitting.cluster_centres(spark, data_dir))
    clusters, sizes, costs = zip(
        *sorted({(cluster, size, cost) for cluster, _, _, size, cost in rows})
    )
    values = {(cluster, feature): value for cluster, feature, value, *_ in rows}
    assert len(rows) == len(clusters) * len(catalog.names)
    centroids = [
        [values[cluster, name] for name in catalog.names] for cluster in clusters
    ]
    assert_valid_centroids(catalog.matrix, centroids, sizes, costs, 8)


def test_sweep_cost_is_near_optimal_for_every_k(spark, data_dir):
    matrix = DenseCatalog(data_dir).matrix
    rows = collect_sorted_rows(quality.cluster_count_sweep(spark, data_dir))
    for k in (1, 2, 4, 8, 16):
        centroids, sizes, costs = zip(*[row[2:] for row in rows if row[0] == k])
        assert_valid_centroids(matrix, centroids, sizes, costs, k)
        assert sum(costs) <= 1.1 * best_kmeans_cost(matrix, len(centroids)) + 1e-12


def test_single_cluster_centroid_equals_global_mean(spark, sample_dir):
    centroid = collect_sorted_rows(quality.cluster_count_sweep(spark, sample_dir))[0][2]
    np.testing.assert_allclose(
        centroid, DenseCatalog(sample_dir).matrix.mean(axis=0), atol=1e-12
    )


def test_flags_lowest_cost_restart_breaking_ties_by_lowest_seed(spark, data_dir):
    matrix = DenseCatalog(data_dir).matrix
    rows = collect_sorted_rows(quality.cluster_best_of_restarts(spark, data_dir))
    total_costs = []
    for seed in range(5):
        centroids, sizes, costs = zip(*[row[2:5] for row in rows if row[0] == seed])
        assert_valid_centroids(matrix, centroids, sizes, costs, 8)
        total_costs.append(sum(costs))
    assert all(
        is_best == (seed == np.argmin(total_costs)) for seed, *_, is_best in rows
    )


def test_silhouettes_match_brute_force(spark, data_dir):
    catalog = DenseCatalog(data_dir)
    ids, clusters, silhouettes = map(
        np.array,
        zip(*collect_sorted_rows(quality.cluster_silhouettes(spark, data_dir))),
    )
    assert ids.tolist() == catalog.ids
    assert_valid_clustering(catalog.matrix, clusters, 8)
    expected, sizes = [], np.bincount(clusters)
    for cluster, distances in zip(
        clusters, sq_distances(catalog.matrix, catalog.matrix)
    ):
        sums = np.bincount(clusters, distances)
        intra_dist = sums[cluster] / max(sizes[cluster] - 1, 1)
        inter_dist = np.delete(sums / sizes, cluster).min()
        expected.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[cluster] > 1
            else 0
        )
    np.testing.assert_allclose(silhouettes, expected, atol=1e-9)


def test_silhouettes_are_zero_for_single_cluster(spark, tmp_path):
    labels = [(1, "Pulse"), (2, "Pulse")]
    releases = [(release_id, 1, None, None, None) for release_id in (1, 2)]
    data_dir = write_tables(
        tmp_path, releases=releases, release_genres=labels, release_styles=labels
    )
    assert collect_sorted_rows(quality.cluster_silhouettes(spark, data_dir)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]


def test_profiles_match_cluster_member_statistics(spark, data_dir):
    catalog = DenseCatalog(data_dir, NUMERIC_FEATURES)
    rows = collect_sorted_rows(profiles.cluster_profiles(spark, data_dir))
    centroids = np.array([row[1:3] for row in rows])
    distances = sq_distances(catalog.matrix, centroids)
    costs = np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    clusters = assert_valid_centroids(
        catalog.matrix, centroids, [row[3] for row in rows], costs, 8
    )
    links = set(
        collect_sorted_rows(pq.read_table(f"{data_dir}/release_genres.parquet"))
    )
    for cluster, *_, first_year, last_year, mean_rating, top_genre in rows:
        member_ids = set(np.array(catalog.ids)[clusters == cluster])
        values = [catalog.releases[release_id] for release_id in member_ids]
        years = [year for year, _ in values if year is not None]
        ratings = [rating for _, rating in values if rating is not None]
        genre_counts = Counter(
            genre for release_id, genre in links if release_id in member_ids
        )
        assert (first_year, last_year) == (
            min(years, default=None),
            max(years, default=None),
        )
        assert mean_rating == (
            pytest.approx(float(sum(ratings) / len(ratings)), rel=1e-12)
            if ratings
            else None
        )
        assert top_genre == min(
            genre_counts, key=lambda genre: (-genre_counts[genre], genre), default=None
        )


def test_keywords_and_exemplars_match_fitted_clusters(spark, data_dir):
    catalog = DenseCatalog(data_dir)
    assignments = collect_sorted_rows(fitting.cluster_releases(spark, data_dir))
    clusters = np.array([cluster for _, cluster, _ in assignments])

    def compute_word_shares(matrix):
        shares = (
            Decimal(int(count) * 100) / len(matrix)
            for count in matrix.sum(axis=0)[: len(catalog.words)]
        )
        return [share.quantize(Decimal("0.01"), ROUND_HALF_UP) for share in shares]

    keywords, exemplars = [], []
    for cluster in range(clusters.max() + 1):
        shares = zip(
            catalog.words,
            compute_word_shares(catalog.matrix[clusters == cluster]),
            compute_word_shares(catalog.matrix),
        )
        ranked = sorted(
            (overall_pct - cluster_pct, word, cluster_pct, overall_pct)
            for word, cluster_pct, overall_pct in shares
            if cluster_pct > overall_pct
        )
        keywords += [
            (cluster, rank, *row[1:]) for rank, row in enumerate(ranked[:5], 1)
        ]
        members = sorted(
            (distance, release_id)
            for release_id, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        )
        exemplars += [
            (cluster, rank, release_id, *catalog.releases[release_id], distance)
            for rank, (distance, release_id) in enumerate(members[:5], 1)
        ]
    assert collect_sorted_rows(profiles.cluster_keywords(spark, data_dir)) == keywords
    assert (
        collect_sorted_rows(profiles.cluster_exemplars(spark, data_dir).drop("name"))
        == exemplars
    )


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index of two clusterings by comparing every pair of rows."""
    pair_counts = Counter(
        (labels_a[i] == labels_a[j], labels_b[i] == labels_b[j])
        for i, j in combinations(range(len(labels_a)), 2)
    )
    both = pair_counts[1, 1]
    neither = pair_counts[0, 0]
    only_a = pair_counts[1, 0]
    only_b = pair_counts[0, 1]
    if not only_a and not only_b:
        return 1
    denominator = (both + only_a) * (only_a + neither) + (both + only_b) * (
        only_b + neither
    )
    return 2 * (both * neither - only_a * only_b) / denominator


def test_adjusted_rand_index_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    cases = [
        ([0, 0, 1, 1], [1, 1, 0, 0]),
        ([0, 0, 1, 1], [0, 1, 0, 1]),
        ([0, 0, 0], [0, 0, 0]),
        ([0, 0, 0], [0, 1, 2]),
        ([0, 1], [1, 0]),
        ([0], [0]),
        rng.integers(4, size=(2, 90)).tolist(),
    ]
    rows = [
        (run_id, *clusters)
        for run_id, case in enumerate(cases)
        for clusters in zip(*case)
    ]
    actual = collect_sorted_rows(
        quality.adjusted_rand_index(
            create_local_dataframe(spark, rows, "run int, a int, b int"),
            "run",
            "a",
            "b",
        )
    )
    expected = [
        (run_id, len(case[0]), adjusted_rand_index(*case))
        for run_id, case in enumerate(cases)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_stability_compares_each_seed_with_baseline(spark, tiny_dir, tmp_path):
    baseline_clusters, last_seed_clusters = (
        [
            cluster
            for _, cluster, _ in collect_sorted_rows(
                fitting.run_clustering(spark, tiny_dir, str(tmp_path), seed=seed)
            )
        ]
        for seed in (0, 4)
    )
    rows = collect_sorted_rows(quality.cluster_stability(spark, tiny_dir))
    assert [row[:2] for row in rows] == [
        (seed, len(baseline_clusters)) for seed in (1, 2, 3, 4)
    ]
    assert rows[-1][2] == pytest.approx(
        adjusted_rand_index(baseline_clusters, last_seed_clusters)
    )


def test_refresh_updates_centroids_in_saved_feature_space(
    spark, tiny_dir, sample_dir, tmp_path
):
    model_dir = str(tmp_path)
    fitting.run_clustering(spark, tiny_dir, model_dir, 4, NUMERIC_FEATURES)
    original_model = ClusterModel.load(spark, model_dir)
    assignments = collect_sorted_rows(
        fitting.run_refresh(spark, sample_dir, model_dir, iterations=3)
    )

    old_catalog = DenseCatalog(tiny_dir, NUMERIC_FEATURES)
    new_catalog = DenseCatalog(sample_dir, NUMERIC_FEATURES)
    matrix = np.array(
        [old_catalog.vector(set(), *values) for values in new_catalog.releases.values()]
    )
    centroids = run_lloyd_kmeans(matrix, original_model.fit.centres, 3)
    refreshed_model = ClusterModel.load(spark, model_dir)
    assert refreshed_model.space.bounds == original_model.space.bounds
    np.testing.assert_allclose(refreshed_model.fit.centres, centroids, atol=1e-12)
    assert [row[:2] for row in assignments] == list(
        zip(new_catalog.ids, sq_distances(matrix, centroids).argmin(axis=1))
    )


def test_fit_from_given_centroids_matches_ten_lloyd_iterations(spark, data_dir):
    matrix = DenseCatalog(data_dir, NUMERIC_FEATURES).matrix
    centroids = run_lloyd_kmeans(matrix, np.array(BASELINE_CENTRES), 10)
    distances = sq_distances(matrix, centroids)
    sizes, costs = (
        np.bincount(distances.argmin(axis=1), weights, 6)
        for weights in (None, distances.min(axis=1))
    )
    actual = collect_sorted_rows(fitting.cluster_from_given_centres(spark, data_dir))
    np.testing.assert_allclose(
        actual, np.column_stack([range(6), centroids, sizes, costs]), atol=1e-10
    )


def test_assigns_new_releases_without_changing_existing_clusters(spark, data_dir):
    catalog = DenseCatalog(data_dir)
    rows = collect_sorted_rows(fitting.assign_harvested_releases(spark, data_dir))
    existing_rows = [
        (release_id, *rest) for release_id, is_new, *rest in rows if not is_new
    ]
    assert existing_rows == collect_sorted_rows(
        fitting.cluster_releases(spark, data_dir)
    )

    genres, styles = (
        words_by_release(harvested_labels(data_dir, label_type))
        for label_type in ("genre", "style")
    )
    vectors = {
        release_id: catalog.vector(
            genres[release_id] | styles[release_id], year, rating
        )
        for release_id, _, _, year, rating in collect_sorted_rows(
            run_reference_sql(data_dir, "extract_releases")
        )
        if release_id not in catalog.releases
        and release_id in genres
        and release_id in styles
    }
    ids, _, clusters, actual_distances = zip(*[row for row in rows if row[1]])
    assert list(ids) == list(vectors)
    centroids = compute_centroids(
        catalog.matrix, np.array([cluster for _, cluster, _ in existing_rows])
    )
    distances = sq_distances(np.array(list(vectors.values())), centroids)
    np.testing.assert_allclose(
        actual_distances, distances[np.arange(len(ids)), clusters], atol=1e-9
    )
    assert np.mean(actual_distances <= distances.min(axis=1) + 1e-9) >= 0.98


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith(("cluster_", "assign_"))]
)
def test_clustering_queries_handle_empty_input(spark, empty_dir, name):
    baseline_rows = [
        (cluster, *centroid, 0, 0) for cluster, centroid in enumerate(BASELINE_CENTRES)
    ]
    assert collect_sorted_rows(QUERIES[name](spark, empty_dir)) == (
        baseline_rows if name == "cluster_from_given_centres" else []
    )
