"""Validate estimates and models against exact computations in NumPy and pandas."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from creelhouse.analytics import expense_model, queries
from creelhouse.analytics.profiles import publish_profiles
from creelhouse.model.source import SourceModel
from creelhouse.specification import load_sql_spec
from tests.support.compare import assert_same_frames, connect_duckdb


def run_reference_query(folder, name):
    return connect_duckdb(folder).sql(load_sql_spec("creelhouse.analytics", name))


def load_dated_campaigns(folder):
    statement = """SELECT DISTINCT COLUMNS(* EXCLUDE (campagne_date_debut, campagne_date_fin)),
                       year(campagne_date_debut) AS annee
                   FROM campagne_peche WHERE annee BETWEEN 1990 AND 2050"""
    return connect_duckdb(folder).sql(statement).df()


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    expected = {
        row[:2]: row[2:]
        for row in run_reference_query(folder, "exact_distinct_activity").fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_activity(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for group, counts in expected.items():
        assert actual[group] == pytest.approx(counts, rel=0.03)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, folder):
    campaigns = load_dated_campaigns(folder).dropna(subset="campagne_benefice")
    actual = queries.approx_profit_quartiles(spark, folder).collect()
    assert len(actual) == campaigns.annee.nunique() + bool(len(campaigns))
    for year, count, *estimates in actual:
        profits = (
            campaigns[campaigns.annee == year] if year else campaigns
        ).campagne_benefice
        assert count == len(profits)
        for probability, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
            assert (profits < estimate).mean() <= probability + 0.01
            assert (profits <= estimate).mean() >= probability - 0.01


@pytest.mark.parametrize("folder", ["sample", "awkward"], indirect=True)
def test_holdout_predictions_match_least_squares_fit(spark, folder):
    campaigns = (
        load_dated_campaigns(folder)
        .dropna(subset=expense_model.FEATURES)
        .assign(one=1.0)
    )
    terms = ["one", *expense_model.FEATURES]
    training = campaigns[campaigns.annee < 2026].dropna(subset="campagne_depense")
    holdout = campaigns[campaigns.annee == 2026].set_index("campagne_id")
    expected = (
        holdout[terms] @ np.linalg.lstsq(training[terms], training.campagne_depense)[0]
    )
    scored = queries.campaign_expense_model(spark, folder).collect()
    predictions = {row.campagne_id: row.expected_depense for row in scored}
    assert predictions == pytest.approx(dict(expected))
    for _, declared, predicted, residual in scored:
        assert residual == (None if declared is None else declared - predicted)


@pytest.mark.parametrize(
    ("rows", "partitions"), [(399_999, 7), (400_003, 13), (123_457, 31)]
)
def test_constant_feature_has_zero_coefficient_despite_rounding(
    spark, target, rows, partitions
):
    campaigns = spark.range(rows, numPartitions=partitions).selectExpr(
        "string(id) AS campagne_id",
        "double(id % 9) AS campagne_jours_mer",
        "0.1D AS campagne_nbre_equipage",
        "double(id % 101) AS campagne_carburant_qte",
        "50D * (id % 9) + 2 * (id % 101) + pmod(hash(id), 21) - 10 AS campagne_depense",
    )
    model = expense_model.train(campaigns, target)
    assert model.properties["coefficients"]["campagne_nbre_equipage"] == 0
    larger_crews = campaigns.replace(0.1, 5.0, ["campagne_nbre_equipage"])
    assert expense_model.score(larger_crews, model).where("abs(excess) > 11").isEmpty()


def test_saved_model_handles_constant_and_collinear_features(spark, register, target):
    rows = [
        {
            "campagne_id": str(days),
            "campagne_date_debut": date(2026, 1, 1),
            "campagne_jours_mer": days,
            "campagne_nbre_equipage": 0.1,
            "campagne_carburant_qte": 30 * days,
            "campagne_depense": 500 + 1000 * days,
        }
        for days in range(8)
    ]
    folder = register(campaigns=rows)
    campaigns = SourceModel(spark, folder).campaigns()
    expense_model.train(campaigns, target)
    residuals = [
        row.excess for row in expense_model.score(campaigns, target.require()).collect()
    ]
    assert residuals == pytest.approx([0] * 8, abs=1e-6)
    # No campaign precedes 2026, so the query has no training data.
    untrained = queries.campaign_expense_model(spark, folder).collect()
    assert [row[2:] for row in untrained] == [(None, None)] * 8


@pytest.mark.parametrize("folder", ["sample", "awkward"], indirect=True)
def test_profiles_converge_and_are_no_worse_than_main_species_baseline(
    spark, folder, target
):
    weights = run_reference_query(folder, "captain_catch_mixes").df()
    weights = weights.pivot(
        index="capitaine_id", columns="categorie_code", values="weight"
    )
    catch_shares = weights.div(weights.sum(axis=1), axis=0).fillna(0)

    published = publish_profiles(SourceModel(spark, folder), target)
    members = published["members"].toPandas().set_index("capitaine_id")
    assert sorted(members.index) == sorted(catch_shares.index)
    members = members.loc[catch_shares.index]
    assert members.weight.to_numpy() == pytest.approx(weights.sum(axis=1).to_numpy())

    centroids = catch_shares.groupby(members.profile_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    stored = {
        (profile_no, code): share
        for profile_no, code, share in published["centres"].collect()
    }
    assert stored == pytest.approx(
        {key: share for key, share in centroids.stack().items() if share}
    )

    distances = np.linalg.norm(
        catch_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(catch_shares)), members.profile_no - 1]
    assert members.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    main_species = catch_shares[sorted(weights.sum().nlargest(6).index)].idxmax(axis=1)
    baseline_inertia = (
        ((catch_shares - catch_shares.groupby(main_species).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert (assigned_distances**2).sum() <= baseline_inertia + 1e-9


def test_profiles_do_not_depend_on_partitioning(spark, awkward, configure):
    baseline = queries.fisher_catch_profiles(spark, awkward)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_frames(queries.fisher_catch_profiles(spark, awkward), baseline)


def test_profiles_are_empty_without_catch_data(spark, empty):
    assert queries.fisher_catch_profiles(spark, empty).isEmpty()
