"""Fishing profiles: k-means clustering of captains by the species composition of their catch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.sql import exprs
from creelhouse.model.base import CATCH_MEASURES, Model
from creelhouse.operators.clustering import k_means
from creelhouse.operators.lookup import lookup
from creelhouse.operators.numbering import rank_top
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.storage.versions import Version, VersionedFolder

NUM_PROFILES = 6


def publish_profiles(
    model: Model, target: VersionedFolder, k: int = NUM_PROFILES
) -> Version:
    """Cluster captains and publish the assignments as ``members`` and centroids as ``centres``."""
    with ScratchSpace(target.spark, "profiles") as scratch, target.publish() as draft:
        weights_df = scratch.save(_aggregate_catch_weights(model))
        clusters = k_means(_initialise_profiles(weights_df, k), k, scratch)
        members_df = clusters.members.selectExpr(
            "item AS capitaine_id", "weight", "cluster AS profile_no", "distance"
        )
        centroids_df = clusters.centres.toDF("profile_no", "categorie_code", "share")
        draft.write_all(
            {"members": lambda: members_df, "centres": lambda: centroids_df}
        )
    return draft


def _aggregate_catch_weights(model: Model) -> DataFrame:
    """Sum positive catch weights by captain and species code."""
    weight_col = CATCH_MEASURES["weight"]
    campaign_weights_df = (
        model.captures("campagne_id", "categorie_code", weight_col)
        .where(f"categorie_code IS NOT NULL AND {weight_col} > 0")
        .groupBy("campagne_id", "categorie_code")
        .agg(*exprs(f"sum({weight_col}) AS weight"))
    )
    return (
        lookup(
            campaign_weights_df, model.captained_campaigns("campagne_id"), "campagne_id"
        )
        .where("capitaine_id IS NOT NULL")
        .groupBy(*exprs("capitaine_id AS item", "categorie_code AS feature"))
        .agg(*exprs("sum(weight) AS weight"))
    )


def _initialise_profiles(weights_df: DataFrame, k: int) -> DataFrame:
    """Normalise each captain's catch weights and assign an initial cluster.

    The top ``k`` species by total weight each seed a cluster. A captain is assigned to the one
    whose species they caught most of, or to cluster 1 if they caught none of them.
    """
    species_totals_df = weights_df.groupBy("feature").agg(
        *exprs("sum(weight) AS weight")
    )
    top_species_df = rank_top(species_totals_df, k, "weight", "feature").selectExpr(
        "feature", "row_number() OVER (ORDER BY feature) AS leader"
    )
    item_window = "OVER (PARTITION BY item)"
    best_seed = (
        f"min(IF(leader IS NULL, NULL, struct(-weight AS rank, leader))) {item_window}"
    )
    return lookup(weights_df, top_species_df, "feature").selectExpr(
        "item",
        "feature",
        f"weight / sum(weight) {item_window} AS value",
        f"coalesce(({best_seed}).leader, 1) AS cluster",
        f"sum(weight) {item_window} AS weight",
    )
