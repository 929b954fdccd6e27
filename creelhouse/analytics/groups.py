"""Business groups: connected components of captains and patrons linked by shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.sql import exprs
from creelhouse.model.base import Model
from creelhouse.operators.components import connected_components
from creelhouse.operators.lookup import lookup


def find_business_groups(model: Model) -> DataFrame:
    """Return each person with their group's id (smallest member id), size and captain count."""
    edges_df = model.licences().selectExpr("capitaine_id", "patron_pecheur_id")
    members_df = (
        model.persons()
        .join(
            connected_components(edges_df).toDF("personne_id", "component"),
            "personne_id",
            "left",
        )
        .selectExpr(
            "personne_id",
            "est_capitaine",
            "coalesce(component, personne_id) AS component",
        )
    )
    groups_df = members_df.groupBy("component").agg(
        *exprs(
            "min(personne_id) AS group_id",
            "count(*) AS persons",
            "count_if(est_capitaine) AS captains",
        )
    )
    return lookup(members_df, groups_df, "component").drop("est_capitaine", "component")
