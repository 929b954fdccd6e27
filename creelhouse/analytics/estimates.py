"""Mergeable sketches for when exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.dates import CALENDAR
from creelhouse.functions.sql import exprs, literals
from creelhouse.model.base import Model
from creelhouse.operators.lookup import lookup
from creelhouse.report.economy import QUARTILES

# 2^14 HyperLogLog registers give a standard error of 0.8 %.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_distinct_activity(model: Model) -> DataFrame:
    """Estimate distinct campaigns and captains per species code and year.

    A null year marks the all-years row, which merges the yearly sketches so captures are read once.
    """
    id_columns = {"campaigns": "campagne_id", "captains": "capitaine_id"}
    catch_df = model.captures("campagne_id", "categorie_code").where(
        "categorie_code IS NOT NULL"
    )
    # Hash the ids first: sketches ignore empty strings, which are valid ids here.
    sketch_exprs = (
        f"hll_sketch_agg(IF({col} IS NULL, NULL, xxhash64({col})), {HLL_LG_CONFIG_K}) AS {name}"
        for name, col in id_columns.items()
    )
    count_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in id_columns
    )
    return (
        lookup(
            catch_df.distinct(),
            model.captained_campaigns("campagne_id", "annee"),
            "campagne_id",
        )
        .where("annee IS NOT NULL")
        .groupBy("categorie_code", "annee")
        .agg(*exprs(*sketch_exprs))
        .selectExpr(
            "categorie_code", "explode(array(annee, NULL)) AS annee", *id_columns
        )
        .groupBy("categorie_code", "annee")
        .agg(*exprs(*count_exprs))
    )


def estimate_profit_quartiles(model: Model) -> DataFrame:
    """Estimate campaign profit quartiles per year; a null year marks the all-years row."""
    quantiles = f"array({literals(QUARTILES.values())})"
    estimates = f"percentile_approx(campagne_benefice, {quantiles}, {QUANTILE_ACCURACY}) AS estimates"
    return (
        model.campaigns("annee", "campagne_benefice", date_debut=CALENDAR)
        .where("campagne_benefice IS NOT NULL")
        .rollup("annee")
        .agg(*exprs("count(*) AS campaigns", estimates))
        .selectExpr(
            "annee",
            "campaigns",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
        )
    )
