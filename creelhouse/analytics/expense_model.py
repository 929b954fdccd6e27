"""Linear regression of campaign expense on days at sea, crew size and fuel.

The model is fitted by ordinary least squares. Means and covariances are computed in a single Spark
aggregation; only a system of three equations is solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from creelhouse.functions.sql import literal
from creelhouse.operators.reshape import literal_table
from creelhouse.storage.versions import Version, VersionedFolder

FEATURES = ("campagne_jours_mer", "campagne_nbre_equipage", "campagne_carburant_qte")
TARGET = "campagne_depense"
INTERCEPT = "intercept"

_HAS_ALL_FEATURES = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)


def train(campaigns_df: DataFrame, target: VersionedFolder) -> Version:
    """Fit the model and publish its ``coefficients``, which are null without training samples."""
    variables = (*FEATURES, TARGET)
    mean_exprs = (f"avg({name})" for name in variables)
    cov_exprs = (f"covar_pop({x}, {y})" for x in FEATURES for y in variables)
    varying_exprs = (f"min({name}) < max({name})" for name in FEATURES)
    stats_df = campaigns_df.where(
        f"{_HAS_ALL_FEATURES} AND {TARGET} IS NOT NULL"
    ).selectExpr(
        "count(*)",
        *(
            f"array({', '.join(aggs)})"
            for aggs in (mean_exprs, cov_exprs, varying_exprs)
        ),
    )
    num_samples, *stats = stats_df.first()
    terms = (INTERCEPT, *FEATURES)
    solution = (
        _solve_least_squares(*map(np.array, stats))
        if num_samples
        else [None] * len(terms)
    )
    coefficients = dict(zip(terms, solution, strict=True))
    with target.publish(examples=num_samples, coefficients=coefficients) as draft:
        df = literal_table(draft.spark, ("term", "value"), coefficients.items())
        draft.write(
            "coefficients", df.selectExpr("term", "double(value) AS value").coalesce(1)
        )
    return draft


def _solve_least_squares(
    means: np.ndarray, cov: np.ndarray, is_varying: np.ndarray
) -> list[float]:
    """Return the intercept and slopes, using the minimum-norm solution for collinear features.

    Constant features get a slope of 0. Variance cannot be used to detect them: merging partitions
    introduces floating-point error, which scaling would amplify.
    """
    cov = cov.reshape(len(FEATURES), -1) * is_varying[:, None]
    feature_cov = cov[:, :-1] * is_varying
    target_cov = cov[:, -1]
    scale = np.sqrt(np.diag(feature_cov))
    scale[scale == 0] = 1
    correlations = feature_cov / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, target_cov / scale, rcond=1e-12)[0]
        / scale
        * is_varying
    )
    return [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]


def score(campaigns_df: DataFrame, model: Version) -> DataFrame:
    """Return the predicted expense and residual (``excess``) for campaigns with all features."""
    coefs = {
        term: literal(value) for term, value in model.properties["coefficients"].items()
    }
    prediction = " + ".join(
        [coefs[INTERCEPT], *(f"{coefs[name]} * {name}" for name in FEATURES)]
    )
    return campaigns_df.where(_HAS_ALL_FEATURES).selectExpr(
        "campagne_id",
        TARGET,
        f"double({prediction}) AS expected_depense",
        f"{TARGET} - ({prediction}) AS excess",
    )
