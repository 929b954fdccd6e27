"""Registry of the report's themes and indicator tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from creelhouse.model.base import Model
from creelhouse.report import activity, catch, economy, fees, fishers, fleet

# Default reporting date for queries on a register folder.
AS_OF = date(2026, 6, 30)

# Indicator codes are prefixed with their theme code.
THEMES = {
    "3.1": "Pêcheurs",
    "3.2": "Flotte",
    "3.3": "Captures",
    "3.4": "Activité",
    "3.5": "Économie",
}


def theme_of(code: str) -> str:
    return THEMES[code.rpartition(".")[0]]


@dataclass(frozen=True)
class IndicatorTable:
    """Definition of a stored indicator table.

    If ``dated`` is set, ``compute`` receives the reporting date as its second argument.
    If ``zoned`` is set, it receives the precomputed ``zone_totals`` instead, when available.
    """

    compute: Callable[..., DataFrame]
    dated: bool = False
    zoned: bool = False

    def __call__(
        self, model: Model, as_of: date, zone_totals: DataFrame | None = None
    ) -> DataFrame:
        if self.zoned:
            return self.compute(model, zone_totals)
        return self.compute(model, as_of) if self.dated else self.compute(model)


# Listed in submission order: dependencies of the key figures first, then the slow tables.
TABLES = {
    "year_to_date_comparison": IndicatorTable(economy.year_to_date, dated=True),
    "campaign_profit_summary": IndicatorTable(economy.campaign_profit_summary),
    "kpi_captures": IndicatorTable(catch.key_figures, zoned=True),
    "kpi_fishers": IndicatorTable(fishers.key_figures, dated=True),
    "kpi_fleet": IndicatorTable(fleet.key_figures, dated=True),
    "kpi_activity": IndicatorTable(activity.key_figures, dated=True),
    "mean_fee_per_campaign": IndicatorTable(fees.mean_per_campaign),
    "fees_by_type": IndicatorTable(fees.by_type),
    "fishers_by_commune": IndicatorTable(fishers.by_commune, dated=True),
    "captain_patron_split": IndicatorTable(fishers.captain_patron_split, dated=True),
    "captures_per_campaign": IndicatorTable(activity.captures_per_campaign),
    "fleet_engine_classes": IndicatorTable(fleet.engine_classes),
    "fisher_profit_summary": IndicatorTable(economy.fisher_profit_summary),
    "weight_by_zone": IndicatorTable(catch.by_zone, zoned=True),
    "captures_by_species": IndicatorTable(catch.by_species),
    "top_products": IndicatorTable(catch.top_products),
    "top_campaign_species": IndicatorTable(catch.top_campaign_species),
    "captures_by_month": IndicatorTable(catch.by_month),
    "top_fee_types_by_year": IndicatorTable(fees.top_types_by_year),
    "fees_by_year_wide": IndicatorTable(fees.by_year_wide),
    "fisher_yearly_evolution": IndicatorTable(fishers.yearly_evolution, dated=True),
    "fisher_age_bands": IndicatorTable(fishers.age_bands, dated=True),
    "fisher_gender_split": IndicatorTable(fishers.gender_split, dated=True),
    "fisher_experience_bands": IndicatorTable(fishers.experience_bands, dated=True),
    "campaigns_by_month": IndicatorTable(activity.by_month),
    "campaign_duration_bands": IndicatorTable(activity.duration_bands),
    "active_campaigns": IndicatorTable(activity.active_campaigns, dated=True),
    "finance_by_year": IndicatorTable(economy.finance_by_year),
    "campaign_profit_bands": IndicatorTable(economy.campaign_profit_bands),
    "fleet_age_bands": IndicatorTable(fleet.age_bands, dated=True),
}
