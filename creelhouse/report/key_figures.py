"""Key figures (KPIs) for each report theme, extracted from the aggregated indicator tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from creelhouse.functions.numbers import percent_change
from creelhouse.functions.sql import literal, literals
from creelhouse.operators.reshape import union_all
from creelhouse.report.fishers import NO_PATRON, OTHER_PATRON, OWN_PATRON
from creelhouse.report.fleet import NO_ENGINE, ONE_ENGINE, SEVERAL_ENGINES
from creelhouse.report.indicators import theme_of
from creelhouse.warehouse.conform import NO_COMMUNE

# The headline figure for each indicator that can be summarised as a single number.
HEADLINES = (
    "active_fishers",
    "own_patron",
    "vessels",
    "several_engines",
    "weight",
    "value_xpf",
    "located_pct",
    "campaigns",
    "mean_duration",
    "active_campaigns",
    "revenue_to_date",
    "mean_benefice",
)


class Figure(NamedTuple):
    """A key figure, defined by SQL aggregate expressions over an indicator table.

    ``value`` defaults to the column ``name`` of a single-row table. ``previous`` is the prior-year
    value, and ``subject`` is the name of the species, zone or fee the figure refers to.
    """

    code: str
    name: str
    label: str
    unit: str | None = None
    value: str | None = None
    previous: str = "NULL"
    subject: str = "NULL"


def _cell(column: str, condition: str) -> str:
    return f"max({column}) FILTER (WHERE {condition})"


def _to_date(code: str, measure: str, label: str, unit: str | None = None) -> Figure:
    values = (
        _cell(f"{period}_value", f"measure = '{measure}'")
        for period in ("current", "previous")
    )
    return Figure(
        code, f"{measure}_to_date", f"{label} depuis le 1er janvier", unit, *values
    )


def _year_over_year_figure(
    code: str, name: str, label: str, unit: str | None = None
) -> Figure:
    return Figure(code, name, label, unit, previous=f"max({name}_previous)")


def _count_and_share_figures(
    code: str, name: str, label: str, count_col: str, label_col: str
) -> list[Figure]:
    condition = f"{label_col} = {literal(label)}"
    return [
        Figure(code, name, label, value=_cell(count_col, condition)),
        Figure(
            code, f"{name}_pct", f"{label}, en part", "%", _cell("share_pct", condition)
        ),
    ]


def _patron_figures(name: str, label: str) -> list[Figure]:
    return _count_and_share_figures("3.1.4", name, label, "captains", "situation")


def _engine_figures(name: str, label: str) -> list[Figure]:
    return _count_and_share_figures("3.2.4", name, label, "vessels", "motorisation")


def _figures_by_table(year: int) -> dict[str, list[Figure]]:
    """Return the key figure definitions for ``year``, keyed by source indicator table."""
    commune_count = f"count_if(commune != {literal(NO_COMMUNE)})"
    mean_weight = _cell("mean_weight", f"annee = {year}")
    return {
        "kpi_fishers": [
            _year_over_year_figure("3.1.1", "active_fishers", "Pêcheurs actifs"),
            _year_over_year_figure("3.1.2", "mean_age", "Âge moyen", "ans"),
            Figure("3.1.2", "women_pct", "Femmes", "%"),
            Figure("3.1.2", "new_fishers", "Pêcheurs dans leur première année"),
            Figure("3.1.3", "mean_experience", "Années de licence en moyenne", "ans"),
        ],
        "fishers_by_commune": [
            Figure(
                "3.1.2",
                "communes",
                "Communes avec un pêcheur actif",
                value=commune_count,
            ),
        ],
        "captain_patron_split": [
            *_patron_figures("own_patron", OWN_PATRON),
            *_patron_figures("other_patron", OTHER_PATRON),
            *_patron_figures("no_patron", NO_PATRON),
        ],
        "kpi_fleet": [
            Figure("3.2.1", "vessels", "Navires"),
            Figure("3.2.2", "mean_vessel_age", "Âge moyen", "ans", "max(mean_age)"),
            Figure(
                "3.2.2", "median_vessel_age", "Âge médian", "ans", "max(median_age)"
            ),
            Figure("3.2.2", "aged_30_pct", "Navires d'au moins 30 ans", "%"),
            Figure("3.2.2", "without_year", "Navires sans année de construction"),
            Figure("3.2.2", "discarded", "Navires à l'année invraisemblable"),
            Figure("3.2.4", "with_engine", "Navires avec un moteur connu"),
        ],
        "fleet_engine_classes": [
            *_engine_figures("one_engine", ONE_ENGINE),
            *_engine_figures("several_engines", SEVERAL_ENGINES),
            *_engine_figures("no_engine", NO_ENGINE),
        ],
        "kpi_captures": [
            Figure("3.3.1", "captures", "Captures"),
            Figure("3.3.1", "weight", "Poids total"),
            Figure("3.3.1", "mean_weight", "Poids moyen d'une capture"),
            Figure("3.3.1", "quantity", "Pièces"),
            Figure("3.3.2", "value_xpf", "Valeur totale", "XPF"),
            Figure("3.3.2", "mean_price", "Prix par unité de poids", "XPF"),
            Figure("3.3.2", "species_count", "Espèces"),
            Figure(
                "3.3.2",
                "main_species_pct",
                "1re espèce",
                "%",
                subject="max(main_species)",
            ),
            Figure("3.3.3", "located_pct", "Captures avec une zone", "%"),
            Figure(
                "3.3.3",
                "zone_count",
                "Zones, et la plus pêchée",
                subject="max(main_zone)",
            ),
        ],
        "kpi_activity": [
            Figure("3.4.1", "campaigns", "Campagnes, toutes années"),
            Figure("3.4.2", "mean_duration", "Durée moyenne", "jours"),
            Figure("3.4.2", "median_duration", "Durée médiane", "jours"),
            Figure("3.4.2", "missing_date", "Campagnes à la date manquante"),
            Figure("3.4.2", "end_before_start", "Campagnes aux dates inversées"),
            Figure("3.4.4", "active_campaigns", "Campagnes en mer"),
            Figure("3.4.4", "open_without_end", "Campagnes sans date de fin"),
        ],
        "captures_per_campaign": [
            Figure(
                "3.4.3",
                "campaign_weight",
                f"Poids par campagne {year}",
                value=mean_weight,
            ),
        ],
        "year_to_date_comparison": [
            _to_date("3.4.1", "campaigns", "Campagnes"),
            _to_date("3.4.2", "sea_days", "Temps en mer", "jours"),
            _to_date("3.4.2", "fishing_days_pct", "Temps en mer passé à pêcher", "%"),
            _to_date("3.5.1", "revenue", "Recette", "XPF"),
            _to_date("3.5.1", "expense", "Dépense", "XPF"),
            _to_date("3.5.1", "profit", "Bénéfice", "XPF"),
            _to_date(
                "3.5.1", "median_fisher_profit", "Bénéfice médian d'un pêcheur", "XPF"
            ),
            _to_date("3.5.1", "fishers_at_loss_pct", "Pêcheurs en perte", "%"),
        ],
        "campaign_profit_summary": [
            Figure("3.5.2", "mean_recette", "Recette moyenne d'une campagne", "XPF"),
            Figure("3.5.2", "mean_benefice", "Bénéfice moyen d'une campagne", "XPF"),
            Figure("3.5.2", "median_benefice", "Bénéfice médian d'une campagne", "XPF"),
            Figure("3.5.2", "loss_pct", "Campagnes en perte", "%"),
            Figure("3.5.2", "gaps", "Campagnes aux comptes incohérents"),
        ],
        "mean_fee_per_campaign": [
            Figure(
                "3.5.3",
                "mean_fee",
                "Frais moyens",
                "XPF",
                _cell("mean_fee", "axis = 'all'"),
            ),
        ],
        "fees_by_type": [
            Figure(
                "3.5.3",
                "main_fee_type_pct",
                "1re nature de frais",
                "%",
                _cell("share_pct", "rank_no = 1"),
                subject=_cell("nature_frais", "rank_no = 1"),
            ),
        ],
    }


def key_figures(get_table: Callable[[str], DataFrame], year: int) -> DataFrame:
    """Return all key figures in long format. ``get_table`` returns an indicator table by name."""
    figure_dfs = (
        get_table(name).selectExpr(
            f"array({', '.join(map(_as_struct, figures))}) AS figures"
        )
        for name, figures in _figures_by_table(year).items()
    )
    return (
        union_all(figure_dfs)
        .selectExpr("inline(figures)")
        .selectExpr(
            "*", f"{percent_change('value', 'previous_value')} AS variation_pct"
        )
    )


def _as_struct(figure: Figure) -> str:
    return f"""struct(
        {literal(theme_of(figure.code))} AS theme,
        {literal(figure.code)} AS code,
        {literal(figure.name)} AS figure,
        {literal(figure.label)} AS label,
        string({figure.subject}) AS subject,
        string({literal(figure.unit)}) AS unit,
        double({figure.value or f'max({figure.name})'}) AS value,
        double({figure.previous}) AS previous_value)"""


def headlines(figures: DataFrame) -> DataFrame:
    """Return the ``code`` and value (as ``figure``) of the twelve headline figures."""
    return figures.where(f"figure IN ({literals(HEADLINES)})").selectExpr(
        "code", "value AS figure"
    )
