"""Fisher indicators. A fisher is the captain named on a card.

Every measure counts distinct people, so cards do not need to be deduplicated first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from creelhouse.functions.bands import Bands
from creelhouse.functions.dates import subtract_one_year
from creelhouse.functions.numbers import percent, percent_change
from creelhouse.functions.sql import explode_rows, exprs, literal
from creelhouse.functions.text import or_label, strip_whitespace
from creelhouse.model.base import Model
from creelhouse.operators.lookup import lookup
from creelhouse.operators.numbering import rank_all
from creelhouse.operators.reshape import count_by_band
from creelhouse.warehouse.conform import NO_COMMUNE, NOT_SPECIFIED, UNKNOWN

AGE_BANDS = Bands(
    ("Moins de 30 ans", "30 à 44 ans", "45 à 59 ans", "60 ans et plus"), (30, 45, 60)
)
MAX_BANDED_AGE = 200
EXPERIENCE_BANDS = Bands(
    ("1 an", "2 ans", "3 ans", "4 ans", "5 ans et plus"), (2, 3, 4, 5)
)

OWN_PATRON = "Capitaine = patron"
OTHER_PATRON = "Patron différent"
NO_PATRON = "Patron non renseigné"
_PATRON_CONDITIONS = {
    OWN_PATRON: "patron_pecheur_id = capitaine_id",
    OTHER_PATRON: "patron_pecheur_id != capitaine_id",
    NO_PATRON: "patron_pecheur_id IS NULL",
}

# Any non-null status, even an empty string, means the permit is no longer valid.
_VALID_CARD_CONDITION = "capitaine_id IS NOT NULL AND carte_autorisation_statut IS NULL"


def _licences(model: Model) -> DataFrame:
    """Add ``licence_year``, kept as a string because it is hand-entered and compared as text."""
    return model.licences().selectExpr(
        "*", f"{strip_whitespace('carte_annee')} AS licence_year"
    )


def _licence_valid_on_expr(as_of: date) -> str:
    return f"licence_year = '{as_of.year}' AND date_delivrance <= {literal(as_of)}"


def _age_expr(date_expr: str) -> str:
    """Return SQL for age as a calendar-year difference, or null unless born by ``date_expr``."""
    return f"IF(date_naissance <= {date_expr}, year({date_expr}) - year(date_naissance), NULL)"


def _captains(model: Model) -> DataFrame:
    return model.persons().selectExpr(
        "personne_id AS capitaine_id", "date_naissance", "sexe"
    )


def active_cards(model: Model, as_of: date) -> DataFrame:
    """Return valid cards for the year of ``as_of`` that were issued on or before that date."""
    return _licences(model).where(
        f"{_VALID_CARD_CONDITION} AND {_licence_valid_on_expr(as_of)}"
    )


def _active_fishers(model: Model, as_of: date) -> DataFrame:
    active_captain_ids = (
        active_cards(model, as_of).selectExpr("capitaine_id").distinct()
    )
    return active_captain_ids.join(_captains(model), "capitaine_id", "left")


def _captain_licence_history(model: Model, as_of: date) -> DataFrame:
    """Return each captain's current and prior-year active flags and count of licensed years."""
    return (
        _licences(model)
        .where(_VALID_CARD_CONDITION)
        .groupBy("capitaine_id", "licence_year")
        .agg(*exprs("min(date_delivrance) AS date_delivrance"))
        .groupBy("capitaine_id")
        .agg(
            *exprs(
                f"bool_or({_licence_valid_on_expr(as_of)}) AS active",
                f"bool_or({_licence_valid_on_expr(subtract_one_year(as_of))}) AS was_active",
                f"count_if(licence_year <= '{as_of.year}') AS experience",
            )
        )
    )


def key_figures(model: Model, as_of: date) -> DataFrame:
    """Return active fisher count, age, sex and experience KPIs, with prior-year comparisons."""
    fishers = _captain_licence_history(model, as_of).join(
        _captains(model), "capitaine_id", "left"
    )
    previous_as_of = literal(subtract_one_year(as_of))
    women_count = (
        f"count_if(active AND left({strip_whitespace('sexe')}, 1) IN ('F', 'f'))"
    )
    return fishers.selectExpr(
        "count_if(active) AS active_fishers",
        "count_if(was_active) AS active_fishers_previous",
        f"{percent_change('count_if(active)', 'count_if(was_active)')} AS variation_pct",
        f"avg({_age_expr(literal(as_of))}) FILTER (WHERE active) AS mean_age",
        f"avg({_age_expr(previous_as_of)}) FILTER (WHERE was_active) AS mean_age_previous",
        f"{percent(women_count, 'count_if(active)')} AS women_pct",
        "avg(experience) FILTER (WHERE active) AS mean_experience",
        "count_if(active AND experience = 1) AS new_fishers",
    )


def yearly_evolution(model: Model, as_of: date) -> DataFrame:
    """Compute active fisher count and mean age at the end of each licence year, in one pass."""
    year_end = f"least(make_date(annee, 12, 31), {literal(as_of)})"
    is_active = f"{_VALID_CARD_CONDITION} AND licence_year = string(annee) AND date_delivrance <= {year_end}"
    # Keep inactive cards with a null captain ID so years with no active fishers still get a row.
    fishers = (
        _licences(model)
        .where("NOT licence_year RLIKE '[^0-9]'")
        .selectExpr("*", "try_cast(licence_year AS INT) AS annee")
        .where(f"annee <= {as_of.year}")
        .selectExpr("annee", f"IF({is_active}, capitaine_id, NULL) AS capitaine_id")
        .distinct()
    )
    return (
        lookup(fishers, _captains(model), "capitaine_id")
        .groupBy("annee")
        .agg(
            *exprs(
                "count(capitaine_id) AS active_fishers",
                f"avg({_age_expr(year_end)}) AS mean_age",
            )
        )
    )


def age_bands(model: Model, as_of: date) -> DataFrame:
    labels = (*AGE_BANDS.labels, NOT_SPECIFIED)
    band_no = f"""CASE WHEN age IS NULL THEN {len(labels)}
                       WHEN age <= {MAX_BANDED_AGE} THEN {AGE_BANDS.number('age')} END"""
    ages = _active_fishers(model, as_of).selectExpr(
        f"{_age_expr(literal(as_of))} AS age"
    )
    return count_by_band(ages, band_no, labels, "fishers")


def gender_split(model: Model, as_of: date) -> DataFrame:
    return (
        _active_fishers(model, as_of)
        .groupBy(*exprs(f"{or_label('sexe', NOT_SPECIFIED, UNKNOWN)} AS sexe"))
        .agg(*exprs("count(*) AS fishers"))
    )


def by_commune(model: Model, as_of: date) -> DataFrame:
    """Rank communes by active fisher count. A captain active in several communes counts in each."""
    counts = (
        active_cards(model, as_of)
        .groupBy(*exprs(f"{or_label('commune', NO_COMMUNE)} AS commune"))
        .agg(*exprs("count(DISTINCT capitaine_id) AS fishers"))
    )
    return rank_all(counts, "fishers", "commune")


def experience_bands(model: Model, as_of: date) -> DataFrame:
    active_fishers = _captain_licence_history(model, as_of).where("active")
    band_no = EXPERIENCE_BANDS.number("experience")
    return count_by_band(active_fishers, band_no, EXPERIENCE_BANDS.labels, "fishers")


def captain_patron_split(model: Model, as_of: date) -> DataFrame:
    """Count active captains by patron category. Those with multiple cards may count in several."""
    flags = {
        category: f"situation_{index}"
        for index, category in enumerate(_PATRON_CONDITIONS)
    }
    counts = (
        active_cards(model, as_of)
        .groupBy("capitaine_id")
        .agg(
            *exprs(
                *(
                    f"bool_or({condition}) AS {flags[name]}"
                    for name, condition in _PATRON_CONDITIONS.items()
                )
            )
        )
        .selectExpr(
            "count(*) AS everyone", *(f"count_if({f}) AS {f}" for f in flags.values())
        )
    )
    rows = (
        (literal(name), flag, percent(flag, "everyone")) for name, flag in flags.items()
    )
    return counts.selectExpr(explode_rows(("situation", "captains", "share_pct"), rows))
