"""Analysis categories of crime types and outcomes.

A mapping is data, not code: each category lists the labels it takes (compared
trimmed and lower-cased) and one category takes every other label.  The defaults
below are the categories the efficiency and seasonality marts report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions import norm_label


@dataclass(frozen=True)
class CategoryMapping:
    """Labels per category ``(id, name, labels)`` and the category of all other labels."""

    groups: tuple[tuple[int, str, tuple[str, ...]], ...]
    default: tuple[int, str]

    def names(self) -> list[str]:
        return [name for _, name, _ in self.groups] + [self.default[1]]

    def category_id(self, label) -> F.Column:
        expr = None
        for cat_id, _, labels in self.groups:
            cond = norm_label(label).isin(*labels)
            expr = F.when(cond, F.lit(cat_id)) if expr is None else expr.when(cond, F.lit(cat_id))
        return expr.otherwise(F.lit(self.default[0])).cast("int")

    def category_name(self, label) -> F.Column:
        expr = None
        for _, name, labels in self.groups:
            cond = norm_label(label).isin(*labels)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr.otherwise(F.lit(self.default[1]))


# Crime type labels per analysis category; every other type is theft.
CRIME_CATEGORIES = CategoryMapping(
    groups=(
        (3, "Antisocial", ("anti-social behaviour", "public disorder", "criminal damage")),
        (2, "Violent", ("violence against the person", "sexual offences", "robbery",
                        "weapons possession", "violent crime")),
        (4, "Other", ("other offences", "drug offences")),
    ),
    default=(1, "Theft"),
)

# Street-feed outcome labels (the outcome at publication) per category; every other
# label is a penalty.
FIRST_OUTCOME_CATEGORIES = CategoryMapping(
    groups=(
        (3, "Warning", ("offender given a caution", "local resolution", "offender given a drugs warning")),
        (1, "No Consequence", ("none", "under investigation", "investigation complete; no suspect identified",
                               "unable to prosecute suspect", "awaiting court outcome",
                               "court result unavailable", "formal action not in public interest",
                               "action taken by another organisation", "defendant found not guilty",
                               "status update unavailable")),
    ),
    default=(2, "Penalty Issued"),
)

# Outcome-feed labels (the latest outcome) per category; every other label is a penalty.
FINAL_OUTCOME_CATEGORIES = CategoryMapping(
    groups=(
        (3, "Warning", ("offender given a caution", "local resolution", "offender given a drugs warning")),
        (1, "No Consequence", ("none", "under investigation", "investigation complete; no suspect identified",
                               "unable to prosecute suspect", "defendant found not guilty",
                               "formal action not in public interest",
                               "further investigation not in public interest",
                               "court case unable to proceed")),
    ),
    default=(2, "Penalty Issued"),
)

NO_CONSEQUENCE, PENALTY, WARNING = "No Consequence", "Penalty Issued", "Warning"


def categorise(dictionary: DataFrame, id_col: str, label_col: str, prefix: str, mapping: CategoryMapping) -> DataFrame:
    """Add ``{prefix}_id`` and ``{prefix}`` category columns to a label dictionary."""
    return dictionary.select(
        F.col(id_col),
        F.col(label_col),
        mapping.category_id(F.col(label_col)).alias(f"{prefix}_id"),
        mapping.category_name(F.col(label_col)).alias(prefix),
    )


def crime_category(types: DataFrame, mapping: CategoryMapping = CRIME_CATEGORIES) -> DataFrame:
    """Each crime type's analysis category (Theft, Violent, Antisocial or Other)."""
    return categorise(types, "crime_type_id", "crime_type", "type_cat", mapping)


def first_outcome_category(firsts: DataFrame, mapping: CategoryMapping = FIRST_OUTCOME_CATEGORIES) -> DataFrame:
    """Each first-outcome label's category (No Consequence, Penalty Issued or Warning)."""
    return categorise(firsts, "first_outcome_id", "first_outcome", "first_cat", mapping)


def final_outcome_category(finals: DataFrame, mapping: CategoryMapping = FINAL_OUTCOME_CATEGORIES) -> DataFrame:
    """Each final-outcome label's category (No Consequence, Penalty Issued or Warning)."""
    return categorise(finals, "final_outcome_id", "final_outcome", "final_cat", mapping)
