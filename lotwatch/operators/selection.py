"""Filters and facets for selecting the market segment to report on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.scaling.ordering import add_row_numbers

# Number of models selected by default, in label order.
DEFAULT_MODEL_COUNT = 4


@dataclass(frozen=True)
class Selection:
    """User-selected report filters. An empty list or the scope ``all`` disables that filter."""

    models: Sequence[str] = ()
    scope: str = "all"
    years: Sequence[str] = ()

    def apply(self, cleaned: DataFrame) -> DataFrame:
        return filter_market(cleaned, self.models, self.scope, self.years)


def filter_market(
    cleaned: DataFrame,
    models: Sequence[str] = (),
    scope: str = "all",
    years: Sequence[str] = (),
) -> DataFrame:
    """Filter the cleaned listings by model, search scope and year."""
    filters = {
        "model": models,
        "search_scope": () if scope == "all" else [scope],
        "year": years,
    }
    for column, values in filters.items():
        if values:
            cleaned = cleaned.filter(F.col(column).isin(list(values)))
    return cleaned


def get_facet_values(
    cleaned: DataFrame, default_model_count: int = DEFAULT_MODEL_COUNT
) -> DataFrame:
    """Return the distinct models and years, numbered in code point order, with defaults flagged.

    Each unmatched title counts as a separate model, so cardinality grows with the data.
    """
    labels = cleaned.selectExpr(
        "stack(2, 'model', model, 'year', year) AS (facet, label)"
    )
    numbered = add_row_numbers(
        labels.dropna().distinct(), ["facet"], ["label"], "position"
    )
    is_default = F.expr(f"facet = 'year' OR position <= {default_model_count:d}")
    return numbered.withColumn("is_default", is_default)


def get_default_selection(
    cleaned: DataFrame, default_model_count: int = DEFAULT_MODEL_COUNT
) -> Selection:
    """Return the defaults that ``get_facet_values`` flags. The title rules bound the year count."""
    models = (
        cleaned.select("model")
        .dropna()
        .distinct()
        .orderBy("model")
        .take(default_model_count)
    )
    years = cleaned.agg(F.sort_array(F.collect_set("year"))).first()[0]
    return Selection(models=tuple(row.model for row in models), years=tuple(years))
