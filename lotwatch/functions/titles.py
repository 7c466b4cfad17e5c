"""Rules that read year, make, model and trim out of free-text titles.

Every rule asks whether a title contains a text, anywhere and in any ASCII case, and the first
rule that applies wins. Order therefore matters: an Escape "ST-Line Select" is an SE, because
"Select" contains "SE".
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrimRule:
    """Applies if the title contains ``text`` and not ``unless``. The label defaults to the text."""

    text: str
    label: str | None = None
    unless: str | None = None


@dataclass(frozen=True)
class ModelFamily:
    """A model, recognised by titles that contain all of ``texts``."""

    texts: tuple[str, ...]
    make: str
    model: str
    trims: tuple[TrimRule, ...] = ()
    other_trim: str | None = None


class TitleLabels(NamedTuple):
    make: str
    model: str
    trim: str | None


def _sql_literal(text: str | None) -> str:
    if text is None:
        return "CAST(NULL AS STRING)"
    # Octal escapes also keep the parser from reading ${...} as one of its variables.
    return (
        "'" + re.sub(r"[\\'$]", lambda special: f"\\{ord(special[0]):03o}", text) + "'"
    )


def _sql_contains(column: str, text: str) -> str:
    return f"contains(`{column}`, {_sql_literal(text.lower())})"


def _sql_case_when(branches: list[tuple[str, object]], otherwise: object) -> str:
    whens = " ".join(f"WHEN {test} THEN {value}" for test, value in branches)
    return f"CASE {whens} ELSE {otherwise} END" if branches else str(otherwise)


@dataclass(frozen=True)
class TitleRules:
    """Model years and model families, each in the order in which they are tried."""

    years: tuple[str, ...]
    families: tuple[ModelFamily, ...]

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> TitleRules:
        """Read what ``to_json`` wrote. Fields that have a default may be left out."""

        def family(
            texts: list[str], trims: list[dict] = (), **labels: str
        ) -> ModelFamily:
            return ModelFamily(
                tuple(texts), trims=tuple(TrimRule(**trim) for trim in trims), **labels
            )

        given = json.loads(text)
        families = tuple(family(**fields) for fields in given["families"])
        return cls(tuple(map(str, given["years"])), families)

    def with_trim(self, model: str, trim: TrimRule, before: str) -> TitleRules:
        """These rules, with a model also trying ``trim`` just before the rule for another text."""

        def amended(family: ModelFamily) -> ModelFamily:
            at = [known.text for known in family.trims].index(before)
            return replace(family, trims=(*family.trims[:at], trim, *family.trims[at:]))

        families = (
            amended(one) if one.model == model else one for one in self.families
        )
        return replace(self, families=tuple(families))

    def with_family(self, family: ModelFamily) -> TitleRules:
        """These rules, with one more family that is tried last."""
        return replace(self, families=(*self.families, family))

    def with_spelling(self, text: str, model: str) -> TitleRules:
        """These rules, with otherwise unmatched titles that contain ``text`` taken for a model."""
        families = {family.model: family for family in reversed(self.families)}
        return self.with_family(replace(families[model], texts=(text,)))

    def with_year(self, year: str) -> TitleRules:
        """These rules, with one more model year that is tried last."""
        return replace(self, years=(*self.years, year))

    def outcomes(self) -> Iterator[TitleLabels]:
        """Every set of labels that the families can give, in rule order."""
        for family in self.families:
            for trim in family.trims:
                yield TitleLabels(family.make, family.model, trim.label or trim.text)
            yield TitleLabels(family.make, family.model, family.other_trim)

    def year(self, title: str) -> Column:
        """The first listed year that the column named ``title`` contains."""
        branches = [
            (_sql_contains(title, year), _sql_literal(year)) for year in self.years
        ]
        return F.expr(_sql_case_when(branches, _sql_literal(None)))

    def outcome_number(self, folded_title: str) -> Column:
        """The index into ``outcomes`` for a lower-cased title column; null if no family fits."""
        families, number = [], 0
        for family in self.families:
            trims = []
            for trim in family.trims:
                test = _sql_contains(folded_title, trim.text)
                if trim.unless:
                    test += f" AND NOT {_sql_contains(folded_title, trim.unless)}"
                trims.append((test, number + len(trims)))
            is_family = " AND ".join(
                _sql_contains(folded_title, text) for text in family.texts
            )
            families.append((is_family, _sql_case_when(trims, number + len(trims))))
            number += len(trims) + 1
        return F.expr(_sql_case_when(families, "CAST(NULL AS INT)"))

    def label(self, field: str, outcome_number: str) -> Column:
        """The make, model or trim of the outcome whose index the named column holds."""
        values = ", ".join(
            _sql_literal(getattr(labels, field)) for labels in self.outcomes()
        )
        return F.expr(f"get(array({values}), `{outcome_number}`)")


# The tracked model years, model families and their trims.
DEFAULT_RULES = TitleRules(
    years=("2025", "2024", "2023", "2026", "2022", "2021", "2020", "2019"),
    families=(
        ModelFamily(
            ("Volkswagen",),
            "Volkswagen",
            "Tiguan",
            (
                TrimRule("Wolfs", "Wolfsburg"),
                TrimRule("R-Line"),
                TrimRule(" SE", "SE"),
                TrimRule(" S", "S"),
            ),
        ),
        ModelFamily(
            ("Honda",),
            "Honda",
            "CRV",
            (TrimRule("Touring"), TrimRule("-L", "Sport L"), TrimRule("Sport")),
        ),
        ModelFamily(
            ("Kia",),
            "Kia",
            "Sportage",
            (TrimRule("LX"), TrimRule("EX"), TrimRule("SX")),
        ),
        ModelFamily(
            ("Subaru",),
            "Subaru",
            "Forester",
            (
                TrimRule("Limited"),
                TrimRule("Premium"),
                TrimRule("Sport"),
                TrimRule("Touring"),
            ),
            other_trim="N/A",
        ),
        ModelFamily(
            ("Tucson",),
            "Hyundai",
            "Tucson",
            (
                TrimRule("Line", "N-Line"),
                TrimRule("Blue"),
                TrimRule("SEL"),
                TrimRule("Limit", "Limited"),
            ),
        ),
        ModelFamily(
            ("Mazda",),
            "Mazda",
            "cx-50",
            (
                TrimRule("Plus", "Prem Plus"),
                TrimRule("Premium", "Prem"),
                TrimRule("Preferred", "Pref"),
            ),
        ),
        ModelFamily(
            ("Toyota",),
            "Toyota",
            "Rav4",
            (
                TrimRule("Wood", "Woodland"),
                TrimRule("SE"),
                TrimRule("XLE"),
                TrimRule("LE"),
                TrimRule("Limit", "Limited"),
            ),
            other_trim="N/A",
        ),
        ModelFamily(("Santa Fe",), "Hyundai", "Santa Fe", other_trim="Santa Fe"),
        ModelFamily(
            ("Escape", "PHEV"),
            "Ford",
            "Escape-PHEV",
            (TrimRule("SE", unless="base"),),
            other_trim="base",
        ),
        ModelFamily(
            ("Escape",),
            "Ford",
            "Escape",
            (
                TrimRule("Platinum"),
                TrimRule("Titanium"),
                TrimRule("Active"),
                TrimRule("SE"),
                TrimRule("Line", "ST-Line"),
            ),
        ),
    ),
)
