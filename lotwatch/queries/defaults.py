"""Default query parameters."""

from datetime import date

from lotwatch.functions.titles import DEFAULT_RULES, ModelFamily, TrimRule

SITE_ROOT = "https://lot.example"

# The last day covered by the stored tables, and the next crawl day.
REPORT_DAY = date(2025, 6, 7)
CRAWL_DAY = date(2025, 6, 8)

# Extend the default title rules with trims shadowed by rule order, common spellings and a new make.
REFINED_RULES = (
    DEFAULT_RULES.with_year("2018")
    .with_trim("Tiguan", TrimRule(" SEL", "SEL"), before=" SE")
    .with_trim("Rav4", TrimRule("XSE"), before="SE")
    .with_spelling("Tiguan", "Tiguan")
    .with_spelling("CR-V", "CRV")
    .with_spelling("RAV4", "Rav4")
    .with_spelling("Tuscon", "Tucson")
    .with_family(ModelFamily(("Norvane",), "Norvane", "Elan", other_trim="base"))
)
