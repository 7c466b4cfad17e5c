"""Tests for title classification and imputation, using hand-written listings."""

from lotwatch.functions.titles import DEFAULT_RULES, ModelFamily, TitleRules, TrimRule
from lotwatch.operators.cleaning import classify_titles, clean_listings
from lotwatch.sources.tables import LISTINGS
from tests.compare import assert_rows
from tests.rows import make_df, june

# One entry per model family: (title prefix, make, model) -> {title suffix: expected trim}.
TRIMS = {
    ("Volkswagen Tiguan 2.0T", "Volkswagen", "Tiguan"): {
        "Wolfsburg Edition": "Wolfsburg",
        "SEL R-Line": "R-Line",
        "SEL": "SE",
        "S": "S",
        "": None,
    },
    ("Honda Civic", "Honda", "CRV"): {
        "Sport Touring": "Touring",
        "Sport-L": "Sport L",
        "Sport": "Sport",
        "": None,
    },
    ("Kia Sportage", "Kia", "Sportage"): {
        "LX": "LX",
        "EX": "EX",
        "SX-Prestige": "SX",
        "": None,
    },
    ("Subaru Forester", "Subaru", "Forester"): {
        "Limited": "Limited",
        "Premium": "Premium",
        "Sport": "Sport",
        "Touring": "Touring",
        "": "N/A",
    },
    ("HYUNDAI TUCSON", "Hyundai", "Tucson"): {
        "N Line": "N-Line",
        "BLUE": "Blue",
        "SEL Convenience": "SEL",
        "Limited": "Limited",
        "": None,
    },
    ("Mazda CX-50", "Mazda", "cx-50"): {
        "Premium Plus": "Prem Plus",
        "Premium": "Prem",
        "Preferred": "Pref",
        "": None,
    },
    ("Toyota RAV4", "Toyota", "Rav4"): {
        "Woodland Edition": "Woodland",
        "XSE": "SE",
        "XLE Premium": "XLE",
        "LE": "LE",
        "Limited": "Limited",
        "": "N/A",
    },
    ("Hyundai Santa Fe", "Hyundai", "Santa Fe"): {"Calligraphy": "Santa Fe"},
    ("Ford Escape PHEV", "Ford", "Escape-PHEV"): {
        "SE": "SE",
        "Base": "base",
        "": "base",
    },
    ("Ford Escape", "Ford", "Escape"): {
        "Platinum": "Platinum",
        "Titanium": "Titanium",
        "Active": "Active",
        "ST-Line Select": "SE",
        "ST-Line": "ST-Line",
        "": None,
    },
}


def labels(spark, titles, rules=DEFAULT_RULES):
    df = classify_titles(
        make_df(spark, LISTINGS, *({"title": title} for title in titles)), rules
    )
    return {
        row.title: (row.year, row.make, row.model, row.trim) for row in df.collect()
    }


def test_default_rules_classify_every_model_and_trim(spark):
    expected = {
        f"2025 {prefix} {suffix}": ("2025", make, model, trim)
        for (prefix, make, model), trim_by_suffix in TRIMS.items()
        for suffix, trim in trim_by_suffix.items()
    }
    assert {value[1:] for value in expected.values()} == set(DEFAULT_RULES.outcomes())
    assert labels(spark, expected) == expected


def test_classifies_edge_case_titles(spark):
    kelvin_sign_title = "\N{KELVIN SIGN}ia"
    expected = {
        "2026 Escape, not a 2024 Honda": ("2024", "Honda", "CRV", None),
        "2018 Nokia": (None, "Kia", "Sportage", None),
        "Santa  Fe": (None, "Santa  Fe", "Santa  Fe", "Santa  Fe"),
        kelvin_sign_title: (
            None,
            kelvin_sign_title,
            kelvin_sign_title,
            kelvin_sign_title,
        ),
        "": (None, "", "", ""),
        None: (None, None, None, None),
    }
    assert labels(spark, expected) == expected


def test_custom_rules_support_special_characters(spark):
    family = ModelFamily(("d'Or",), "O'Make", "100%", (TrimRule("a\\b", "${trim}"),))
    actual = labels(spark, ["2031 D'OR a\\b", "Kia"], TitleRules(("2031",), (family,)))
    assert actual == {
        "2031 D'OR a\\b": ("2031", "O'Make", "100%", "${trim}"),
        "Kia": (None, "Kia", "Kia", "Kia"),
    }


def test_imputation_and_discounts(spark):
    listings = make_df(
        spark,
        LISTINGS,
        dict(vin="no price", title="2025 Kia LX", msrp=30_000),
        dict(vin="marked up", title="2025 Kia LX", msrp=32_000, price=33_600),
        dict(vin="no msrp", title="2025 Kia LX", price=27_900),
        dict(vin="no trim", title="2025 Kia", price=27_900),
        dict(vin="zero msrp", title="2025 Kia", price=100, msrp=0),
    )
    cleaned = clean_listings(listings)
    assert_rows(
        cleaned.select(
            "vin", "implied_msrp", "implied_price", "discount", "discount_rate"
        ),
        [
            ("no price", 30_000.0, 30_000.0, 0.0, 0.0),
            ("marked up", 32_000.0, 33_600.0, -1_600.0, -0.05),
            ("no msrp", 31_000.0, 27_900.0, 3_100.0, 0.1),
            ("no trim", None, 27_900.0, None, None),
            ("zero msrp", 0.0, 100.0, -100.0, None),
        ],
    )


def test_reported_days_on_market_takes_precedence_over_implied(spark):
    seen = dict(first_seen=june(1), last_seen=june(5))
    listings = make_df(
        spark, LISTINGS, dict(seen, vin="a", days_on_market=0), dict(seen, vin="b")
    )
    ages = clean_listings(listings).select(
        "implied_days_on_market", "calculated_days_on_market"
    )
    assert_rows(ages, [(None, 0), (4, 4)])
