"""Tests for the legacy database import, using a synthetic, deliberately corrupted export."""

from lotwatch.operators import legacy
from lotwatch.operators.cleaning import clean_listings
from lotwatch.operators.legacy import LEGACY_LISTINGS
from lotwatch.plans import market_store
from lotwatch.plans.legacy_import import import_legacy_store
from lotwatch.sources.store import Transaction, Store
from lotwatch.sources.tables import (
    CARDS,
    CLEANED_LISTINGS,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
)
from tests.compare import assert_rows
from tests.failures import stopped_after
from tests.rows import make_df, june

# (exported title, exported price, expected title, expected price, expected swapped flag)
SWAPPED_FIELD_CASES = [
    ("Kia LX", "30000", "Kia LX", 30_000, False),
    ("30000", "Kia LX", "Kia LX", 30_000, True),
    ("-5", None, None, -5, True),
    (None, "Kia LX", "Kia LX", None, True),
    (None, None, None, None, False),
    ("1500", "30000", "30000", 1500, True),
    ("Kia LX", "", "", None, True),
    ("Kia LX", " 7", " 7", None, True),
    ("7\n", "8", "7\n", 8, False),
    ("+7", "007", "+7", 7, False),
    ("٣", None, "٣", None, False),
    ("9" * 18, "Kia LX", "Kia LX", 10**18 - 1, True),
    ("9" * 19, "Kia LX", "Kia LX", None, True),
]


def table(spark, table_def, columns, *rows):
    return make_df(spark, table_def, *(dict(zip(columns.split(), row)) for row in rows))


def make_legacy_tables(spark):
    export = table(
        *(spark, LEGACY_LISTINGS, "vin listing_id title price first_seen last_seen"),
        ("sound", "a", "Kia LX", "300", june(1), june(2)),
        ("unpriced", "a", "", None, june(1), None),
        ("seen once", "b", "200", "Kia EX", None, None),
        ("seen again", "a", "150", None, None, june(9)),
        ("unlogged", None, "100", None, None, june(4)),
    )
    history = table(
        *(spark, PRICE_HISTORY, "id vin date price"),
        *(
            (1, "sound", june(2), 1),
            (2, "unpriced", june(3), 250),
            (3, "seen once", june(5), 200),
        ),
        *((5, "seen again", june(8), 140), (6, "seen again", june(8), 2)),
        *((7, "seen again", june(6), 150), (8, "not listed", june(1), 3)),
    )
    cards = table(
        *(spark, CARDS, "seq listing_id obs_date title"),
        *(
            (1, "a", june(3), "later day"),
            (2, "a", june(1), ""),
            (3, "a", june(1), None),
        ),
        *(
            (5, "a", june(2), "Kia SX"),
            (5, "a", june(2), "Kia SX"),
            (6, "a", june(2), "later"),
        ),
        (4, "A", june(1), "another ad"),
    )
    return export, history, cards


def test_fixes_title_and_price_only_when_swapped(spark):
    export = table(spark, LEGACY_LISTINGS, "title price", *SWAPPED_FIELD_CASES)
    repaired = legacy.fix_swapped_columns(export).select("title", "price", "swapped")
    assert_rows(repaired, [case[2:] for case in SWAPPED_FIELD_CASES])


def test_prices_titles_and_dates_are_restored(spark, at_scale):
    repaired = legacy.repair_listings(*make_legacy_tables(spark))
    assert repaired.dtypes == [*LISTINGS.empty(spark).dtypes, ("swapped", "boolean")]
    assert_rows(
        repaired.select("vin", "title", "price", "first_seen", "last_seen", "swapped"),
        [
            ("sound", "Kia LX", 300, june(1), june(2), False),
            ("unpriced", "", 250, june(1), june(3), False),
            ("seen once", "Kia EX", 200, june(5), june(5), True),
            ("seen again", "Kia SX", 140, june(6), june(9), True),
            ("unlogged", None, 100, june(4), june(4), True),
        ],
    )


def test_import_is_atomic_and_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    inputs = make_legacy_tables(spark)
    with stopped_after(
        Transaction, "append", lambda _, target, df: target is PRICE_HISTORY
    ):
        import_legacy_store(store.root, *inputs)
    assert store.read(LISTINGS).isEmpty() and store.read(PRICE_HISTORY).isEmpty()

    assert_rows(
        import_legacy_store(store.root, *inputs), legacy.repair_listings(*inputs)
    )
    assert_rows(store.read(PRICE_HISTORY), inputs[1].filter("id <> 6"))
    assert_rows(store.read(CLEANED_LISTINGS), clean_listings(store.read(LISTINGS)))

    newer_record = dict(
        seq=1, obs_date=june(20), vin="seen once", listing_id="b", price=190
    )
    market_store.save_observations(
        store.root, make_df(spark, OBSERVATIONS, newer_record)
    )
    market_store.get_current_cleaned_table(spark, store.root)
    version = store.snapshot().version
    reimported = import_legacy_store(store.root, *inputs)
    assert store.snapshot().version == version
    assert_rows(
        reimported.filter("vin = 'seen once'").select("price", "swapped"), [(190, True)]
    )
