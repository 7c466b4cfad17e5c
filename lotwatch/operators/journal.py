"""Journal listing changes so that late-arriving pages can be applied in the correct order.

A listing changes in steps: on a crawl day, or through another job between two crawl runs.
The journal stores a before-image for each step, which is enough to roll back to any day.
Crawl days and jobs with retained input can then be replayed, and external edits are reapplied.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.operators.merge import DESCRIPTION_COLS
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.tables import BOOLEAN, DATE, LISTINGS, LONG, STRING, Table

_VALUE_COLS = [name for name in LISTINGS.columns if name != "vin"]
_LISTING_STRUCT = StructType([LISTINGS.schema[name] for name in _VALUE_COLS])

# The step number of the day's crawl. Subsequent jobs have higher step numbers.
CRAWL_STEP = 0

# ``before`` is null for inserts. A crawl never updates a stored vehicle's description columns, so
# its entries omit them. ``logged`` indicates that the VIN's price was logged that day.
JOURNAL = Table(
    "crawl_journal",
    dict(vin=STRING, step=LONG, before=_LISTING_STRUCT, logged=BOOLEAN, obs_date=DATE),
    partition_by=("obs_date",),
)

# Listing changes by jobs that retain no input, made while ``obs_date`` was the latest crawl day.
EXTERNAL_EDITS = Table(
    "outside_edits",
    dict(
        vin=STRING,
        step=LONG,
        before=_LISTING_STRUCT,
        after=_LISTING_STRUCT,
        obs_date=DATE,
    ),
    partition_by=("obs_date",),
)


def _unchanged_predicate(*columns: str) -> str:
    return " AND ".join(f"before.{name} <=> after.{name}" for name in columns)


# Three-way merge rules for an edit (``before`` to ``after``) when the current row (``found``) has
# diverged. The edit counts as an observation on its ``last_seen`` date, so later observations take
# precedence. An insert keeps the existing description if the vehicle is already stored.
_MERGE_EXPRS = {
    **{
        name: f"if(before IS NULL OR {_unchanged_predicate(name)}, found.{name}, after.{name})"
        for name in DESCRIPTION_COLS
    },
    "price": f"""if({_unchanged_predicate("price", "last_seen")} OR after.last_seen < found.last_seen,
        found.price, after.price)""",
    "first_seen": "least(found.first_seen, nullif(after.first_seen, before.first_seen))",
    "last_seen": "greatest(found.last_seen, nullif(after.last_seen, before.last_seen))",
    "status": "if(after.status <=> nvl(before.status, 'active'), found.status, after.status)",
}


def _pack_listings(listings: DataFrame, struct_col: str) -> DataFrame:
    return listings.select("vin", F.struct(*_VALUE_COLS).alias(struct_col))


def attach_before_images(listings: DataFrame, vins: DataFrame) -> DataFrame:
    """Join each listing to distinct ``vins`` as ``before``, without shuffling other listings."""
    return vins.join(
        _pack_listings(prefilter_by_keys(listings, vins, ["vin"]), "before"),
        "vin",
        "left",
    )


def build_crawl_entries(
    before_images: DataFrame, prices: DataFrame, day: date
) -> DataFrame:
    """Build a crawl day's journal entries from its before-images and logged prices."""
    struct_fields = ", ".join(
        f"{'NULL' if c in DESCRIPTION_COLS else f'before.{c}'} AS {c}"
        for c in _VALUE_COLS
    )
    entries = before_images.join(
        prices.selectExpr("vin", "true AS logged"), "vin", "left"
    ).selectExpr(
        "vin",
        f"{CRAWL_STEP} AS step",
        f"if(before IS NULL, NULL, struct({struct_fields})) AS before",
        "logged IS TRUE AS logged",
        f"DATE '{day}' AS obs_date",
    )
    return JOURNAL.conform(entries)


def build_edit_entries(listings: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the journal entries for applying one step's ``edits`` to the listings."""
    entries = edits.drop("before").join(
        _pack_listings(listings, "before"), "vin", "left"
    )
    return JOURNAL.conform(entries)


def diff_listings(old_listings: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` images for each changed VIN, null where the row is absent.

    Row hashes are compared first, so that only changed rows are shuffled in full.
    """
    row_hashes = _pack_listings(
        old_listings.unionByName(new_listings), "row"
    ).selectExpr("vin", "md5(to_json(row)) md5")
    change_flags = row_hashes.groupBy("vin").agg(
        F.expr("count(*) = 1 OR min(md5) < max(md5) AS differs")
    )
    changed_vins = checkpoint(change_flags.filter("differs").select("vin"))
    before = _pack_listings(
        prefilter_by_keys(old_listings, changed_vins, ["vin"]), "before"
    )
    after = _pack_listings(
        prefilter_by_keys(new_listings, changed_vins, ["vin"]), "after"
    )
    return changed_vins.join(before, "vin", "left").join(after, "vin", "left")


def roll_back_listings(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Roll back the listings by undoing ``entries``, which must be the latest in the journal."""
    oldest_expr = "min_by(before, struct(obs_date, step))"
    before_images = entries.groupBy("vin").agg(
        F.lit(True).alias("has_entries"),
        F.expr(f"{oldest_expr} AS oldest"),
        F.expr(f"{oldest_expr} FILTER (WHERE step > {CRAWL_STEP}) AS unedited"),
    )
    rollback_exprs = {
        name: f"if(has_entries, oldest.{name}, {name})" for name in _VALUE_COLS
    }
    rollback_exprs |= {
        name: f"if(unedited IS NULL, {name}, unedited.{name})"
        for name in DESCRIPTION_COLS
    }
    return (
        listings.join(before_images, "vin", "full")
        .filter("has_entries IS NULL OR oldest IS NOT NULL")
        .selectExpr(
            "vin", *(f"{expr} AS {name}" for name, expr in rollback_exprs.items())
        )
    )


def reapply_edits(listings: DataFrame, edits: DataFrame) -> DataFrame:
    """Return all listings with one step's ``edits`` applied, merging rows that have diverged.

    An edited vehicle that is missing from the listings is inserted from the edit's after-image.
    """
    merged_fields = ", ".join(f"{_MERGE_EXPRS[name]} AS {name}" for name in _VALUE_COLS)
    row_expr = f"""CASE WHEN step IS NULL THEN found
                   WHEN found <=> before OR found IS NULL OR after IS NULL THEN after
                   ELSE struct({merged_fields}) END AS row"""
    joined = _pack_listings(listings, "found").join(edits, "vin", "full")
    return (
        joined.selectExpr("vin", row_expr)
        .filter("row IS NOT NULL")
        .select("vin", "row.*")
    )
