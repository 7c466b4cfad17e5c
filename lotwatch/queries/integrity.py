"""Data quality and integrity checks for stored data and incoming records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import identity, linkage, quality, sketches
from lotwatch.queries import inputs
from lotwatch.queries.defaults import REPORT_DAY
from lotwatch.sources.tables import OBSERVATIONS, VERIFICATIONS, read_table


def _load_listings_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.listings(spark, data_dir), read_table(spark, data_dir, OBSERVATIONS)


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit listings and price history for violations of the constraints that reports rely on."""
    return quality.audit_store(
        inputs.listings(spark, data_dir), inputs.history(spark, data_dir)
    )


def sold_signal_check(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Measure how often vehicles presumed sold on a given day reappeared later."""
    verifications = read_table(spark, data_dir, VERIFICATIONS)
    return quality.evaluate_sold_signal(
        *_load_listings_and_observations(spark, data_dir), verifications, day
    )


def relisted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads for vehicles advertised under more than one listing ID."""
    return identity.find_relisted_vehicles(
        *_load_listings_and_observations(spark, data_dir)
    )


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group VINs that are connected by shared listing IDs."""
    return identity.build_vehicle_identity_groups(
        *_load_listings_and_observations(spark, data_dir)
    )


def link_vinless_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each ad without a valid VIN to the best-matching vehicle from another ad."""
    return linkage.link_vinless_ads(*_load_listings_and_observations(spark, data_dir))


def recovered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices from linked VIN-less ads that fill gaps in the price history."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    links = link_vinless_ads(spark, data_dir)
    return linkage.recover_prices(
        observations, inputs.history(spark, data_dir), links
    ).drop("id")


def approx_vehicles_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct vehicle counts."""
    return sketches.estimate_vehicles_seen(read_table(spark, data_dir, OBSERVATIONS))


def frequent_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder VINs shared by many records, which a merge would treat as one vehicle."""
    return sketches.find_frequent_vins(read_table(spark, data_dir, OBSERVATIONS))
