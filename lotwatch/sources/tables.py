"""Table definitions for the crawler. All reads use explicit schemas instead of schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lotwatch.sources import files

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Table:
    """A table definition: its name, column types, key and partitioning.

    ``key`` is the primary key for tables that are upserted in a store; ``partition_by`` lists the
    columns the store partitions the table by.
    """

    name: str
    types: dict[str, DataType]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, schema: StructType, key=(), partition_by=()) -> Table:
        types = {field.name: field.dataType for field in schema}
        return cls(name, types, tuple(key), tuple(partition_by))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with nulls."""
        input_cols = set(df.columns)
        source_exprs = {
            name: f"`{name}`" if name in input_cols else "NULL" for name in self.types
        }
        return df.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {data_type.simpleString()}) AS `{name}`"
                for name, data_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).limit(0))


# Vehicle attributes provided by a single ad.
AD_FIELDS = {
    "vin": STRING,
    "listing_id": STRING,
    "title": STRING,
    "price": LONG,
    "msrp": LONG,
    "mileage": LONG,
    "dealer": STRING,
    "location": STRING,
    "distance": LONG,
    "shipping_cost": DOUBLE,
    "search_scope": STRING,
    "url": STRING,
    "image_url": STRING,
    "days_on_market": LONG,
    "date_added": DATE,
}

LISTINGS = Table(
    "listings",
    dict(AD_FIELDS, first_seen=DATE, last_seen=DATE, status=STRING),
    key=("vin",),
)

# For duplicate (vin, date) pairs, the row with the lowest id provides the daily price.
PRICE_HISTORY = Table(
    "price_history",
    dict(id=LONG, vin=STRING, date=DATE, price=LONG),
    partition_by=("date",),
)

CLEANED_LISTINGS = Table(
    "cleaned_listings",
    dict(
        LISTINGS.types,
        year=STRING,
        make=STRING,
        model=STRING,
        trim=STRING,
        implied_days_on_market=LONG,
        calculated_days_on_market=LONG,
        avg_msrp=DOUBLE,
        implied_msrp=DOUBLE,
        implied_price=DOUBLE,
        discount=DOUBLE,
        discount_rate=DOUBLE,
    ),
)

# In the feeds below, obs_date is the crawl date and seq is the arrival sequence number. Rows with
# the same seq are duplicates.
OBSERVATIONS = Table("observations", dict(seq=LONG, obs_date=DATE, **AD_FIELDS))

VERIFICATIONS = Table(
    "verifications",
    dict(seq=LONG, vin=STRING, obs_date=DATE, outcome=STRING, price=LONG),
)

RESULT_PAGES = Table(
    "result_pages",
    dict(seq=LONG, url=STRING, search_scope=STRING, obs_date=DATE, html=STRING),
)

DETAIL_PAGES = Table(
    "detail_pages", dict(seq=LONG, url=STRING, obs_date=DATE, html=STRING)
)

CARDS = Table(
    "cards",
    dict(
        seq=LONG,
        listing_id=STRING,
        search_scope=STRING,
        obs_date=DATE,
        title=STRING,
        dealer=STRING,
        location=STRING,
        href=STRING,
        image_url=STRING,
        price_text=STRING,
        msrp_text=STRING,
    ),
)

FETCH_LOG = Table(
    "fetch_log",
    dict(
        seq=LONG,
        url=STRING,
        obs_date=DATE,
        agent=STRING,
        method=STRING,
        status_code=INT,
        html=STRING,
    ),
)

JOB_EVENTS = Table(
    "job_events",
    dict(seq=LONG, run_id=LONG, job_type=STRING, kind=STRING, ts=TIMESTAMP),
)

TARGETS = Table(
    "targets",
    dict(make=STRING, model=STRING, zip=STRING, radius=INT, pages=INT, page_size=INT),
)


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or directory."""
    return files.join(data_dir, f"{table.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``. Columns missing from its files are null."""
    df = spark.read.schema(table.schema).parquet(table_path(data_dir, table))
    return df.selectExpr(*table.columns)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = files.join(data_dir, f"{{{table.name}.parquet}}")
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path).selectExpr(*table.columns)
