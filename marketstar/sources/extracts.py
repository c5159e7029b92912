"""Readers for the seven raw extracts.

``read_extract`` binds columns **by name** and casts them to the declared
types, so column order in the file does not matter and a Parquet scan only
reads the columns a plan uses.  ``stage_*`` add the timestamp parsing each
extract needs: order milestones and pickup limits are parsed leniently (bad
text becomes NULL), feedback timestamps strictly (bad text fails the job).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.functions import parse_timestamp_lenient, parse_timestamp_strict
from marketstar.functions.timekeys import ISO_LAYOUT
from marketstar.sources.schemas import EXTRACTS, FEEDBACK_TIMESTAMPS, RECORD_KEYS, TIMESTAMPS

# What stands for a missing value in a CSV file, exactly as written here.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Extract name -> table of the same shop's extract as it stood earlier.
EARLIER_TABLES = {
    "shop_orders": "earlier_orders", "order_lines": "earlier_lines", "shop_users": "earlier_users",
    "order_payments": "earlier_payments", "order_feedback": "earlier_feedback", "shop_sellers": "earlier_sellers",
    "shop_products": "earlier_products",
}


def extract_path(source: str, name: str, fmt: str = "parquet") -> str:
    """Location of extract ``name`` under a source folder (``<source>/<name>.<fmt>``)."""
    return os.path.join(source, f"{name}.{fmt}")


def _conform_column(c: Column, target: T.DataType, from_text: bool) -> Column:
    if from_text:
        c = F.when(~c.isin(MISSING_TOKENS), c)
        if isinstance(target, (T.IntegerType, T.LongType)):
            # '40.0' is a whole number written as a float; read it through double.
            return c.try_cast("double").try_cast(target.simpleString())
        return c.try_cast(target.simpleString()) if not isinstance(target, T.StringType) else c
    return c.cast(target)


def conform_to_schema(df: DataFrame, schema: T.StructType, from_text: bool = False) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    A declared column missing from ``df`` is an error.  With ``from_text`` the
    input columns are strings (CSV): missing-value tokens become NULL and
    numbers that do not parse become NULL instead of failing.
    """
    present = set(df.columns)
    missing = [f.name for f in schema if f.name not in present]
    if missing:
        raise ValueError(f"extract lacks declared columns: {missing}")
    return df.select(
        *[_conform_column(F.col(f.name), f.dataType, from_text).alias(f.name) for f in schema]
    )


def read_extract(
    spark: SparkSession, source: str, name: str, fmt: str = "parquet", multi_line: bool = False, table: str | None = None
) -> DataFrame:
    """Read one raw extract with its declared schema, bound by column name.

    ``fmt`` is ``parquet`` (default) or ``csv`` (header row, every value read as
    text and then cast by name; no schema inference).  Quoted CSV values may hold
    commas and doubled quotes; a row with too few or too many values fails the
    job.  ``multi_line`` also allows line breaks in quotes, at the price of one
    task for each file.  ``table`` is the file's name where it differs from the
    extract's.
    """
    schema = EXTRACTS[name]
    path = extract_path(source, table or name, fmt)
    if fmt == "csv":
        raw = (
            spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("mode", "FAILFAST").option("columnPruning", False).option("multiLine", multi_line).csv(path)
        )
        return conform_to_schema(raw, schema, from_text=True)
    return conform_to_schema(spark.read.format(fmt).load(path), schema)


def parse_extract(df: DataFrame, name: str, layout: str = ISO_LAYOUT) -> DataFrame:
    """An extract with its text timestamps, written in ``layout``, as ``timestamp_ntz``."""
    if name == "order_feedback":
        return df.withColumns({c: parse_timestamp_strict(c, c, layout) for c in FEEDBACK_TIMESTAMPS})
    return df.withColumns({c: parse_timestamp_lenient(c, layout) for c in TIMESTAMPS.get(name, [])})


def stage_orders(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Orders with the five milestones parsed leniently to ``timestamp_ntz``."""
    return parse_extract(read_extract(spark, source, "shop_orders", fmt), "shop_orders")


def stage_order_lines(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Order lines with the pickup limit parsed leniently to ``timestamp_ntz``."""
    return parse_extract(read_extract(spark, source, "order_lines", fmt), "order_lines")


def stage_feedback(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Feedback forms with both timestamps parsed strictly: bad text fails the job."""
    return parse_extract(read_extract(spark, source, "order_feedback", fmt), "order_feedback")


def stage_users(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Buyer accounts, values byte for byte."""
    return read_extract(spark, source, "shop_users", fmt)


def stage_payments(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Payments, values unchanged."""
    return read_extract(spark, source, "order_payments", fmt)


def stage_sellers(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Sellers, values byte for byte."""
    return read_extract(spark, source, "shop_sellers", fmt)


def stage_products(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Products, values unchanged (``lenght`` keeps the source spelling)."""
    return read_extract(spark, source, "shop_products", fmt)


class Extracts:
    """The seven staged extracts of one source folder, read lazily.

    ``tables`` names their files where these are not called like the extracts,
    ``layout`` is how timestamps are written, and ``multi_line`` allows line breaks in
    quoted CSV values.
    """

    #: Tells row selections of the same files apart (see :meth:`input_files`).
    selection = ""

    def __init__(
        self, spark: SparkSession, source: str, fmt: str = "parquet", tables: dict[str, str] | None = None,
        layout: str = ISO_LAYOUT, multi_line: bool = False,
    ):
        self.spark, self.source, self.fmt = spark, source, fmt
        self.tables, self.layout, self.multi_line = tables or {}, layout, multi_line

    def raw(self, name: str) -> DataFrame:
        """An extract with its declared schema and unparsed timestamp text."""
        return read_extract(self.spark, self.source, name, self.fmt, self.multi_line, self.tables.get(name))

    def staged(self, name: str) -> DataFrame:
        """An extract with its timestamps parsed."""
        return parse_extract(self.raw(name), name, self.layout)

    @property
    def orders(self) -> DataFrame:
        return self.staged("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.staged("order_lines")

    @property
    def users(self) -> DataFrame:
        return self.staged("shop_users")

    @property
    def payments(self) -> DataFrame:
        return self.staged("order_payments")

    @property
    def feedback(self) -> DataFrame:
        return self.staged("order_feedback")

    @property
    def sellers(self) -> DataFrame:
        return self.staged("shop_sellers")

    @property
    def products(self) -> DataFrame:
        return self.staged("shop_products")

    def input_files(self) -> list[str]:
        files: list[str] = []
        for name in EXTRACTS:
            files.extend(self.raw(name).inputFiles())
        return sorted(files)


class UpdatedExtracts(Extracts):
    """A later extract, and what only the earlier one still has.

    Orders with all that belongs to them, accounts, sellers and products come from
    the later extract if it knows their id at all.
    """

    def __init__(self, earlier: Extracts, later: Extracts):
        super().__init__(later.spark, later.source, layout=later.layout)
        self.earlier, self.later = earlier, later

    def raw(self, name: str) -> DataFrame:
        key, later = RECORD_KEYS[name], self.later.raw(name)
        return later.unionByName(self.earlier.raw(name).join(later.select(key).distinct(), key, "left_anti"))
