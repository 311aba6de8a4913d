"""Reading the price feeds, releases and template from CSV files.

Feed exports arrive as CSV with their own header spellings (for example
``WholeSale`` in the trader feed and ``Wholesale`` in the market feed).
Every column is read as text, matched to the declared schema by a
case-insensitive header name (with the aliases below) and cast to the
schema type; a column the file lacks is null. Edge white space in fields is
kept, since key normalization is part of the pipeline. Rows of a trader export
without a transaction id each count as their own transaction. A release
export without a publication time takes the file's modification time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Header spellings accepted for each column, besides the column's own name.
HEADER_ALIASES = {
    "commodity_classification": ["Commodity_Classification"],
    "county": ["County"],
    "obs_date": ["Date"],
    "wholesale": ["WholeSale", "Wholesale"],
    "retail": ["Retail"],
    "market": ["Market"],
    "week": ["Week"],
    "avg_price_per_bag": ["AvgPricePerBag"],
    "bag_size_kg": ["BagSizeKg"],
    "avg_price_per_kg": ["AvgPricePerKg"],
    "id": ["ID"],
    "target_rmse": ["Target_RMSE"],
    "target_mae": ["Target_MAE"],
}


def _match(columns: list[str], name: str) -> str | None:
    wanted = {name.lower(), *[a.lower() for a in HEADER_ALIASES.get(name, [])]}
    return next((c for c in columns if c.strip().lower() in wanted), None)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV file or folder as text and conform it to ``schema``."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        # An unquoted empty field is null and a quoted "" stays an empty
        # text, so junk such as an empty price is kept apart from a missing one.
        .option("nullValue", "\u0000")
        .csv(path)
        .select("*", F.col("_metadata.file_modification_time").alias("_file_time"))
    )
    cols = []
    for field in schema.fields:
        src = _match(raw.columns, field.name)
        if src is not None:
            value = F.col(f"`{src}`")
            cols.append(
                value.alias(field.name)
                if field.dataType.simpleString() == "string"
                else value.try_cast(field.dataType).alias(field.name)
            )
        elif field.name == "txn_id":
            cols.append(F.monotonically_increasing_id().alias("txn_id"))
        elif field.name == "published_at":
            cols.append(F.col("_file_time").alias("published_at"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


#: Holds the whole text of a line with too few or too many fields.
BAD_LINE = "bad_line"


def read_csv_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Every line of headed CSV files without quoting: ``columns`` as text, and ``bad_line``.

    A line with another number of fields has its whole text in ``bad_line`` and
    nulls elsewhere. An empty field is null; quote characters and white space
    are ordinary text.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, BAD_LINE])
    reader = spark.read.schema(schema).option("header", True).option("quote", "").option("escape", "")
    lines = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BAD_LINE).csv(path)
    # Spark also fills the columns of a bad line as far as they go
    return lines.select(*[F.when(F.col(BAD_LINE).isNull(), F.col(c)).alias(c) for c in columns], BAD_LINE)
