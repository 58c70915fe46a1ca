"""Reading raw inputs and stored warehouse tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` directory each.  Raw
sources are bound to the raw schema by column name: only the eight base columns are
required, and missing precomputed columns are added as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.schema import BASE_COLUMNS, RAW_SCHEMA
from tillstack.sources.csv_records import csv_records, first_fields


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table (or a given input table) by name."""
    return spark.read.parquet(table_path(root, name))


def conform_raw(df: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Bind a raw source to the 14-column raw layout by name.

    Only the eight base columns are required; values are cast with ``try_cast`` so that
    malformed text becomes NULL instead of failing the load.  Absent precomputed columns
    become NULL, or stay absent with ``fill_missing=False`` (profiles then derive them).
    """
    missing = [c for c in BASE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"raw source lacks required columns: {missing}")
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name in df.columns:
            src = df.schema[field.name].dataType
            c = F.col(field.name)
            cols.append((c if src == field.dataType else c.try_cast(field.dataType)).alias(field.name))
        elif fill_missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw invoice export stored as the ``invoice_lines`` Parquet table."""
    return read_table(spark, root, "invoice_lines")


# Column names of the shop system's CSV export, mapped to ours.
EXPORT_HEADER_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
    "Amount": "amount",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Hour": "hour",
    "DayOfWeek": "day_of_week",
}


def read_lines_csv(spark: SparkSession, path: str, fill_missing: bool = True) -> DataFrame:
    """Read raw invoice lines from CSV files with a header, binding columns by name.

    Records may span several text lines: line breaks inside a quoted field are part of it.  Every
    field is read as text exactly as written (quotes doubled inside quoted fields, an empty field
    is NULL), then cast by name, so codes keep leading zeros and the invoice time stays text until
    it is parsed.  A customer id written ``17850.0`` becomes 17850.  All files must have the same
    header.  A missing path is an error.  See :func:`conform_raw` for ``fill_missing``.
    """
    header = spark.read.csv(path, header=True, escape='"', inferSchema=False).columns
    names = [EXPORT_HEADER_NAMES.get(c.lstrip("\ufeff"), c.lstrip("\ufeff")) for c in header]
    # Within a record, the parser must leave line breaks as they are.
    options = {"escape": '"', "maxCharsPerColumn": "-1", "multiLine": "true"}
    fields = F.from_csv(first_fields(F.col("record"), len(names)), ", ".join(f"`{name}` string" for name in names), options)
    df = csv_records(spark, path).select(fields.alias("f"))
    df = df.select(*[F.nullif(F.col("f")[name], F.lit("")).alias(name) for name in names])
    if "customer_id" in df.columns:
        df = df.withColumn("customer_id", whole_number(F.col("customer_id")))
    return conform_raw(df, fill_missing)


def whole_number(text):
    """Parse a number with zero fraction (``17850`` or ``17850.0``) to bigint, else NULL."""
    value = text.try_cast("decimal(38,6)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))
