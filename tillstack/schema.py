"""Column names, types and table layouts of the retail warehouse.

The raw layer keeps the shop system's export as delivered: eight base columns that every
source must carry, plus five precomputed columns (amount and time parts) that the export
adds and the warehouse never trusts.  Money is held as exact decimals throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money and count types of the warehouse tables.
PRICE = T.DecimalType(12, 3)
LINE_AMOUNT = T.DecimalType(12, 2)
TOTAL_AMOUNT = T.DecimalType(14, 2)
AVG_AMOUNT = T.DecimalType(12, 2)

# The eight columns every raw source must provide, in export order.
BASE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Precomputed columns of the export; optional, carried through the raw layer only.
PRECOMPUTED_COLUMNS = ("amount", "year", "month", "day", "hour", "day_of_week")

RAW_COLUMNS = BASE_COLUMNS + PRECOMPUTED_COLUMNS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

# A raw line is identified by these three columns, compared as raw text.
DEDUP_KEYS = ("invoice_no", "stock_code", "invoice_date")

# Survivor order among lines sharing a key: these first, then the remaining columns.
SURVIVOR_ORDER = ("quantity", "unit_price", "customer_id", "country", "description")

# The cleaned sales fact table (dwd_retail_detail), in column order.
DETAIL_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "is_return",
    "order_date",
    "year",
    "month",
    "quarter",
    "dayofweek",
    "hour",
    "amount",
    "country",
    "description",
)

# Header of the CSV files that stores deliver, exactly as written in the files.
FEED_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Warehouse tables by layer, in build order.
LAYERS = (
    ("raw", ("ods_retail",)),
    ("detail", ("dwd_retail_detail", "dwd_return_detail")),
    ("summary", ("dws_user", "dws_product", "dws_daily", "dws_country")),
    ("metrics", ("ads_rfm", "ads_monthly_trend", "ads_top_products", "ads_repurchase_rate")),
)

WAREHOUSE_TABLES = tuple(name for _, names in LAYERS for name in names)

# Segment labels, best first: clusters take them in order of falling mean spend.
SEGMENT_LABELS = ("high_value", "potential", "regular", "churned")
