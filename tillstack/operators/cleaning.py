"""Detail layer: from raw invoice lines to the cleaned sales fact table and the returns set.

The order of the steps is part of the semantics: lines are deduplicated first, then flagged
as returns, then filtered for validity, and only then parsed and enriched.  A key whose
surviving line is invalid therefore takes its valid twin down with it.

Every function here is a pure DataFrame transformation; none runs an action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstack.functions.calendar import calendar_parts, parse_invoice_time
from tillstack.functions.money import line_amount
from tillstack.functions.text import trim_spaces
from tillstack.schema import DEDUP_KEYS, DETAIL_COLUMNS, PRECOMPUTED_COLUMNS, SURVIVOR_ORDER

# An invoice with more lines than this is reduced within each input task before the shuffle.
CROWDED_LINES = 100_000


def dedup_lines(
    raw: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one line per key, the first in a fixed total order; all columns unchanged.

    Keys compare as raw values with NULL equal to NULL.  Among lines sharing a key the
    survivor is the least by ``order_by`` (default: quantity, unit_price, customer_id,
    country, description), then by every remaining column in table order, ascending with
    NULLs last.  Because the order covers every column, the survivor is unique up to
    identical rows, whatever the partitioning.

    Lines go to their tasks by the first key (the invoice) and are sorted only there, so a task that
    reads the input needs hardly any memory, however many lines it reads.  They are sorted by a number
    made of the keys' hashes, and by the keys only where that is equal; comparing text takes far longer.
    The first key's hash leads, so an invoice's lines stay together.

    Lines of a crowded first key take another way.  Spark plans ``row_number() == 1`` with a partial
    window-group limit before the shuffle: each input task keeps only its best line per key, so a
    key repeated on a third of all rows reaches the shuffle as one row per task, never as a hot
    group.  Which way a line takes does not change the result.
    """
    keys = list(keys)
    first = [c for c in (order_by or SURVIVOR_ORDER) if c in raw.columns and c not in keys]
    rest = [c for c in raw.columns if c not in keys and c not in first]
    best = [F.col(c).asc_nulls_last() for c in first + rest]
    best_first = Window.partitionBy(*keys).orderBy(*best)

    crowded = F.broadcast(_crowded_values(raw, keys[0]))
    same = F.col(keys[0]).eqNullSafe(F.col("_crowded"))
    usual = raw.join(crowded, same, "left_anti").repartition(keys[0])
    low = F.hash(*keys).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    place = F.shiftleft(F.hash(keys[0]).cast("bigint"), 32).bitwiseOR(low)
    hashed_first = Window.partitionBy("_place", *keys).orderBy(*best)
    usual = usual.withColumn("_place", place).withColumn("_better", F.lag(F.lit(True)).over(hashed_first))
    hot = crowded.join(raw, same).select(*raw.columns)
    hot = hot.withColumn("_survivor", F.row_number().over(best_first)).filter(F.col("_survivor") == 1)
    return usual.filter("_better IS NULL").drop("_place", "_better").union(hot.drop("_survivor"))


def _crowded_values(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` with over ``CROWDED_LINES`` rows, at most 1,000; usually none.

    The counts are estimates from a sketch of fixed size, which finds every value that has over a
    thousandth of all rows.
    """
    top = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(1000), F.lit(10000)).alias("top"))
    return top.select(F.inline("top")).filter(F.col("count") > CROWDED_LINES).select(F.col("item").alias("_crowded"))


def flag_returns(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Add ``is_return``: 1 when invoice_no starts with upper-case ``prefix``, else 0.

    A lower-case prefix, leading spaces or a NULL invoice number give 0; quantity sign
    plays no part.
    """
    return df.withColumn(
        "is_return", F.when(F.col("invoice_no").startswith(prefix), 1).otherwise(0)
    )


def valid_sales(flagged: DataFrame) -> DataFrame:
    """Non-return lines with quantity > 0 and unit_price > 0; NULL fails either test."""
    return flagged.filter(
        (F.col("is_return") == 0) & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """Non-return lines that fail the quantity or price test (the complement of valid_sales)."""
    valid = (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    return flagged.filter((F.col("is_return") == 0) & ~F.coalesce(valid, F.lit(False)))


def return_lines(flagged: DataFrame) -> DataFrame:
    """Return lines, raw and uncleaned: no validity filter, trimming or parsing."""
    return flagged.filter(F.col("is_return") == 1)


def with_calendar(df: DataFrame, column: str = "invoice_date") -> DataFrame:
    """Parse the invoice time text in place and add order_date and its calendar parts."""
    parsed = df.withColumn(column, parse_invoice_time(F.col(column)))
    return parsed.withColumns(calendar_parts(F.col(column)))


def with_amount(df: DataFrame) -> DataFrame:
    """Set ``amount`` to quantity × unit_price rounded half away from zero to the cent."""
    return df.withColumn("amount", line_amount(F.col("quantity"), F.col("unit_price")))


def trim_text(df: DataFrame, columns: Sequence[str] = ("country", "description")) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from text columns; case is kept."""
    return df.withColumns({c: trim_spaces(F.col(c)) for c in columns})


def clean_sales(flagged: DataFrame, require_customer: bool = False) -> DataFrame:
    """Valid, flagged lines to the 16-column sales fact layout."""
    sales = valid_sales(flagged)
    if require_customer:
        sales = known_customers(sales)
    return (
        sales.transform(with_calendar)
        .transform(with_amount)
        .transform(trim_text)
        .select(*DETAIL_COLUMNS)
    )


def sales_detail(
    raw: DataFrame,
    require_customer: bool = False,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """The cleaned sales fact table (dwd_retail_detail) from raw invoice lines.

    Deduplicate, flag returns, keep valid non-returns, parse the invoice time, recompute
    the amount and trim text.  Anonymous sales stay unless ``require_customer`` is set.
    """
    # The export's precomputed columns cannot change a sale, so they are never read.
    needed = raw.drop(*PRECOMPUTED_COLUMNS)
    flagged = flag_returns(dedup_lines(needed, order_by=order_by))
    return clean_sales(flagged, require_customer)


def known_customers(df: DataFrame) -> DataFrame:
    """Rows with a known customer."""
    return df.filter(F.col("customer_id").isNotNull())


def split_detail(
    raw: DataFrame, order_by: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sales fact and returns from one deduplication rule, so each key lands in at most one.

    Returns the two DataFrames and all flagged, deduplicated lines.  The
    return flag depends only on invoice_no, a deduplication key, so Catalyst moves each
    side's flag filter below the deduplication and the two sides share no work.  Only returns
    keep the export's precomputed columns, so sales are deduplicated without them.
    """
    flagged = flag_returns(dedup_lines(raw, order_by=order_by))
    return sales_detail(raw, order_by=order_by), return_lines(flagged), flagged
