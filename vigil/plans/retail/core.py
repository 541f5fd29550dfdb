"""Online retail invoice lines: quality flags, cleaning and sales reports.

Cleaning keeps every line, cancellations included. Reports that exclude
cancelled invoices say so. Months pool all years. Prices are exact decimals,
so a line's sale value (the ceiling of price times quantity) never suffers
from binary rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.rules import Flag
from vigil.functions.text import (
    NEGATIVE_OR_PLAIN_INTEGER_PATTERN,
    has_digit,
    has_letter,
    is_null_or_empty,
    to_decimal,
    to_int,
)
from vigil.operators.analytics import ranking_order, top_k, top_per_group, value_counts
from vigil.operators.quality import add_flags

# Stock codes of gift vouchers start with this text; the suffix varies per voucher value.
GIFT_PREFIX = "gift_0001"

# Day-first invoice timestamp: d/M/yyyy H:mm with one- or two-digit day, month and hour.
INVOICE_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

PRICE_TYPE = "decimal(18,4)"


def retail_flags() -> list[Flag]:
    """Missing is NULL or empty without trimming; NULL fails no length or character test."""
    inv, code, cust, country = (F.col("InvoiceNo"), F.col("StockCode"), F.col("CustomerID"),
                                F.col("Country"))
    return [
        Flag("qa_InvoiceNo", lambda: [
            ("F", (F.length(inv) != 6) & ~inv.contains("C")),
            ("M", is_null_or_empty(inv)),
            ("A", has_letter(inv)),
        ], "InvoiceNo"),
        Flag("qa_StockCode", lambda: [
            ("F", F.length(code) != 5), ("M", is_null_or_empty(code)), ("A", has_letter(code)),
        ], "StockCode"),
        Flag("qa_Quantity", lambda: [("M", is_null_or_empty("Quantity"))], "Quantity"),
        Flag("qa_InvoiceDate", lambda: [("M", is_null_or_empty("InvoiceDate"))], "InvoiceDate"),
        Flag("qa_UnitPrice", lambda: [("M", is_null_or_empty("UnitPrice"))], "UnitPrice"),
        Flag("qa_CustomerID", lambda: [
            ("M", is_null_or_empty(cust)), ("A", has_letter(cust)), ("F", F.length(cust) != 5),
        ], "CustomerID"),
        Flag("qa_Country", lambda: [("M", is_null_or_empty(country)), ("A", has_digit(country))],
             "Country"),
    ]


def flag_retail(retail: DataFrame) -> DataFrame:
    return add_flags(retail, retail_flags())


def parse_invoice_date(c: Column) -> Column:
    """Zone-less timestamp from ``d/M/yyyy H:mm`` text; anything else (or an impossible date) is NULL."""
    parts = [F.regexp_extract(c, INVOICE_DATE_PATTERN, i).cast("int") for i in range(1, 6)]
    day, month, year, hour, minute = parts
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(c.rlike(INVOICE_DATE_PATTERN), ts)


def clean_retail(retail: DataFrame) -> DataFrame:
    """Typed invoice lines with their sale value.

    InvoiceNo upper-cased; gift voucher codes collapsed; Quantity an int
    (negatives kept); UnitPrice a decimal with commas read as points and
    negatives set to 0; InvoiceDate parsed once, day first; Sale the ceiling
    of price times absolute quantity, so returns add to sales.
    """
    code = F.col("StockCode")
    price = to_decimal(F.regexp_replace(F.col("UnitPrice"), ",", "."))
    typed = retail.select(
        F.upper("InvoiceNo").alias("InvoiceNo"),
        F.when(code.startswith(GIFT_PREFIX), F.lit(GIFT_PREFIX)).otherwise(code).alias("StockCode"),
        "Description",
        to_int("Quantity", NEGATIVE_OR_PLAIN_INTEGER_PATTERN).alias("Quantity"),
        parse_invoice_date(F.col("InvoiceDate")).alias("InvoiceDate"),
        F.when(price < 0, F.lit(0).cast(PRICE_TYPE)).otherwise(price).cast(PRICE_TYPE).alias("UnitPrice"),
        "CustomerID", "Country",
    )
    sale = F.ceil(F.col("UnitPrice") * F.abs(F.col("Quantity").cast("decimal(10,0)"))).try_cast("bigint")
    return typed.withColumn("Sale", sale)


# ---------------------------------------------------------------- reports

def _gift_lines(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("StockCode").contains("gift") & (F.col("Quantity") > 0))


def gift_units(sales: DataFrame) -> DataFrame:
    return _gift_lines(sales).groupBy("StockCode").agg(
        F.sum("Quantity").cast("bigint").alias("units"))


def gift_units_by_month(sales: DataFrame) -> DataFrame:
    return (_gift_lines(sales).groupBy("StockCode", F.month("InvoiceDate").alias("month"))
            .agg(F.sum("Quantity").cast("bigint").alias("units"))
            .orderBy(F.col("month").desc_nulls_last(), F.col("StockCode").asc_nulls_last()))


def sample_units(sales: DataFrame) -> DataFrame:
    return (sales.where((F.col("StockCode") == "S") & (F.col("Quantity") > 0))
            .groupBy("StockCode").agg(F.sum("Quantity").cast("bigint").alias("units")))


def best_selling_products(sales: DataFrame, k: int = 20) -> DataFrame:
    q = sales.groupBy("StockCode").agg(F.sum("Quantity").cast("bigint").alias("quantity"))
    return top_k(q, ranking_order("quantity", ["StockCode"]), k)


def _monthly_winner(sales: DataFrame, value: Column, name: str) -> DataFrame:
    per = sales.groupBy(F.month("InvoiceDate").alias("month"), "StockCode").agg(value.alias(name))
    best = top_per_group(per, ["month"], ranking_order(name, ["StockCode"]), 1)
    return best.select("month", "StockCode", name)


def best_seller_per_month(sales: DataFrame) -> DataFrame:
    return _monthly_winner(sales, F.sum("Quantity").cast("bigint"), "quantity")


def top_earner_per_month(sales: DataFrame) -> DataFrame:
    return _monthly_winner(sales, F.sum("Sale").cast("bigint"), "sales")


def sales_by_hour(sales: DataFrame, k: int = 20) -> DataFrame:
    s = sales.groupBy(F.hour("InvoiceDate").alias("hour")).agg(
        F.sum("Sale").cast("bigint").alias("sales"))
    return top_k(s, ranking_order("sales", ["hour"]), k)


def sales_by_month(sales: DataFrame) -> DataFrame:
    s = sales.groupBy(F.month("InvoiceDate").alias("month")).agg(
        F.sum("Sale").cast("bigint").alias("sales"))
    return s.orderBy(*ranking_order("sales", ["month"]))


def sale_lines_by_country(sales: DataFrame, k: int = 20) -> DataFrame:
    c = sales.groupBy("Country").agg(F.count("Sale").alias("n_lines"))
    return top_k(c, ranking_order("n_lines", ["Country"]), k)


def manual_returns_by_country(sales: DataFrame, k: int = 20) -> DataFrame:
    lines = sales.where(F.col("StockCode").startswith("M") & (F.col("Quantity") < 0))
    c = lines.groupBy("Country").agg(F.count("Sale").alias("n_lines"))
    return top_k(c, ranking_order("n_lines", ["Country"]), k)


def drop_cancellations(sales: DataFrame) -> DataFrame:
    """Lines of invoices that were not cancelled; a NULL invoice goes too."""
    inv = F.col("InvoiceNo")
    return sales.where(inv.isNotNull() & ~inv.startswith("C"))


def invoices_by_top_price(sales: DataFrame, k: int = 20) -> DataFrame:
    c = drop_cancellations(sales).groupBy("InvoiceNo").agg(
        F.max("UnitPrice").alias("max_price"))
    return top_k(c, ranking_order("max_price", ["InvoiceNo"]), k)


def invoices_by_line_count(sales: DataFrame, k: int = 20) -> DataFrame:
    c = drop_cancellations(sales).groupBy("InvoiceNo").agg(
        F.count("UnitPrice").alias("n_lines"))
    return top_k(c, ranking_order("n_lines", ["InvoiceNo"]), k)


def most_frequent_customers(sales: DataFrame, k: int = 20) -> DataFrame:
    c = (drop_cancellations(sales).where(F.col("CustomerID").isNotNull())
         .groupBy("CustomerID").agg(F.count("UnitPrice").alias("n_lines")))
    return top_k(c, ranking_order("n_lines", ["CustomerID"]), k)


def gift_units_net(retail: DataFrame) -> DataFrame:
    """Net units of every gift code, read from the raw lines with returns netted."""
    q = F.trim(F.col("Quantity"))
    units = F.when(q.rlike(NEGATIVE_OR_PLAIN_INTEGER_PATTERN), q.try_cast("bigint"))
    return (retail.where(F.col("StockCode").contains("gift"))
            .agg(F.sum(units).cast("bigint").alias("total_quantity")))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Lines and total sales per (year, month) of the invoice date; NULL date its own group."""
    return sales.groupBy(F.year("InvoiceDate").alias("year"), F.month("InvoiceDate").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("Sale").cast("bigint").alias("sales"))


# ---------------------------------------------------------------- customers and baskets

def customer_recency(sales: DataFrame) -> DataFrame:
    """Days since the last purchase, number of purchases and total sales of each known customer."""
    latest = sales.agg(F.max("InvoiceDate")).scalar()
    bought = sales.where(~F.col("InvoiceNo").startswith("C") & F.col("CustomerID").isNotNull())
    return bought.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last"), F.count_distinct("InvoiceNo").alias("n_purchases"),
        F.sum("Sale").alias("total_sales"),
    ).select("CustomerID", F.datediff(latest, F.col("last")).alias("days_since_last"), "n_purchases", "total_sales")


def match_cancellations(sales: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier purchase of as many of the product by the same customer.

    Repeated cancelled lines are matched once and then repeated again.
    """
    line = ["InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity"]
    cancelled = value_counts(sales.where(F.col("InvoiceNo").startswith("C")), line, "repeats")
    bought = sales.where(~F.col("InvoiceNo").startswith("C") & (F.col("Quantity") > 0)).select(
        *[F.col(c).alias(f"bought_{c}") for c in line]).distinct()
    fits = ((F.col("CustomerID") == F.col("bought_CustomerID")) & (F.col("StockCode") == F.col("bought_StockCode"))
            & (F.col("bought_InvoiceDate") <= F.col("InvoiceDate"))
            & (F.col("bought_Quantity") >= F.abs(F.col("Quantity").cast("bigint"))))
    ago = F.timestamp_diff("SECOND", F.col("bought_InvoiceDate"), F.col("InvoiceDate"))
    nearest = F.min(F.when(F.col("bought_InvoiceNo").isNotNull(), F.struct(
        ago.alias("ago"), F.col("bought_InvoiceNo").alias("no"), F.col("bought_InvoiceDate").alias("date"))))
    matched = cancelled.join(bought, fits, "left").groupBy(*line, "repeats").agg(nearest.alias("purchase"))
    return matched.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats")))).select(
        *line, F.col("purchase.no").alias("purchase_no"), F.col("purchase.date").alias("purchase_date"))


def bought_together(sales: DataFrame, percent: int = 2) -> DataFrame:
    """Pairs of products that share at least ``percent`` of all baskets, with confidence and lift.

    A pair cannot be more frequent than its products, so rare products leave
    the baskets before pairs are formed.
    """
    lines = sales.where(~F.col("InvoiceNo").startswith("C") & F.col("StockCode").isNotNull() & (F.col("Quantity") > 0)).select(
        "InvoiceNo", "StockCode").distinct()
    total = lines.select("InvoiceNo").distinct().count()
    frequent = value_counts(lines, ["StockCode"]).where(F.col("n") * 100 >= percent * total)
    a = lines.join(frequent, "StockCode").select("InvoiceNo", F.col("StockCode").alias("code_a"), F.col("n").alias("n_a"))
    b = a.toDF("InvoiceNo", "code_b", "n_b")
    pairs = value_counts(a.join(b, "InvoiceNo").where("code_a < code_b"), ["code_a", "code_b", "n_a", "n_b"], "n_baskets")
    return pairs.where(F.col("n_baskets") * 100 >= percent * total).select(
        "code_a", "code_b", "n_baskets", (F.col("n_baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_baskets") / F.col("n_a") / (F.col("n_b") / F.lit(total))).alias("lift"))


# ---------------------------------------------------------------- prices and loyalty

def price_changes(sales: DataFrame) -> DataFrame:
    """Each change of a product's usual price, with the units sold at the old and at the new one.

    The usual price of a month is the one on most lines, the lowest on ties, so
    a single bulk discount is no change. Lines are counted per product, month and
    price first; the windows see only one row per product and month.
    """
    lines = drop_cancellations(sales).where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
                                            & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
    priced = lines.groupBy("StockCode", F.trunc("InvoiceDate", "month").alias("month"), "UnitPrice").agg(
        F.count("*").alias("n"), F.sum("Quantity").alias("units"), F.min(F.to_date("InvoiceDate")).alias("first"))
    usual = F.max(F.struct("n", (-F.col("UnitPrice")).alias("minus_price"), "first"))
    months = priced.groupBy("StockCode", "month").agg(usual.alias("usual"), F.sum("units").alias("units")).select(
        "StockCode", "month", (-F.col("usual.minus_price")).cast(PRICE_TYPE).alias("price"), F.col("usual.first").alias("first"), "units")
    in_order = Window.partitionBy("StockCode").orderBy("month")
    changed = F.coalesce(F.col("price") != F.lag("price").over(in_order), F.lit(True))
    runs = (months.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(in_order))
            .groupBy("StockCode", "run").agg(F.min("first").alias("change_date"), F.min("price").alias("price"),
                                             F.sum("units").cast("bigint").alias("units")))
    by_run = Window.partitionBy("StockCode").orderBy("run")
    return runs.select("StockCode", "change_date", F.lag("price").over(by_run).alias("old_price"), F.col("price").alias("new_price"),
                       F.lag("units").over(by_run).alias("units_before"), F.col("units").alias("units_after"),
                       "run").where(F.col("run") > 1).drop("run")


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many of them bought again so many months later."""
    bought = drop_cancellations(sales).where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    months = bought.select("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    counts = months.withColumn("first_month", first).groupBy(
        "first_month", F.months_between("month", "first_month").cast("int").alias("months_later")).agg(F.count("*").alias("n_customers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("first_month"))
    return counts.withColumn("share", F.col("n_customers") / everyone)
