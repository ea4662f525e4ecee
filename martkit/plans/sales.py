"""Sales reports over the curated invoice-line fact (see :mod:`martkit.plans.refresh`).

Lines are summed up before anything is joined to them: Spark folds a hot product or
customer inside each task, and only sums are shuffled.  Reports that count invoices first
sum per invoice, so such counts are plain row counts: no ``countDistinct``.  Descriptive
lookups (customer geography, calendar, people, methods) are joined to these narrow rows, or
to the final groups when the lookup only names a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.aggregates import number_sum
from martkit.session import checkpoint_root
from martkit.functions.dates import quarter_no, year_of_key, month_of_key
from martkit.operators.current import current_customers
from martkit.plans.star import customer_geography, is_salesperson
from martkit.sinks.tables import staged


def line_sales(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The measures of every fact line beside ``InvoiceDateKey`` and the fact columns ``keys``.

    NaN amounts become null, so sums skip them; ``_profit_nan`` counts NaN profits so that a
    final sum can still turn NaN.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return fact.select("InvoiceDateKey", *keys, F.lit(1).alias("Lines"), F.col("Quantity").cast("bigint").alias("Quantity"),
                       number("SalesAmount"), number("LineProfit"), F.isnan("LineProfit").cast("int").alias("_profit_nan"))


def invoice_sales(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`line_sales` summed up per invoice; ``keys`` are header columns."""
    sums = [F.sum(c).alias(c) for c in ("Lines", "Quantity", "SalesAmount", "LineProfit", "_profit_nan")]
    return line_sales(fact, ["InvoiceID", *keys]).groupBy("InvoiceID", "InvoiceDateKey", *keys).agg(*sums)


def _finals(measures: Sequence[str]) -> list[Column]:
    out = []
    for m in measures:
        if m == "Lines":
            out.append(F.sum("Lines").cast("bigint").alias("Lines"))
        elif m == "Quantity":
            out.append(F.sum("Quantity").cast("bigint").alias("Quantity"))
        elif m == "SalesAmount":
            out.append(number_sum("SalesAmount").alias("SalesAmount"))
        elif m == "LineProfit":
            out.append(F.when(F.sum("_profit_nan") > 0, F.lit(float("nan")))
                        .otherwise(number_sum("LineProfit")).alias("LineProfit"))
        else:
            raise ValueError(m)
    return out


def _partials(measures: Sequence[str]) -> list[Column]:
    """Re-aggregate first-level totals into fine-grained groups."""
    out = [F.sum("Lines").alias("Lines")]
    if "Quantity" in measures:
        out.append(F.sum("Quantity").alias("Quantity"))
    if "SalesAmount" in measures:
        out.append(F.sum("SalesAmount").alias("SalesAmount"))
    if "LineProfit" in measures:
        out.append(F.sum("LineProfit").alias("LineProfit"))
        out.append(F.sum("_profit_nan").alias("_profit_nan"))
    return out


def calendar_years(calendar_dates: DataFrame) -> DataFrame:
    """``(DateKey, Year)`` of the supplied date table, repeated rows once."""
    return calendar_dates.select("DateKey", "Year").distinct()


def sales_by_region_year(fact: DataFrame, customers: DataFrame,
                         cities: DataFrame, provinces: DataFrame, countries: DataFrame,
                         calendar_dates: DataFrame) -> DataFrame:
    """Lines, quantity and amount by the customer's delivery region and the invoice year.

    Region comes from the current customer's city -> province -> country
    chain (null when any step is missing); Year from the supplied date table
    row of the invoice date key (null when none).
    """
    measures = ("Lines", "Quantity", "SalesAmount")
    inv = line_sales(fact, ["CustomerKey"])
    per_day = inv.groupBy("CustomerKey", "InvoiceDateKey").agg(*_partials(measures))
    region = customer_geography(current_customers(customers, needed=("DeliveryCityID",)),
                                cities, provinces, countries).select(F.col("CustomerID").alias("_cust"), "Region")
    years = calendar_years(calendar_dates).withColumnRenamed("DateKey", "_dk")
    return (per_day
            .join(region, F.col("CustomerKey") == F.col("_cust"), "left")
            .join(years, F.col("InvoiceDateKey") == F.col("_dk"), "left")
            .groupBy("Region", F.col("Year").cast("int").alias("Year"))
            .agg(*_finals(measures)))


def sales_by_buying_group_month(fact: DataFrame, customers: DataFrame,
                                buying_groups: DataFrame) -> DataFrame:
    """Monthly lines, amount and distinct active customers per buying group."""
    measures = ("Lines", "SalesAmount")
    inv = line_sales(fact, ["CustomerKey"])
    per_customer = (inv.withColumn("InvoiceMonth", month_of_key("InvoiceDateKey"))
                       .groupBy("CustomerKey", "InvoiceMonth").agg(*_partials(measures)))
    groups = (current_customers(customers, needed=("BuyingGroupID",))
              .select(F.col("CustomerID").alias("_cust"), "BuyingGroupID")
              .join(buying_groups.select(F.col("BuyingGroupID").alias("_bg"), "BuyingGroupName"),
                    F.col("BuyingGroupID") == F.col("_bg"), "left")
              .select("_cust", "BuyingGroupName"))
    return (per_customer.join(groups, F.col("CustomerKey") == F.col("_cust"), "left")
            .groupBy("BuyingGroupName", "InvoiceMonth")
            .agg(*_finals(measures), F.count(F.lit(1)).alias("customers")))


def sales_by_salesperson_year(fact: DataFrame, people: DataFrame) -> DataFrame:
    """Yearly invoices, lines, amount and profit per salesperson.

    Invoices whose person is missing, unknown or not a salesperson group
    under a null key.
    """
    measures = ("Lines", "SalesAmount", "LineProfit")
    inv = invoice_sales(fact, ["SalespersonPersonKey"])
    sellers = people.where(is_salesperson()).select(F.col("PersonID").alias("SalesPersonKey"), "FullName")
    return (inv.join(sellers, F.col("SalespersonPersonKey") == F.col("SalesPersonKey"), "left")
            .groupBy("SalesPersonKey", "FullName", year_of_key("InvoiceDateKey").alias("Year"))
            .agg(F.count(F.lit(1)).alias("invoices"), *_finals(measures))
            .select("SalesPersonKey", "FullName", "Year", "invoices", "Lines", "SalesAmount", "LineProfit"))


def salesperson_targets_vs_actuals(targets: DataFrame, people: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly sales per salesperson beside the sales target, and the share of it reached.

    Of a target sent again the latest counts, ties to the larger amount.  Sales and targets
    of people who are not salespeople share a null key.  ``Attainment`` is null without a
    target or with a target of 0.  Sales are summed per person and month before they meet
    the targets, so nothing large is joined.
    """
    sold = line_sales(fact, ["SalespersonPersonKey"]).groupBy(
        F.col("SalespersonPersonKey").alias("PersonID"), month_of_key("InvoiceDateKey").alias("Month")).agg(
            number_sum("SalesAmount").alias("SalesAmount"))
    amount = F.when(~F.isnan("TargetAmount"), F.col("TargetAmount"))
    wanted = targets.groupBy("PersonID", F.col("TargetMonth").alias("Month")).agg(
        F.max(F.struct("LastEditedWhen", amount.alias("amount")))["amount"].alias("TargetAmount"))
    sellers = people.where(is_salesperson()).select(F.col("PersonID").alias("SalesPersonKey"), "FullName")
    both = sold.unionByName(wanted, allowMissingColumns=True)
    return (both.join(sellers, F.col("PersonID") == F.col("SalesPersonKey"), "left")
            .groupBy("SalesPersonKey", "FullName", "Month")
            .agg(F.coalesce(number_sum("SalesAmount"), F.lit(0.0)).alias("SalesAmount"),
                 F.sum("TargetAmount").alias("TargetAmount"))
            .withColumn("Attainment", F.when(F.col("TargetAmount") != 0, F.col("SalesAmount") / F.col("TargetAmount"))))


def sales_by_delivery_method(fact: DataFrame, delivery_methods: DataFrame) -> DataFrame:
    """Lines, quantity and amount per delivery method; a missing or unknown method keeps its rows."""
    measures = ("Lines", "Quantity", "SalesAmount")
    inv = line_sales(fact, ["DeliveryMethodKey"])
    totals = (inv.groupBy("DeliveryMethodKey")
                 .agg(*_finals(measures)))
    names = delivery_methods.select(F.col("DeliveryMethodID").alias("_dm"), "DeliveryMethodName")
    return (totals.join(names, F.col("DeliveryMethodKey") == F.col("_dm"), "left")
            .select(F.col("DeliveryMethodKey").cast("int").alias("DeliveryMethodKey"), "DeliveryMethodName",
                    "Lines", "Quantity", "SalesAmount"))


def sales_by_category_quarter(fact: DataFrame, customers: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Quarterly lines and amount per customer category."""
    measures = ("Lines", "SalesAmount")
    inv = line_sales(fact, ["CustomerKey"])
    month = F.floor((F.col("InvoiceDateKey") % 10000) / 100)
    per_customer = (inv.withColumns({"Year": year_of_key("InvoiceDateKey"),
                                     "QuarterNo": quarter_no(month)})
                       .groupBy("CustomerKey", "Year", "QuarterNo").agg(*_partials(measures)))
    names = (current_customers(customers, needed=("CustomerCategoryID",))
             .select(F.col("CustomerID").alias("_cust"), "CustomerCategoryID")
             .join(categories.select(F.col("CustomerCategoryID").alias("_cat"), "CustomerCategoryName"),
                   F.col("CustomerCategoryID") == F.col("_cat"), "left")
             .select("_cust", "CustomerCategoryName"))
    return (per_customer.join(names, F.col("CustomerKey") == F.col("_cust"), "left")
            .groupBy("CustomerCategoryName", "Year", "QuarterNo")
            .agg(*_finals(measures)))


def sales_by_stock_item(fact: DataFrame) -> DataFrame:
    """Yearly lines, quantity, amount and profit per stock item.

    One item may carry a large share of all lines; its lines are summed per
    invoice in the map-side partial aggregate before any shuffle.
    """
    measures = ("Lines", "Quantity", "SalesAmount", "LineProfit")
    inv = line_sales(fact, ["StockItemKey"])
    return (inv.groupBy("StockItemKey",
                        year_of_key("InvoiceDateKey").alias("Year"))
               .agg(*_finals(measures)))


def credit_notes_by_reason(fact: DataFrame) -> DataFrame:
    """Credit notes, lines, units and amount per credit-note reason (exact text, null its own group)."""
    measures = ("Lines", "Quantity", "SalesAmount")
    inv = invoice_sales(fact.where("IsCreditNote"), ["CreditNoteReason"])
    return (inv.groupBy("CreditNoteReason")
               .agg(F.count(F.lit(1)).alias("credit_notes"), *_finals(measures)))


def date_hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Lines and amount through Year > Quarter > Month > Day, with subtotals and a grand total.

    ``level`` is the number of hierarchy columns grouped (4 = day, 0 =
    grand total), which tells a subtotal from a group whose date is null.
    The rollup runs on per-day totals, so its five-fold row expansion is
    applied to a few thousand rows, not to the lines.
    """
    measures = ("Lines", "SalesAmount")
    inv = line_sales(fact)
    per_day = inv.groupBy("InvoiceDateKey").agg(*_partials(measures))
    d = F.to_date(F.col("InvoiceDateKey").cast("string"), "yyyyMMdd")
    parts = per_day.withColumns({"Year": F.year(d), "QuarterNo": quarter_no(F.month(d)),
                                 "MonthNo": F.month(d), "Day": F.dayofmonth(d)})
    rolled = (parts.rollup("Year", "QuarterNo", "MonthNo", "Day")
                   .agg(F.grouping_id().alias("_gid"), *_finals(measures)))
    level = (F.lit(4) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"),
                         *[F.col(c).cast("int").alias(c) for c in ("Year", "QuarterNo", "MonthNo", "Day")],
                         "Lines", "SalesAmount")


SUMMARY_COUNTS = ("CustomerKey", "BillToCustomerKey", "DeliveryMethodKey", "OrderID", "InvoiceID",
                  "InvoiceLineID", "SalespersonPersonKey", "StockItemKey", "InvoiceDateKey")
SUMMARY_SUMS = ("CustomerPurchaseOrderNumber", "Quantity", "UnitPrice", "TaxRate", "TaxAmount",
                "LineProfit", "ExtendedPrice", "SalesAmount")


def sales_summary_defaults(fact: DataFrame, customers: DataFrame,
                           cities: DataFrame, provinces: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every fact column by its declared default aggregation, per sales territory and year.

    Keys are counted (non-null values, not distinct) and measures summed
    (null and NaN skipped), including the purchase-order number and tax
    rate, which the semantic model also sums.
    """
    whole = ("CustomerPurchaseOrderNumber", "Quantity")
    partial = fact.groupBy(F.col("CustomerKey").alias("_customer"), F.col("InvoiceDateKey").alias("_day")).agg(
        *[F.count(c).alias(f"{c}_count") for c in SUMMARY_COUNTS],
        *[(F.sum(F.col(c).cast("bigint")) if c in whole else number_sum(c)).alias(f"{c}_sum") for c in SUMMARY_SUMS])
    territory = (current_customers(customers, needed=("DeliveryCityID",))
                 .join(cities.select(F.col("CityID").alias("_city"), F.col("StateProvinceID").alias("_prov")),
                       F.col("DeliveryCityID") == F.col("_city"), "left")
                 .join(provinces.select(F.col("StateProvinceID").alias("_pk"), "SalesTerritory"),
                       F.col("_prov") == F.col("_pk"), "left")
                 .select(F.col("CustomerID").alias("_cust"), "SalesTerritory"))
    years = calendar_years(calendar_dates).withColumnRenamed("DateKey", "_dk")
    joined = (partial.join(territory, F.col("_customer") == F.col("_cust"), "left")
                     .join(years, F.col("_day") == F.col("_dk"), "left"))
    out = [F.sum(f"{c}_count").alias(f"{c}_count") for c in SUMMARY_COUNTS]
    out += [F.sum(f"{c}_sum").alias(f"{c}_sum") for c in SUMMARY_SUMS]
    return joined.groupBy("SalesTerritory", F.col("Year").cast("int").alias("Year")).agg(*out)


def top_customers_by_year(fact: DataFrame, customers: DataFrame, k: int = 10,
                          buckets: int = 64) -> DataFrame:
    """Per invoice year, the ``k`` customers with the largest sales amount, ranked 1..k.

    Ties go to the smaller CustomerKey.  The ranking is two-level so no task
    ever sorts all customers of a year: customers are first ranked inside
    (year, hash bucket) groups, keeping ``k`` each, and only those
    ``k * buckets`` survivors per year are ranked again.  The limit is the
    report itself; every invoice line still counts toward the totals.
    """
    measures = ("Lines", "SalesAmount")
    inv = invoice_sales(fact, ["CustomerKey"])
    per_customer = (inv.groupBy("CustomerKey", year_of_key("InvoiceDateKey").alias("Year"))
                       .agg(F.count(F.lit(1)).alias("invoices"), *_finals(measures))
                       .where(F.col("Year").isNotNull() & F.col("SalesAmount").isNotNull()))
    order = [F.col("SalesAmount").desc(), F.col("CustomerKey").asc()]
    bucket = F.pmod(F.xxhash64("CustomerKey"), F.lit(buckets))
    local = (per_customer.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("Year", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = (local.withColumn("rank", F.row_number().over(Window.partitionBy("Year").orderBy(*order)))
                   .where(F.col("rank") <= k))
    names = current_customers(customers, needed=("CustomerName",)).select(
        F.col("CustomerID").alias("_cust"), "CustomerName")
    return (ranked.join(names, F.col("CustomerKey") == F.col("_cust"), "left")
                  .select("Year", F.col("rank").cast("int").alias("rank"),
                          "CustomerKey", "CustomerName", "invoices", "Lines",
                          "SalesAmount"))


def sales_year_over_year_by_territory(fact: DataFrame, customers: DataFrame,
                                      cities: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sales amount per sales territory and invoice year beside the territory's previous year.

    ``growth`` is the change over the previous calendar year's amount (null
    when that year has no sales or a zero amount).  Territory is the
    current customer's delivery city's province territory, null when
    missing; invoices without a valid date are left out.
    """
    measures = ("Lines", "SalesAmount")
    inv = line_sales(fact, ["CustomerKey"])
    per_customer = (inv.withColumn("Year", year_of_key("InvoiceDateKey")).where(F.col("Year").isNotNull())
                       .groupBy("CustomerKey", "Year").agg(*_partials(measures)))
    territory = (current_customers(customers, needed=("DeliveryCityID",))
                 .join(cities.select(F.col("CityID").alias("_city"), F.col("StateProvinceID").alias("_prov")),
                       F.col("DeliveryCityID") == F.col("_city"), "left")
                 .join(provinces.select(F.col("StateProvinceID").alias("_pk"), "SalesTerritory"),
                       F.col("_prov") == F.col("_pk"), "left")
                 .select(F.col("CustomerID").alias("_cust"), "SalesTerritory"))
    yearly = (per_customer.join(territory, F.col("CustomerKey") == F.col("_cust"), "left")
                          .groupBy("SalesTerritory", "Year").agg(*_finals(measures)))
    prev = yearly.select(F.col("SalesTerritory").alias("_pt"), (F.col("Year") + 1).alias("_py"),
                         F.col("SalesAmount").alias("PrevSalesAmount"))
    joined = yearly.join(prev, F.col("SalesTerritory").eqNullSafe(F.col("_pt")) & (F.col("Year") == F.col("_py")),
                         "left")
    growth = F.when(F.col("PrevSalesAmount") != 0,
                    (F.col("SalesAmount") - F.col("PrevSalesAmount")) / F.col("PrevSalesAmount"))
    return joined.select("SalesTerritory", "Year", "Lines", "SalesAmount", "PrevSalesAmount", growth.alias("growth"))


def credit_note_rate_by_category(fact: DataFrame, customers: DataFrame,
                                 categories: DataFrame) -> DataFrame:
    """Per customer category and invoice quarter: invoices, credit notes and their share.

    ``credit_note_rate`` is credit notes over invoices; ``credit_amount`` the
    sales amount on credit notes (refunds carry negative quantities) and
    ``credit_amount_share`` its share of the absolute sales amount.
    Invoices without a valid date group under a null year and quarter.
    """
    inv = invoice_sales(fact, ["CustomerKey", "IsCreditNote"])
    month = F.floor((F.col("InvoiceDateKey") % 10000) / 100)
    credit = F.col("IsCreditNote") == F.lit(True)
    per_customer = (inv.withColumns({"Year": year_of_key("InvoiceDateKey"), "QuarterNo": quarter_no(month)})
                       .groupBy("CustomerKey", "Year", "QuarterNo")
                       .agg(F.count(F.lit(1)).alias("invoices"), F.count_if(credit).alias("credit_notes"),
                            F.sum("SalesAmount").alias("SalesAmount"),
                            F.sum(F.when(credit, F.col("SalesAmount"))).alias("credit_amount"),
                            F.sum(F.abs("SalesAmount")).alias("_abs")))
    names = (current_customers(customers, needed=("CustomerCategoryID",))
             .select(F.col("CustomerID").alias("_cust"), "CustomerCategoryID")
             .join(categories.select(F.col("CustomerCategoryID").alias("_cat"), "CustomerCategoryName"),
                   F.col("CustomerCategoryID") == F.col("_cat"), "left")
             .select("_cust", "CustomerCategoryName"))
    grouped = (per_customer.join(names, F.col("CustomerKey") == F.col("_cust"), "left")
               .groupBy("CustomerCategoryName", "Year", "QuarterNo")
               .agg(F.sum("invoices").cast("bigint").alias("invoices"),
                    F.sum("credit_notes").cast("bigint").alias("credit_notes"),
                    number_sum("SalesAmount").alias("SalesAmount"),
                    number_sum("credit_amount").alias("credit_amount"),
                    number_sum("_abs").alias("_abs")))
    return grouped.select(
        "CustomerCategoryName", "Year", "QuarterNo", "invoices", "credit_notes",
        (F.col("credit_notes") / F.col("invoices")).alias("credit_note_rate"),
        "SalesAmount", "credit_amount",
        F.when(F.col("_abs") != 0, F.abs(F.coalesce("credit_amount", F.lit(0.0))) / F.col("_abs"))
         .alias("credit_amount_share"))


def customer_churn_by_quarter(fact: DataFrame, customers: DataFrame,
                              buying_groups: DataFrame) -> DataFrame:
    """Per buying group and invoice quarter: active customers, and how many bought again next quarter.

    A customer is active in a quarter when it has a sales line with a valid
    invoice date in it.  ``retained`` counts active customers also active in
    the following calendar quarter, ``churned`` the others, and
    ``churn_rate`` their share; all three are null for the last quarter of
    the data, whose following quarter is not known yet (one scalar read
    before the main job).  Each customer's quarters are compared in order, so
    the fact is grouped once.
    """
    month = F.floor((F.col("InvoiceDateKey") % 10000) / 100)
    quarter = year_of_key("InvoiceDateKey") * 4 + quarter_no(month) - 1
    active = (fact.where(F.col("InvoiceDateKey").isNotNull())
                  .select("CustomerKey", year_of_key("InvoiceDateKey").alias("Year"), quarter_no(month).alias("QuarterNo"),
                          quarter.alias("_q"))
                  .distinct())
    following = F.lead("_q").over(Window.partitionBy("CustomerKey").orderBy("_q"))
    flagged = (active.withColumn("_again", F.col("CustomerKey").isNotNull() & F.coalesce(following == F.col("_q") + 1, F.lit(False)))
                     .withColumn("_last", F.lit(fact.agg(F.max(quarter)).first()[0])))
    groups = (current_customers(customers, needed=("BuyingGroupID",))
              .join(buying_groups.select(F.col("BuyingGroupID").alias("_bg"), "BuyingGroupName"),
                    F.col("BuyingGroupID") == F.col("_bg"), "left")
              .select(F.col("CustomerID").alias("_cust"), "BuyingGroupName"))
    counted = (flagged.join(groups, F.col("CustomerKey") == F.col("_cust"), "left")
               .groupBy("BuyingGroupName", "Year", "QuarterNo")
               .agg(F.count(F.lit(1)).alias("active_customers"), F.count_if("_again").alias("_retained"),
                    F.max(F.col("_q") == F.col("_last")).alias("_is_last")))
    retained = F.when(~F.col("_is_last"), F.col("_retained"))
    return counted.select("BuyingGroupName", "Year", "QuarterNo", "active_customers",
                          retained.alias("retained"),
                          (F.col("active_customers") - retained).alias("churned"),
                          ((F.col("active_customers") - retained) / F.col("active_customers")).alias("churn_rate"))


def stock_item_abc_classes(fact: DataFrame, ranges: int = 64) -> DataFrame:
    """Per invoice year, each stock item's sales rank and its A/B/C class.

    Items are ordered by sales amount (largest first, ties to the smaller
    key); ``prior_share`` is the share of the year's amount taken by the
    items before it.  Class A while that share is under 80%, B under 95%,
    C after.  The running sum is computed without sorting a whole year in
    one task: rows are range-partitioned on (year, amount, key) into
    ``ranges`` contiguous slices, each slice sums locally, and the slices'
    year totals (at most ``ranges`` rows per year) give each slice its
    offset.
    """
    inv = line_sales(fact, ["StockItemKey"])
    items = (inv.where(F.col("InvoiceDateKey").isNotNull())
                .groupBy(year_of_key("InvoiceDateKey").alias("Year"), "StockItemKey")
                .agg(F.sum("SalesAmount").alias("_amt"))
                .where(F.col("_amt").isNotNull()))
    order = [F.round("_amt", 6).desc(), F.col("StockItemKey").asc()]  # sums that differ in the last bits tie
    sliced = (items.repartitionByRange(ranges, F.col("Year"), *order)
                   .withColumn("_slice", F.spark_partition_id()))
    checkpoint_root(sliced.sparkSession)
    sliced = sliced.checkpoint()  # both uses below must see the same slices
    before = Window.partitionBy("_slice", "Year").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = (sliced.withColumn("_local_before", F.coalesce(F.sum("_amt").over(before), F.lit(0)))
                   .withColumn("_local_rank", F.row_number().over(Window.partitionBy("_slice", "Year").orderBy(*order))))
    totals = local.groupBy("_slice", "Year").agg(F.sum("_amt").alias("_slice_amt"), F.count(F.lit(1)).alias("_slice_n"))
    earlier = Window.partitionBy("Year").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumns({"_amt_offset": F.coalesce(F.sum("_slice_amt").over(earlier), F.lit(0)),
                                   "_rank_offset": F.coalesce(F.sum("_slice_n").over(earlier), F.lit(0)),
                                   "_year_amt": F.sum("_slice_amt").over(Window.partitionBy("Year"))})
                     .select(F.col("_slice").alias("_os"), F.col("Year").alias("_oy"), "_amt_offset", "_rank_offset",
                             "_year_amt"))
    joined = local.join(F.broadcast(offsets), (F.col("_slice") == F.col("_os")) & (F.col("Year") == F.col("_oy")))
    prior = (joined["_amt_offset"] + joined["_local_before"]) / joined["_year_amt"]
    share = F.when(joined["_year_amt"] != 0, prior)
    return joined.select(
        "Year", "StockItemKey",
        (F.col("_rank_offset") + F.col("_local_rank")).cast("int").alias("rank"),
        F.col("_amt").alias("SalesAmount"),
        share.alias("prior_share"),
        F.when(share < 0.80, "A").when(share < 0.95, "B").otherwise("C").alias("abc_class"))


def stock_items_bought_together(fact: DataFrame, block: int = 1000) -> DataFrame:
    """Every pair of stock items that share an invoice: the invoices with both, and the pair's lift.

    Lift is how much more often the two meet than if items were spread over invoices by
    chance.  Credit notes don't count, and an item counts once per invoice.  Pairs are counted
    where they are made, so only their counts are shuffled.  An invoice of more than ``block``
    items is dealt into blocks, and each pair of blocks is compared on its own.
    """
    items = staged(fact.where("NOT IsCreditNote").select("InvoiceID", F.col("StockItemKey").alias("item")).distinct())
    sizes = items.groupBy("InvoiceID").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    dealt = items.join(sizes.where("n > 1"), "InvoiceID").withColumn("own", own).select(
        "InvoiceID", "item", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
            "InvoiceID", "item", "own", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    a, b = dealt.alias("a"), dealt.alias("b")
    met = ["InvoiceID", "lo", "hi"]
    # Two items of one block meet in all its pairs of blocks, but count in that with itself alone.
    pairs = a.join(b, met).where("a.item < b.item AND least(a.own, b.own) = lo AND greatest(a.own, b.own) = hi") \
        .groupBy(F.col("a.item").alias("StockItemA"), F.col("b.item").alias("StockItemB")).agg(F.count("*").alias("invoices"))
    found = items.groupBy("item").agg(F.count("*").alias("n"))
    invoices = sizes.agg(F.count("*")).scalar()
    return (pairs.join(found.toDF("StockItemA", "n_a"), "StockItemA").join(found.toDF("StockItemB", "n_b"), "StockItemB")
            .select("StockItemA", "StockItemB", "invoices",
                    (F.col("invoices").cast("double") * invoices / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
