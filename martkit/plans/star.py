"""The curated sales star schema: four dimensions and the invoice-line fact.

Every builder takes trusted DataFrames and an as-of date and returns the
curated table with ``ETL_Curated`` last.  Lookup tables (categories, buying
groups, cities, provinces, countries, delivery methods, people, the date
table) are small reference data of fixed size; Spark broadcasts them when
their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise, so no join here forces a broadcast
of a table that grows with the business.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import date_key, strict_iso_date
from martkit.operators.clean import stamp_curated
from martkit.operators.current import CUSTOMER_RANK, current_customers, current_invoice_headers, current_invoice_lines, current_rows

DIM_CUSTOMER = "DimCustomer"
DIM_CUSTOMER_HISTORY = "DimCustomerHistory"
DIM_DATE = "DimDate"
DIM_DELIVERY_METHODS = "DimDeliveryMethods"
DIM_SALES_PERSON = "DimSalesPerson"
FACT_SALES = "FactSales"
CURATED_TABLES = (DIM_CUSTOMER, DIM_DATE, DIM_DELIVERY_METHODS, DIM_SALES_PERSON, FACT_SALES)

GEOGRAPHY_COLUMNS = ("CityName", "StateProvinceName", "SalesTerritory", "CountryName",
                     "Continent", "Region", "SubRegion")


def customer_geography(customers: DataFrame, cities: DataFrame, provinces: DataFrame,
                       countries: DataFrame, city_col: str = "DeliveryCityID") -> DataFrame:
    """Left-join the city -> province -> country chain onto customers.

    A null or unknown id nulls its own lookup and every later step of the
    chain, because each later join keys on a column the miss left null.
    Adds ``_city_found``, ``_province_id``, ``_province_found``,
    ``_country_id`` and ``_country_found`` for callers that need to know
    where a chain broke.
    """
    city = cities.select(F.col("CityID").alias("_city_id"), "CityName",
                         F.col("StateProvinceID").alias("_province_id"),
                         F.lit(True).alias("_city_found"))
    province = provinces.select(F.col("StateProvinceID").alias("_province_key"), "StateProvinceName",
                                "SalesTerritory", F.col("CountryID").alias("_country_id"),
                                F.lit(True).alias("_province_found"))
    country = countries.select(F.col("CountryID").alias("_country_key"), "CountryName", "Continent",
                               "Region", F.col("Subregion").alias("SubRegion"),
                               F.lit(True).alias("_country_found"))
    return (customers
            .join(city, F.col(city_col) == F.col("_city_id"), "left")
            .join(province, F.col("_province_id") == F.col("_province_key"), "left")
            .join(country, F.col("_country_id") == F.col("_country_key"), "left")
            .drop("_city_id", "_province_key", "_country_key"))


#: What DimCustomer tells of a customer.
CUSTOMER_ATTRIBUTES = ("CustomerName", "CustomerCategoryName", "BuyingGroupName", *GEOGRAPHY_COLUMNS)
#: The customer columns that these attributes come from.
ATTRIBUTE_SOURCES = ("CustomerName", "CustomerCategoryID", "BuyingGroupID", "DeliveryCityID")


def customer_attributes(customers: DataFrame, categories: DataFrame, buying_groups: DataFrame, cities: DataFrame,
                        provinces: DataFrame, countries: DataFrame, *also: str) -> DataFrame:
    """``CustomerKey``, the columns ``also`` and the ``CUSTOMER_ATTRIBUTES`` of every row of ``customers``.

    No row is dropped: every lookup is a left join on a unique id.
    """
    category = categories.select(F.col("CustomerCategoryID").alias("_cat_id"), "CustomerCategoryName")
    group = buying_groups.select(F.col("BuyingGroupID").alias("_group_id"), "BuyingGroupName")
    joined = (customers.select("CustomerID", *ATTRIBUTE_SOURCES, *also)
              .join(category, F.col("CustomerCategoryID") == F.col("_cat_id"), "left")
              .join(group, F.col("BuyingGroupID") == F.col("_group_id"), "left"))
    return customer_geography(joined, cities, provinces, countries).select(
        F.col("CustomerID").alias("CustomerKey"), *also, *CUSTOMER_ATTRIBUTES)


def dim_customer(customers: DataFrame, categories: DataFrame, buying_groups: DataFrame,
                 cities: DataFrame, provinces: DataFrame, countries: DataFrame,
                 as_of: dt.date | None = None) -> DataFrame:
    """DimCustomer: every current customer with category, buying group and delivery geography."""
    base = current_customers(customers, needed=ATTRIBUTE_SOURCES)
    return stamp_curated(customer_attributes(base, categories, buying_groups, cities, provinces, countries), as_of)


#: End of a version that is still valid.
FOREVER = "9999-12-31 23:59:59.999999"


def dim_customer_history(customers: DataFrame, categories: DataFrame, buying_groups: DataFrame,
                         cities: DataFrame, provinces: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, with ``ValidFrom`` and ``ValidTo``.

    A version begins with the edit that changed an attribute and ends where the next begins;
    attributes that return later form a version of their own.  Of rows edited at the same
    time the one in the latest file counts, so the last version equals the current customer.
    """
    edits = current_rows(customers, ("CustomerID", "LastEditedWhen"), order=("SourceFile",), rank=CUSTOMER_RANK,
                         needed=ATTRIBUTE_SOURCES)
    known = customer_attributes(edits, categories, buying_groups, cities, provinces, countries, "LastEditedWhen")
    by_time = Window.partitionBy("CustomerKey").orderBy("LastEditedWhen")
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    begins = known.withColumn("_before", F.lag(attributes).over(by_time)).where(~attributes.eqNullSafe(F.col("_before")))
    ends = F.coalesce(F.lead("LastEditedWhen").over(by_time), F.lit(FOREVER).cast("timestamp_ntz"))
    return begins.select("CustomerKey", *CUSTOMER_ATTRIBUTES, F.col("LastEditedWhen").alias("ValidFrom"), ends.alias("ValidTo"))


def dim_date(calendar_dates: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """DimDate: the supplied date table copied, repeated rows once; nothing is generated."""
    out = calendar_dates.select("DateKey", "Date", "Day", "MonthName", "MonthNumber", "Year").dropDuplicates()
    return stamp_curated(out, as_of)


def dim_delivery_method(delivery_methods: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """DimDeliveryMethods: one row per delivery method, retired ones included."""
    out = delivery_methods.select(F.col("DeliveryMethodID").alias("DeliveryMethodKey"), "DeliveryMethodName")
    return stamp_curated(out, as_of)


def is_salesperson(flag_col: str = "IsSalesperson"):
    """True for a salesperson flag given as boolean or as 1/0; false and null select nothing."""
    return F.coalesce(F.col(flag_col).cast("int") == 1, F.lit(False))


def dim_sales_person(people: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """DimSalesPerson: people whose IsSalesperson flag is true."""
    out = (people.where(is_salesperson())
                 .select(F.col("PersonID").alias("SalesPersonKey"), "FullName"))
    return stamp_curated(out, as_of)


FACT_COLUMNS = ("CustomerKey", "BillToCustomerKey", "DeliveryMethodKey", "OrderID", "InvoiceID",
                "InvoiceLineID", "SalespersonPersonKey", "CustomerPurchaseOrderNumber", "IsCreditNote",
                "CreditNoteReason", "StockItemKey", "Quantity", "UnitPrice", "TaxRate", "TaxAmount",
                "LineProfit", "ExtendedPrice", "InvoiceDateKey", "SalesAmount")


def sales_fact(headers: DataFrame, lines: DataFrame, current: bool = True) -> DataFrame:
    """Invoice-line grain sales rows with ``InvoiceDate`` as it was sent, without the curated stamp.

    Current lines are inner-joined to current headers on ``InvoiceID``: lines
    without a header and headers without lines drop out.  ``InvoiceDateKey``
    is the ``yyyyMMdd`` of a strictly valid ``yyyy-MM-dd`` invoice date, and
    ``SalesAmount = Quantity * UnitPrice`` (no tax, no rounding; credit notes
    are kept as they are).
    """
    header_cols = ("CustomerID", "BillToCustomerID", "DeliveryMethodID", "OrderID", "SalespersonPersonID",
                   "InvoiceDate", "CustomerPurchaseOrderNumber", "IsCreditNote", "CreditNoteReason")
    line_cols = ("InvoiceID", "StockItemID", "Quantity", "UnitPrice", "TaxRate", "TaxAmount", "LineProfit",
                 "ExtendedPrice")
    if current:
        headers = current_invoice_headers(headers, needed=header_cols)
        lines = current_invoice_lines(lines, needed=line_cols)
    h = headers.select("InvoiceID", "CustomerID", "BillToCustomerID", "DeliveryMethodID", "OrderID",
                       "SalespersonPersonID", "InvoiceDate", "CustomerPurchaseOrderNumber",
                       "IsCreditNote", "CreditNoteReason")
    ln = lines.select("InvoiceLineID", "InvoiceID", "StockItemID", "Quantity", "UnitPrice", "TaxRate",
                      "TaxAmount", "LineProfit", "ExtendedPrice")
    joined = h.join(ln, "InvoiceID", "inner")
    return joined.select(
        F.col("CustomerID").alias("CustomerKey"),
        F.col("BillToCustomerID").alias("BillToCustomerKey"),
        F.col("DeliveryMethodID").alias("DeliveryMethodKey"),
        "OrderID", "InvoiceID", "InvoiceLineID",
        F.col("SalespersonPersonID").alias("SalespersonPersonKey"),
        "CustomerPurchaseOrderNumber", "IsCreditNote", "CreditNoteReason",
        F.col("StockItemID").alias("StockItemKey"),
        "Quantity", "UnitPrice", "TaxRate", "TaxAmount", "LineProfit", "ExtendedPrice",
        date_key(strict_iso_date("InvoiceDate")).alias("InvoiceDateKey"),
        (F.col("Quantity") * F.col("UnitPrice")).alias("SalesAmount"),
        "InvoiceDate",
    )


def fact_sales(headers: DataFrame, lines: DataFrame, as_of: dt.date | None = None,
               current: bool = True) -> DataFrame:
    """FactSales: the ``FACT_COLUMNS`` of :func:`sales_fact` with ``ETL_Curated`` appended."""
    return stamp_curated(sales_fact(headers, lines, current).select(*FACT_COLUMNS), as_of)
