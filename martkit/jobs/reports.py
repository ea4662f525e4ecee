"""Sales report jobs over the curated sales fact of a raw zone.

Each job takes ``(spark, zone)`` where ``zone`` is a folder holding one
Parquet dataset per table (``<zone>/<table>.parquet``).  The first report of a zone builds the
fact, later ones read it, until the zone's invoices change.  The reference SQL
constants restate each report for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs.curated import curated_fact
from martkit.jobs.reference_sql import CURRENT_CUSTOMERS, FACT_CTES, money_sum
from martkit.plans import sales
from martkit.sources.tables import read_table


def _t(spark: SparkSession, zone: str, name: str) -> DataFrame:
    return read_table(spark, zone, name)


def sales_by_region_year(spark: SparkSession, zone: str) -> DataFrame:
    """Sales lines, quantity and amount by customer region and invoice year."""
    return sales.sales_by_region_year(
        curated_fact(spark, zone),
        _t(spark, zone, "customer_accounts"), _t(spark, zone, "cities"),
        _t(spark, zone, "state_provinces"), _t(spark, zone, "countries"),
        _t(spark, zone, "calendar_dates"))


SALES_BY_REGION_YEAR_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS},
cal AS (SELECT DISTINCT DateKey, Year FROM calendar_dates),
geo AS (
  SELECT c.CustomerID, co.Region
  FROM cur_customers c
  LEFT JOIN cities ci ON c.DeliveryCityID = ci.CityID
  LEFT JOIN state_provinces sp ON ci.StateProvinceID = sp.StateProvinceID
  LEFT JOIN countries co ON sp.CountryID = co.CountryID)
SELECT g.Region, CAST(cal.Year AS INTEGER) AS Year, COUNT(*) AS Lines,
       CAST(SUM(f.Quantity) AS BIGINT) AS Quantity, {money_sum('f.SalesAmount')} AS SalesAmount
FROM fact f
LEFT JOIN geo g ON f.CustomerKey = g.CustomerID
LEFT JOIN cal ON f.InvoiceDateKey = cal.DateKey
GROUP BY 1, 2"""


def sales_by_buying_group_month(spark: SparkSession, zone: str) -> DataFrame:
    """Monthly sales lines, amount and active customers per buying group."""
    return sales.sales_by_buying_group_month(
        curated_fact(spark, zone),
        _t(spark, zone, "customer_accounts"), _t(spark, zone, "buying_groups"))


SALES_BY_BUYING_GROUP_MONTH_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS}
SELECT bg.BuyingGroupName, CAST(floor(f.InvoiceDateKey / 100) AS INTEGER) AS InvoiceMonth,
       COUNT(*) AS Lines, {money_sum('f.SalesAmount')} AS SalesAmount,
       COUNT(DISTINCT f.CustomerKey) AS customers
FROM fact f
LEFT JOIN cur_customers c ON f.CustomerKey = c.CustomerID
LEFT JOIN buying_groups bg ON c.BuyingGroupID = bg.BuyingGroupID
GROUP BY 1, 2"""


def sales_by_salesperson_year(spark: SparkSession, zone: str) -> DataFrame:
    """Yearly sales per salesperson; non-salespeople and unknown people group as null."""
    return sales.sales_by_salesperson_year(
        curated_fact(spark, zone), _t(spark, zone, "people"))


SALES_BY_SALESPERSON_YEAR_SQL = f"""{FACT_CTES},
sellers AS (SELECT PersonID, FullName FROM people WHERE CAST(IsSalesperson AS INTEGER) = 1)
SELECT s.PersonID AS SalesPersonKey, s.FullName, CAST(floor(f.InvoiceDateKey / 10000) AS INTEGER) AS Year,
       COUNT(DISTINCT f.InvoiceID) AS invoices, COUNT(*) AS Lines,
       {money_sum('f.SalesAmount')} AS SalesAmount,
       CASE WHEN bool_or(isnan(f.LineProfit)) THEN 'NaN'::DOUBLE
            ELSE CAST(SUM(CAST(f.LineProfit AS DECIMAL(32,6))) AS DOUBLE) END AS LineProfit
FROM fact f LEFT JOIN sellers s ON f.SalespersonPersonKey = s.PersonID
GROUP BY 1, 2, 3"""


def salesperson_targets_vs_actuals(spark: SparkSession, zone: str) -> DataFrame:
    """Monthly sales per salesperson against the sales target."""
    return sales.salesperson_targets_vs_actuals(
        _t(spark, zone, "salesperson_targets"), _t(spark, zone, "people"),
        curated_fact(spark, zone))


SALESPERSON_TARGETS_VS_ACTUALS_SQL = f"""{FACT_CTES},
sellers AS (SELECT PersonID, FullName FROM people WHERE CAST(IsSalesperson AS INTEGER) = 1),
goals AS (SELECT PersonID, TargetMonth, CASE WHEN NOT isnan(TargetAmount) THEN TargetAmount END AS amount,
            row_number() OVER (PARTITION BY PersonID, TargetMonth ORDER BY LastEditedWhen DESC,
              CASE WHEN NOT isnan(TargetAmount) THEN TargetAmount END DESC NULLS LAST) AS rn
          FROM salesperson_targets),
s AS (SELECT p.PersonID AS k, p.FullName, CAST(floor(f.InvoiceDateKey / 100) AS INTEGER) AS m,
        {money_sum('f.SalesAmount')} AS amount
      FROM fact f LEFT JOIN sellers p ON f.SalespersonPersonKey = p.PersonID GROUP BY 1, 2, 3),
t AS (SELECT p.PersonID AS k, p.FullName, g.TargetMonth AS m, SUM(g.amount) AS amount
      FROM goals g LEFT JOIN sellers p ON g.PersonID = p.PersonID WHERE rn = 1 GROUP BY 1, 2, 3)
SELECT coalesce(s.k, t.k) AS SalesPersonKey, coalesce(s.FullName, t.FullName) AS FullName, coalesce(s.m, t.m) AS Month,
       coalesce(s.amount, 0.0) AS SalesAmount, t.amount AS TargetAmount,
       CASE WHEN t.amount <> 0 THEN coalesce(s.amount, 0.0) / t.amount END AS Attainment
FROM s FULL JOIN t ON s.k IS NOT DISTINCT FROM t.k AND s.m IS NOT DISTINCT FROM t.m"""


def sales_by_delivery_method(spark: SparkSession, zone: str) -> DataFrame:
    """Sales per delivery method, keeping invoices whose method is missing or unknown."""
    return sales.sales_by_delivery_method(
        curated_fact(spark, zone),
        _t(spark, zone, "delivery_methods"))


SALES_BY_DELIVERY_METHOD_SQL = f"""{FACT_CTES}
SELECT f.DeliveryMethodKey, dm.DeliveryMethodName, COUNT(*) AS Lines,
       CAST(SUM(f.Quantity) AS BIGINT) AS Quantity, {money_sum('f.SalesAmount')} AS SalesAmount
FROM fact f LEFT JOIN delivery_methods dm ON f.DeliveryMethodKey = dm.DeliveryMethodID
GROUP BY 1, 2"""


def sales_by_category_quarter(spark: SparkSession, zone: str) -> DataFrame:
    """Quarterly sales per customer category."""
    return sales.sales_by_category_quarter(
        curated_fact(spark, zone),
        _t(spark, zone, "customer_accounts"), _t(spark, zone, "customer_categories"))


SALES_BY_CATEGORY_QUARTER_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS}
SELECT cc.CustomerCategoryName, CAST(floor(f.InvoiceDateKey / 10000) AS INTEGER) AS Year,
       CAST(floor((floor(f.InvoiceDateKey % 10000 / 100) + 2) / 3) AS INTEGER) AS QuarterNo,
       COUNT(*) AS Lines, {money_sum('f.SalesAmount')} AS SalesAmount
FROM fact f
LEFT JOIN cur_customers c ON f.CustomerKey = c.CustomerID
LEFT JOIN customer_categories cc ON c.CustomerCategoryID = cc.CustomerCategoryID
GROUP BY 1, 2, 3"""


def sales_by_stock_item(spark: SparkSession, zone: str) -> DataFrame:
    """Yearly sales per stock item (one item carries a large share of all lines)."""
    return sales.sales_by_stock_item(curated_fact(spark, zone))


SALES_BY_STOCK_ITEM_SQL = f"""{FACT_CTES}
SELECT f.StockItemKey, CAST(floor(f.InvoiceDateKey / 10000) AS INTEGER) AS Year, COUNT(*) AS Lines,
       CAST(SUM(f.Quantity) AS BIGINT) AS Quantity, {money_sum('f.SalesAmount')} AS SalesAmount,
       CASE WHEN bool_or(isnan(f.LineProfit)) THEN 'NaN'::DOUBLE
            ELSE CAST(SUM(CAST(f.LineProfit AS DECIMAL(32,6))) AS DOUBLE) END AS LineProfit
FROM fact f GROUP BY 1, 2"""


def credit_notes_by_reason(spark: SparkSession, zone: str) -> DataFrame:
    """Credit-note totals by reason: credit notes, lines, units and amount."""
    return sales.credit_notes_by_reason(curated_fact(spark, zone))


CREDIT_NOTES_BY_REASON_SQL = f"""{FACT_CTES}
SELECT CreditNoteReason, COUNT(DISTINCT InvoiceID) AS credit_notes, COUNT(*) AS Lines,
       CAST(SUM(Quantity) AS BIGINT) AS Quantity, {money_sum('SalesAmount')} AS SalesAmount
FROM fact WHERE IsCreditNote GROUP BY 1"""


def date_hierarchy_rollup(spark: SparkSession, zone: str) -> DataFrame:
    """Sales through Year, Quarter, Month, Day with subtotals and a grand total."""
    return sales.date_hierarchy_rollup(curated_fact(spark, zone))


DATE_HIERARCHY_ROLLUP_SQL = f"""{FACT_CTES},
d AS (SELECT CAST(strptime(CAST(InvoiceDateKey AS VARCHAR), '%Y%m%d') AS DATE) AS dt, SalesAmount FROM fact),
p AS (SELECT year(dt) AS Year, CAST(floor((month(dt) + 2) / 3) AS INTEGER) AS QuarterNo, month(dt) AS MonthNo,
             day(dt) AS Day, SalesAmount FROM d)
SELECT CAST(4 - (grouping(Year) + grouping(QuarterNo) + grouping(MonthNo) + grouping(Day)) AS INTEGER) AS level,
       CAST(Year AS INTEGER) AS Year, CAST(QuarterNo AS INTEGER) AS QuarterNo, CAST(MonthNo AS INTEGER) AS MonthNo,
       CAST(Day AS INTEGER) AS Day, COUNT(*) AS Lines, {money_sum('SalesAmount')} AS SalesAmount
FROM p GROUP BY ROLLUP (Year, QuarterNo, MonthNo, Day)"""


def sales_summary_defaults(spark: SparkSession, zone: str) -> DataFrame:
    """Every fact column by its default aggregation, per sales territory and year."""
    return sales.sales_summary_defaults(
        curated_fact(spark, zone),
        _t(spark, zone, "customer_accounts"), _t(spark, zone, "cities"),
        _t(spark, zone, "state_provinces"), _t(spark, zone, "calendar_dates"))


_SUMMARY_COUNTS = ", ".join(f"COUNT(f.{c}) AS {c}_count" for c in sales.SUMMARY_COUNTS)
_SUMMARY_SUMS = ", ".join(
    (f"CAST(SUM(f.{c}) AS BIGINT) AS {c}_sum" if c in ("CustomerPurchaseOrderNumber", "Quantity")
     else f"{money_sum('f.' + c)} AS {c}_sum") for c in sales.SUMMARY_SUMS)

SALES_SUMMARY_DEFAULTS_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS},
cal AS (SELECT DISTINCT DateKey, Year FROM calendar_dates),
terr AS (
  SELECT c.CustomerID, sp.SalesTerritory
  FROM cur_customers c
  LEFT JOIN cities ci ON c.DeliveryCityID = ci.CityID
  LEFT JOIN state_provinces sp ON ci.StateProvinceID = sp.StateProvinceID)
SELECT t.SalesTerritory, CAST(cal.Year AS INTEGER) AS Year, {_SUMMARY_COUNTS}, {_SUMMARY_SUMS}
FROM fact f
LEFT JOIN terr t ON f.CustomerKey = t.CustomerID
LEFT JOIN cal ON f.InvoiceDateKey = cal.DateKey
GROUP BY 1, 2"""


def top_customers_by_year(spark: SparkSession, zone: str) -> DataFrame:
    """The ten customers with the largest sales amount in each invoice year."""
    return sales.top_customers_by_year(curated_fact(spark, zone),
                                       _t(spark, zone, "customer_accounts"))


TOP_CUSTOMERS_BY_YEAR_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS},
per AS (SELECT CustomerKey, CAST(floor(InvoiceDateKey / 10000) AS INTEGER) AS Year,
               COUNT(DISTINCT InvoiceID) AS invoices, COUNT(*) AS Lines, {money_sum('SalesAmount')} AS SalesAmount
        FROM fact WHERE InvoiceDateKey IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Year ORDER BY SalesAmount DESC, CustomerKey) AS rank
           FROM per WHERE SalesAmount IS NOT NULL)
SELECT r.Year, CAST(r.rank AS INTEGER) AS rank, r.CustomerKey, c.CustomerName, r.invoices, r.Lines, r.SalesAmount
FROM ranked r LEFT JOIN cur_customers c ON r.CustomerKey = c.CustomerID WHERE r.rank <= 10"""


def sales_year_over_year_by_territory(spark: SparkSession, zone: str) -> DataFrame:
    """Sales per sales territory and year beside the previous year's amount and the growth."""
    return sales.sales_year_over_year_by_territory(
        curated_fact(spark, zone), _t(spark, zone, "customer_accounts"),
        _t(spark, zone, "cities"), _t(spark, zone, "state_provinces"))


SALES_YEAR_OVER_YEAR_BY_TERRITORY_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS},
terr AS (SELECT c.CustomerID, sp.SalesTerritory FROM cur_customers c
         LEFT JOIN cities ci ON c.DeliveryCityID = ci.CityID
         LEFT JOIN state_provinces sp ON ci.StateProvinceID = sp.StateProvinceID),
y AS (SELECT t.SalesTerritory, CAST(floor(f.InvoiceDateKey / 10000) AS INTEGER) AS Year, COUNT(*) AS Lines,
             {money_sum('f.SalesAmount')} AS SalesAmount
      FROM fact f LEFT JOIN terr t ON f.CustomerKey = t.CustomerID WHERE f.InvoiceDateKey IS NOT NULL GROUP BY 1, 2)
SELECT y.SalesTerritory, y.Year, y.Lines, y.SalesAmount, p.SalesAmount AS PrevSalesAmount,
       CASE WHEN p.SalesAmount <> 0 THEN (y.SalesAmount - p.SalesAmount) / p.SalesAmount END AS growth
FROM y LEFT JOIN y p ON y.SalesTerritory IS NOT DISTINCT FROM p.SalesTerritory AND p.Year = y.Year - 1"""


def credit_note_rate_by_customer_category(spark: SparkSession, zone: str) -> DataFrame:
    """Share of invoices and of sales amount that are credit notes, per customer category and quarter."""
    return sales.credit_note_rate_by_category(
        curated_fact(spark, zone),
        _t(spark, zone, "customer_accounts"), _t(spark, zone, "customer_categories"))


_DEC = "CAST(CASE WHEN NOT isnan({0}) THEN {0} END AS DECIMAL(32,6))"

CREDIT_NOTE_RATE_BY_CUSTOMER_CATEGORY_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS},
inv AS (SELECT InvoiceID, CustomerKey, IsCreditNote, InvoiceDateKey,
               SUM({_DEC.format('SalesAmount')}) AS amount
        FROM fact GROUP BY 1, 2, 3, 4),
g AS (SELECT cc.CustomerCategoryName, CAST(floor(i.InvoiceDateKey / 10000) AS INTEGER) AS Year,
             CAST(floor((floor(i.InvoiceDateKey % 10000 / 100) + 2) / 3) AS INTEGER) AS QuarterNo,
             COUNT(*) AS invoices, CAST(count_if(i.IsCreditNote) AS BIGINT) AS credit_notes,
             CAST(SUM(i.amount) AS DOUBLE) AS SalesAmount,
             CAST(SUM(CASE WHEN i.IsCreditNote THEN i.amount END) AS DOUBLE) AS credit_amount,
             CAST(SUM(abs(i.amount)) AS DOUBLE) AS abs_amount
      FROM inv i
      LEFT JOIN cur_customers c ON i.CustomerKey = c.CustomerID
      LEFT JOIN customer_categories cc ON c.CustomerCategoryID = cc.CustomerCategoryID
      GROUP BY 1, 2, 3)
SELECT CustomerCategoryName, Year, QuarterNo, invoices, credit_notes, credit_notes / invoices AS credit_note_rate,
       SalesAmount, credit_amount,
       CASE WHEN abs_amount <> 0 THEN abs(coalesce(credit_amount, 0.0)) / abs_amount END AS credit_amount_share
FROM g"""


def customer_churn_by_quarter(spark: SparkSession, zone: str) -> DataFrame:
    """Active, retained and churned customers per buying group and invoice quarter."""
    return sales.customer_churn_by_quarter(
        curated_fact(spark, zone),
        _t(spark, zone, "customer_accounts"), _t(spark, zone, "buying_groups"))


CUSTOMER_CHURN_BY_QUARTER_SQL = f"""{FACT_CTES},
{CURRENT_CUSTOMERS},
a AS (SELECT DISTINCT CustomerKey, CAST(floor(InvoiceDateKey / 10000) AS INTEGER) AS Year,
             CAST(floor((floor(InvoiceDateKey % 10000 / 100) + 2) / 3) AS INTEGER) AS QuarterNo
      FROM fact WHERE InvoiceDateKey IS NOT NULL),
q AS (SELECT *, Year * 4 + QuarterNo - 1 AS qi FROM a),
f AS (SELECT q.*, EXISTS (SELECT 1 FROM q n WHERE n.CustomerKey = q.CustomerKey AND n.qi = q.qi + 1) AS again,
             q.qi = (SELECT max(qi) FROM q) AS is_last FROM q),
g AS (SELECT bg.BuyingGroupName, f.Year, f.QuarterNo, COUNT(*) AS active_customers,
             CAST(count_if(f.again) AS BIGINT) AS r, bool_or(f.is_last) AS is_last
      FROM f LEFT JOIN cur_customers c ON f.CustomerKey = c.CustomerID
      LEFT JOIN buying_groups bg ON c.BuyingGroupID = bg.BuyingGroupID GROUP BY 1, 2, 3)
SELECT BuyingGroupName, Year, QuarterNo, active_customers,
       CASE WHEN NOT is_last THEN r END AS retained,
       active_customers - CASE WHEN NOT is_last THEN r END AS churned,
       (active_customers - CASE WHEN NOT is_last THEN r END) / active_customers AS churn_rate
FROM g"""


def stock_item_abc_classes(spark: SparkSession, zone: str) -> DataFrame:
    """Stock items per year ranked by sales amount and classed A, B or C by cumulative share."""
    return sales.stock_item_abc_classes(curated_fact(spark, zone))


STOCK_ITEM_ABC_CLASSES_SQL = f"""{FACT_CTES},
items AS (SELECT CAST(floor(InvoiceDateKey / 10000) AS INTEGER) AS Year, StockItemKey,
                 SUM(CASE WHEN NOT isnan(SalesAmount) THEN SalesAmount END) AS amt
          FROM fact WHERE InvoiceDateKey IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY Year ORDER BY round(amt, 6) DESC, StockItemKey) AS rank,
             coalesce(SUM(amt) OVER (PARTITION BY Year ORDER BY round(amt, 6) DESC, StockItemKey
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             SUM(amt) OVER (PARTITION BY Year) AS total
      FROM items WHERE amt IS NOT NULL),
s AS (SELECT *, CASE WHEN total <> 0 THEN before / total END AS prior_share FROM r)
SELECT Year, StockItemKey, CAST(rank AS INTEGER) AS rank, CAST(amt AS DOUBLE) AS SalesAmount, prior_share,
       CASE WHEN prior_share < 0.80 THEN 'A' WHEN prior_share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s"""


def stock_items_bought_together(spark: SparkSession, zone: str) -> DataFrame:
    """Which stock items customers buy on the same invoice, and how much more often than by chance."""
    return sales.stock_items_bought_together(curated_fact(spark, zone))


STOCK_ITEMS_BOUGHT_TOGETHER_SQL = f"""{FACT_CTES},
items AS (SELECT DISTINCT InvoiceID, StockItemKey AS item FROM fact WHERE NOT IsCreditNote),
found AS (SELECT item, count(*) AS n FROM items GROUP BY item)
SELECT a.item AS StockItemA, b.item AS StockItemB, count(*) AS invoices,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT InvoiceID) FROM items) / (CAST(any_value(fa.n) AS DOUBLE) * any_value(fb.n)) AS lift
FROM items a JOIN items b ON a.InvoiceID = b.InvoiceID AND a.item < b.item
JOIN found fa ON fa.item = a.item JOIN found fb ON fb.item = b.item GROUP BY 1, 2"""
