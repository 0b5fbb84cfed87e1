"""Data-quality views over the landed sales history (raw, before cleaning).

Current state per sales key, conflicting item codes, supplier spellings,
exact repeats, restated keys, measure anomalies and late arrivals.

A sales key is (year, month, supplier trimmed and upper-cased, item code
trimmed); a NULL supplier is a key value of its own. All views aggregate in
one pass with map-side partial aggregation; lists are only built over
distinct values (never over rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, from_cents, rounded, zero_if_missing
from tillroll.functions.text import name_key, trimmed, trimmed_upper

c = F.col
MEASURES = ("retail_sales", "retail_transfers", "warehouse_sales")


def _keyed(history: DataFrame) -> DataFrame:
    """Rows with year, month and item code present, with the normalised key columns."""
    return history.filter(
        c("year").isNotNull() & c("month").isNotNull() & c("item_code").isNotNull()
    ).withColumns({"_supplier_key": trimmed_upper(c("supplier")), "_item_key": trimmed(c("item_code"))})


def _by_item(history: DataFrame) -> DataFrame:
    """``_keyed`` rows dealt out by item code, so that grouping them by sales key or by item takes no further shuffle."""
    present = history.filter(c("year").isNotNull() & c("month").isNotNull() & c("item_code").isNotNull())
    return _keyed(present.repartition(trimmed(c("item_code"))))


def landed_figures(history: DataFrame) -> DataFrame:
    """Every landed version of the sales keys' measures, without texts: the key columns, measures and LOADED_AT."""
    return _keyed(history).select(
        c("year").alias("YEAR"), c("month").alias("MONTH"), c("_supplier_key").alias("SUPPLIER"), c("_item_key").alias("ITEM_CODE"),
        *[zero_if_missing(c(m)).alias(m.upper()) for m in MEASURES], c("loaded_at").alias("LOADED_AT"))


def figure_order() -> Column:
    """A landed version of a sales key with its measures; the greatest is the key's current one."""
    return F.struct("LOADED_AT", (c("RETAIL_SALES") + c("WAREHOUSE_SALES")).alias("total"), *[m.upper() for m in MEASURES])


def current_figures(history: DataFrame) -> DataFrame:
    """The keys and measures of ``history_current_view``, for jobs that need no texts."""
    keys = ("YEAR", "MONTH", "SUPPLIER", "ITEM_CODE")
    latest = landed_figures(history).repartition("ITEM_CODE").groupBy(*keys).agg(F.max(figure_order()).alias("v"))
    return latest.select(*keys, *[c(f"v.{m.upper()}").alias(m.upper()) for m in MEASURES])


def history_current_view(history: DataFrame) -> DataFrame:
    """One row per sales key holding its latest landed version.

    The latest loaded_at wins; among distinct rows landed at that instant the
    greater total (retail + warehouse), then retail sales, then transfers.
    VERSIONS counts the distinct rows seen for the key. Sales keys seldom
    repeat, so rows are shuffled once as they are, and not grouped before.
    """
    filled = {m: zero_if_missing(c(m)) + 0.0 for m in MEASURES}  # adding 0.0 turns -0.0 into 0.0
    # Holds every column besides year and month, so that distinct versions are distinct rows.
    version = F.struct(
        c("loaded_at"),
        (filled["retail_sales"] + filled["warehouse_sales"]).alias("total"),
        *[filled[m].alias(m) for m in MEASURES],
        c("item_description"),
        c("item_type"),
        c("supplier"),
        c("item_code"),
        c("source_file"),
        *[c(m).alias(f"landed_{m}") for m in MEASURES],
    )
    rows = _by_item(history).select("year", "month", "_supplier_key", "_item_key", version.alias("_version"))
    # One sort serves both: a key's last row is its latest version, and its dense rank counts the distinct ones.
    order = Window.partitionBy("year", "month", "_supplier_key", "_item_key").orderBy("_version")
    latest = (
        rows.withColumns({"VERSIONS": F.dense_rank().over(order).cast("long"), "_later": F.lead(F.lit(True)).over(order)})
        .filter(c("_later").isNull())
        .withColumnRenamed("_version", "v")
    )
    return latest.select(
        c("year").alias("YEAR"),
        c("month").alias("MONTH"),
        c("_supplier_key").alias("SUPPLIER"),
        c("_item_key").alias("ITEM_CODE"),
        c("v.item_description").alias("ITEM_DESCRIPTION"),
        c("v.item_type").alias("ITEM_TYPE"),
        c("v.retail_sales").alias("RETAIL_SALES"),
        c("v.retail_transfers").alias("RETAIL_TRANSFERS"),
        c("v.warehouse_sales").alias("WAREHOUSE_SALES"),
        c("v.loaded_at").alias("LOADED_AT"),
        "VERSIONS",
    )


def item_code_conflicts(history: DataFrame) -> DataFrame:
    """Item codes with several descriptions, types or suppliers, raw and normalised."""
    fields = {"Descriptions": "item_description", "Types": "item_type", "Suppliers": "supplier"}
    # Collapse rows to distinct text combinations first: the normalising regexes
    # and the distinct counts then run on combinations, not on every row.
    combos = (
        history.filter(c("item_code").isNotNull())
        .groupBy("item_code", *fields.values())
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        combos.groupBy("item_code")
        .agg(
            F.sum("_rows").alias("Rows"),
            *[F.count_distinct(col).alias(name) for name, col in fields.items()],
            *[F.count_distinct(name_key(c(col))).alias(f"{name}_Normalized") for name, col in fields.items()],
        )
        .filter((c("Descriptions") > 1) | (c("Types") > 1) | (c("Suppliers") > 1))
    )


def supplier_name_variants(history: DataFrame) -> DataFrame:
    """Stored supplier spellings grouped by their case- and space-insensitive key."""
    spellings = (
        history.filter(c("supplier").isNotNull())
        .groupBy("supplier")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("NAME_KEY", name_key(c("supplier")))
    )
    return spellings.groupBy("NAME_KEY").agg(
        F.array_sort(F.collect_list("supplier")).alias("Variants"),
        F.count(F.lit(1)).alias("Variant_Count"),
        F.sum("_rows").alias("Rows"),
    )


def exact_duplicate_rows(history: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL = NULL, NaN = NaN) occurring more than once.

    Only rows whose hash occurs more than once are grouped whole, so that tasks
    hold hashes instead of rows.
    """
    hashed = history.withColumn("_hash", F.xxhash64(*history.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_hash")
    return hashed.join(repeated, "_hash", "left_semi").groupBy(*history.columns).agg(
        F.count(F.lit(1)).alias("Copies")).filter(c("Copies") > 1)


def restated_keys(history: DataFrame) -> DataFrame:
    """Sales keys landed with at least two different measure triples."""
    filled = {m: zero_if_missing(c(m)) for m in MEASURES}
    total = filled["retail_sales"] + filled["warehouse_sales"]
    return (
        _keyed(history)
        .groupBy("year", "month", "_supplier_key", "_item_key")
        .agg(
            F.count_distinct(*filled.values()).alias("Versions"),
            F.min("loaded_at").alias("First_Loaded_At"),
            F.max("loaded_at").alias("Last_Loaded_At"),
            F.min(total).alias("Min_Total"),
            F.max(total).alias("Max_Total"),
        )
        .filter(c("Versions") >= 2)
        .select(
            "year", "month", c("_supplier_key").alias("supplier_key"), c("_item_key").alias("item_code_key"),
            "Versions", "First_Loaded_At", "Last_Loaded_At", "Min_Total", "Max_Total",
        )
    )


def restatement_rate_by_supplier(history: DataFrame) -> DataFrame:
    """Per supplier key: its sales keys, those restated with other measures, and the money this moved.

    A key's first and current totals are those of its earliest and latest landing;
    among rows that landed at one instant the greatest total counts.
    """
    filled = {m: zero_if_missing(c(m)) for m in MEASURES}
    total = cents(filled["retail_sales"]) + cents(filled["warehouse_sales"])
    at = F.unix_micros("loaded_at")
    keys = _keyed(history).withColumn("_total", total).groupBy("year", "month", "_supplier_key", "_item_key").agg(
        F.count_distinct(*filled.values()).alias("versions"),
        F.max(F.struct((-at).alias("at"), c("_total").alias("total")))["total"].alias("first"),
        F.max(F.struct(at.alias("at"), c("_total").alias("total")))["total"].alias("current"))
    change, restated = c("current") - c("first"), F.count_if(c("versions") > 1)
    return keys.groupBy(c("_supplier_key").alias("SUPPLIER_KEY")).agg(
        F.count(F.lit(1)).alias("Keys"), restated.alias("Restated_Keys"), (100 * restated / F.count(F.lit(1))).alias("Restated_Percent"),
        rounded(from_cents(F.sum(change))).alias("Net_Change"), rounded(from_cents(F.sum(F.abs(change)))).alias("Absolute_Change"))


def measure_anomaly_counts(history: DataFrame) -> DataFrame:
    """Per measure and year: rows, NULLs, NaNs, negatives and zeros (one scan, then unpivot)."""
    def counts(m: str) -> list[Column]:
        v = c(m)
        return [
            F.count_if(v.isNull()).alias(f"{m}__n"),
            F.count_if(F.isnan(v)).alias(f"{m}__nan"),
            F.count_if((v < 0) & ~F.isnan(v)).alias(f"{m}__neg"),
            F.count_if(v == 0).alias(f"{m}__zero"),
        ]

    per_year = history.groupBy("year").agg(
        F.count(F.lit(1)).alias("_rows"), *[x for m in MEASURES for x in counts(m)]
    )
    entries = [
        F.struct(
            F.lit(m).alias("MEASURE"),
            c("year").alias("year"),
            c("_rows").alias("Rows"),
            c(f"{m}__n").alias("Nulls"),
            c(f"{m}__nan").alias("NaNs"),
            c(f"{m}__neg").alias("Negatives"),
            c(f"{m}__zero").alias("Zeros"),
        )
        for m in MEASURES
    ]
    return per_year.select(F.inline(F.array(*entries)))


def month_end(year: Column, month: Column) -> Column:
    """First instant (UTC) of the month after (year, month)."""
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    return F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def delay_micros(loaded_at: Column, year: Column, month: Column) -> Column:
    """Microseconds from the month's end to the landing time."""
    return F.unix_micros(loaded_at) - F.unix_micros(month_end(year, month))


DAY_MICROS = 86_400_000_000


def late_arrivals_by_month(history: DataFrame, lateness_days: int = 45) -> DataFrame:
    """Per sales month: rows, rows landed at least ``lateness_days`` after month end, worst delay."""
    delay = delay_micros(c("loaded_at"), c("year"), c("month"))
    return (
        history.filter(c("year").isNotNull() & c("month").between(1, 12))
        .withColumn("_delay", delay)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count_if(c("_delay") >= lateness_days * DAY_MICROS).alias("Late_Rows"),
            F.max("_delay").alias("_max"),
        )
        .select(
            "year",
            "month",
            "Rows",
            "Late_Rows",
            F.round(c("Late_Rows") * 100.0 / c("Rows"), 2).alias("Late_Percent"),
            F.floor(c("_max") / DAY_MICROS).cast("long").alias("Max_Delay_Days"),
        )
    )


def restatement_impact_by_month(history: DataFrame) -> DataFrame:
    """Per sales month: totals as first landed against the current totals after restatements.

    Per sales key the first version is the earliest landed row (smallest total
    on ties) and the current one follows ``history_current_view``. Totals are
    retail + warehouse with NULL or NaN as 0, summed exactly per month.
    """
    from tillroll.functions.money import money_sum, rounded

    filled = {m: zero_if_missing(c(m)) for m in MEASURES}
    total = filled["retail_sales"] + filled["warehouse_sales"]
    rows = _by_item(history).withColumn("_total", total)
    triple = F.struct(*[filled[m].alias(m) for m in MEASURES])
    per_key = rows.groupBy("year", "month", "_supplier_key", "_item_key").agg(
        F.min(F.struct(c("loaded_at"), c("_total"), triple.alias("v"))).alias("_first"),
        F.max(F.struct(
            c("loaded_at"), c("_total"), filled["retail_sales"].alias("r"), filled["retail_transfers"].alias("t"),
            triple.alias("v"),
        )).alias("_current"),
    )
    return per_key.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("Keys"),
        F.count_if(c("_first.v") != c("_current.v")).alias("Restated_Keys"),
        money_sum(c("_first._total")).alias("_first_total"),
        money_sum(c("_current._total")).alias("_current_total"),
    ).select(
        "year", "month", "Keys", "Restated_Keys",
        rounded(c("_first_total")).alias("First_Total"),
        rounded(c("_current_total")).alias("Current_Total"),
        rounded(c("_current_total") - c("_first_total")).alias("Change"),
    )


def late_arrival_by_supplier(history: DataFrame, lateness_days: int = 45) -> DataFrame:
    """Per supplier (case- and space-insensitive key) and sales month: rows and rows landed late.

    Same lateness rule as ``late_arrivals_by_month``; ranks data senders by
    how often their rows arrive late.
    """
    delay = delay_micros(c("loaded_at"), c("year"), c("month"))
    return (
        history.filter(c("year").isNotNull() & c("month").between(1, 12) & c("supplier").isNotNull())
        .withColumn("SUPPLIER_KEY", name_key(c("supplier")))
        .groupBy("SUPPLIER_KEY", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count_if(delay >= lateness_days * DAY_MICROS).alias("Late_Rows"),
        )
        .withColumn("Late_Percent", F.round(c("Late_Rows") * 100.0 / c("Rows"), 2))
    )


# DuckDB statements over the view ``sales_history`` (test oracles).
_KEYED_SQL = """SELECT *, upper(trim(supplier, ' \t\n\r\f' || chr(11))) AS sk, trim(item_code, ' \t\n\r\f' || chr(11)) AS ik
FROM sales_history WHERE year IS NOT NULL AND month IS NOT NULL AND item_code IS NOT NULL"""


def _fill(m: str) -> str:
    return f"(CASE WHEN {m} IS NULL OR isnan({m}) THEN 0.0 ELSE {m} END)"


def _nkey(x: str) -> str:
    return f"upper(trim(regexp_replace({x}, '\\s+', ' ', 'g'), ' '))"


HISTORY_CURRENT_VIEW_SQL = f"""
SELECT year AS YEAR, month AS MONTH, sk AS SUPPLIER, ik AS ITEM_CODE, item_description AS ITEM_DESCRIPTION,
       item_type AS ITEM_TYPE, {_fill('retail_sales')} AS RETAIL_SALES, {_fill('retail_transfers')} AS RETAIL_TRANSFERS,
       {_fill('warehouse_sales')} AS WAREHOUSE_SALES, timezone('UTC', loaded_at) AS LOADED_AT, VERSIONS
FROM (SELECT *, count(*) OVER (PARTITION BY year, month, sk, ik) AS VERSIONS,
             row_number() OVER (PARTITION BY year, month, sk, ik ORDER BY loaded_at DESC,
                 {_fill('retail_sales')} + {_fill('warehouse_sales')} DESC, {_fill('retail_sales')} DESC,
                 {_fill('retail_transfers')} DESC, {_fill('warehouse_sales')} DESC,
                 item_description DESC NULLS LAST, item_type DESC NULLS LAST, supplier DESC NULLS LAST,
                 item_code DESC, source_file DESC) AS rn
      FROM (SELECT DISTINCT * FROM ({_KEYED_SQL}) AS k) AS d) AS r
WHERE rn = 1"""

ITEM_CODE_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT item_code, count(*) AS "Rows", count(DISTINCT item_description) AS Descriptions,
         count(DISTINCT item_type) AS Types, count(DISTINCT supplier) AS Suppliers,
         count(DISTINCT {_nkey('item_description')}) AS Descriptions_Normalized,
         count(DISTINCT {_nkey('item_type')}) AS Types_Normalized,
         count(DISTINCT {_nkey('supplier')}) AS Suppliers_Normalized
  FROM sales_history WHERE item_code IS NOT NULL GROUP BY item_code) AS g
WHERE Descriptions > 1 OR Types > 1 OR Suppliers > 1"""

SUPPLIER_NAME_VARIANTS_SQL = f"""
SELECT {_nkey('supplier')} AS NAME_KEY, list_sort(list(DISTINCT supplier)) AS Variants,
       count(DISTINCT supplier) AS Variant_Count, count(*) AS "Rows"
FROM sales_history WHERE supplier IS NOT NULL GROUP BY NAME_KEY"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT year, month, supplier, item_code, item_description, item_type, retail_sales, retail_transfers,
       warehouse_sales, timezone('UTC', loaded_at) AS loaded_at, source_file, count(*) AS Copies
FROM sales_history
GROUP BY ALL HAVING count(*) > 1"""

RESTATED_KEYS_SQL = f"""
SELECT year, month, sk AS supplier_key, ik AS item_code_key,
       count(DISTINCT ({_fill('retail_sales')}, {_fill('retail_transfers')}, {_fill('warehouse_sales')})) AS Versions,
       timezone('UTC', min(loaded_at)) AS First_Loaded_At, timezone('UTC', max(loaded_at)) AS Last_Loaded_At,
       min({_fill('retail_sales')} + {_fill('warehouse_sales')}) AS Min_Total,
       max({_fill('retail_sales')} + {_fill('warehouse_sales')}) AS Max_Total
FROM ({_KEYED_SQL}) AS k GROUP BY year, month, sk, ik HAVING Versions >= 2"""

MEASURE_ANOMALY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS MEASURE, year, count(*) AS "Rows", count(*) FILTER (WHERE {m} IS NULL) AS Nulls,
       count(*) FILTER (WHERE isnan({m})) AS NaNs, count(*) FILTER (WHERE {m} < 0 AND NOT isnan({m})) AS Negatives,
       count(*) FILTER (WHERE {m} = 0) AS Zeros
FROM sales_history GROUP BY year"""
    for m in MEASURES
)

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT year, month, count(*) AS "Rows",
       count(*) FILTER (WHERE d >= 45 * 86400000000) AS Late_Rows,
       round(count(*) FILTER (WHERE d >= 45 * 86400000000) * 100.0 / count(*), 2) AS Late_Percent,
       CAST(floor(max(d) / 86400000000) AS BIGINT) AS Max_Delay_Days
FROM (SELECT year, month,
             epoch_us(loaded_at) - epoch_us(make_timestamptz(CAST(year + (month = 12)::INT AS BIGINT),
                 CAST(CASE WHEN month = 12 THEN 1 ELSE month + 1 END AS BIGINT), 1, 0, 0, 0, 'UTC')) AS d
      FROM sales_history WHERE year IS NOT NULL AND month BETWEEN 1 AND 12) AS t
GROUP BY year, month"""
