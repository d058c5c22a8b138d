"""Analytics jobs over payments, retail lines, app events and baskets.

Every job keeps its heavy work inside Spark's native operators.  Skewed keys
(one customer holds a tenth of the transactions, one store many lines) are
either pre-aggregated before the join, so the hot key collapses to one row
by map-side partial aggregation, or salted by ``operators.joins``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partylake.operators.aggregates import MONEY, money, money_sum, top_tag_per_row
from partylake.operators.joins import multiway_nest as nest_frames
from partylake.operators.joins import multiway_outer, salted_join
from partylake.session import new_work_dir, table_dir
from partylake.sources.sinks import replace_table, stored
from partylake.sources.tables import read_table, table_path, tasks_for

#: Transactions that one task sorts for a file or aggregates; its memory follows their number, not the size of the table.
ROWS_PER_FILE, ROWS_PER_TASK = 1 << 20, 1 << 19


def _transactions(spark: SparkSession, base_dir: str, *cols: str, since: _dt.date | None = None) -> DataFrame:
    """Transactions with identical retries removed (copies share a transaction_id), from a date on if given."""
    tx = read_table(spark, base_dir, "transactions")
    tasks = tasks_for(tx, ROWS_PER_TASK)
    if cols:
        tx = tx.select(*cols)
    if since is not None:
        tx = tx.where(F.col("txn_date") >= F.lit(since))  # before the copies go, so that the scan skips older rows
    return tx.repartition(tasks, "transaction_id").dropDuplicates(["transaction_id"])


def _customers(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_profiles").select(*cols)


def transaction_customer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction row with its customer's name and country (repeats kept).

    The hot customer's rows are spread over several tasks by a salted join;
    the customer table is replicated only for hot keys.
    """
    tx = read_table(spark, base_dir, "transactions").select(
        "transaction_id", "customer_id", "amount", "currency", "txn_date").where(F.col("customer_id").isNotNull())
    customers = _customers(spark, base_dir, "customer_id", "name", "country")
    joined = salted_join(tx, customers, "customer_id", "inner")
    return joined.select("transaction_id", "customer_id", "amount", "currency", "txn_date", "name", "country")


def _per_customer(tx: DataFrame, extra_keys: list[str]) -> DataFrame:
    return tx.groupBy("customer_id", *extra_keys).agg(
        money_sum(F.col("amount")).alias("total_amount"),
        F.count("*").alias("transactions"),
        F.count("amount").alias("amounts"),
    )


def country_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount and distinct transactions per customer country.

    Sums per customer first (the hot customer becomes one row), joins the
    small per-customer result to the customers, then sums per country.
    """
    tx = _transactions(spark, base_dir, "transaction_id", "customer_id", "amount") \
        .where(F.col("customer_id").isNotNull())
    per_customer = _per_customer(tx, [])
    customers = _customers(spark, base_dir, "customer_id", "country")
    joined = per_customer.join(customers, "customer_id")
    return joined.groupBy("country").agg(
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.sum("transactions").cast("bigint").alias("transactions"))


def daily_country_summary(spark: SparkSession, base_dir: str, start_date: str = "2025-07-01") -> DataFrame:
    """Daily per-country transactions and totals from a start date, stored for repeated reads."""
    start = _dt.date.fromisoformat(start_date)
    tx = _transactions(spark, base_dir, "transaction_id", "customer_id", "amount", "txn_date", since=start) \
        .where(F.col("customer_id").isNotNull())
    per_customer_day = _per_customer(tx, ["txn_date"])
    customers = _customers(spark, base_dir, "customer_id", "country")
    summary = (per_customer_day.join(customers, "customer_id")
               .groupBy("txn_date", "country")
               .agg(F.sum("transactions").cast("bigint").alias("transactions"),
                    F.sum("total_amount").cast(MONEY).alias("total_amount")))
    return replace_table(summary, table_dir(spark, "daily_country_summary", base_dir))


def fine_grain_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable aggregates per (country, currency, txn_date): sum, count and a distinct-count sketch."""
    tx = _transactions(spark, base_dir, "transaction_id", "customer_id", "amount", "currency", "txn_date") \
        .where(F.col("customer_id").isNotNull())
    tasks = tasks_for(read_table(spark, base_dir, "transactions"), ROWS_PER_TASK)
    # Most customers pay once a day at most, so there are about as many sums as transactions.
    per_customer = tx.repartition(tasks, "customer_id", "currency", "txn_date").groupBy("customer_id", "currency", "txn_date").agg(
        money_sum(F.col("amount")).alias("total_amount"), F.count("amount").alias("amounts"))
    customers = _customers(spark, base_dir, "customer_id", "country")
    return (per_customer.repartition(tasks, "customer_id").join(customers, "customer_id")
            .groupBy("country", "currency", "txn_date")
            .agg(F.sum("total_amount").cast(MONEY).alias("total_amount"),
                 F.sum("amounts").cast("bigint").alias("amounts"),
                 F.hll_sketch_agg("customer_id", 14).alias("customer_sketch")))


def two_level_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coarse (country, currency) totals merged from the stored fine grain.

    Sums and counts add up and sketches union, so the average is the merged
    sum over the merged count (never an average of averages).
    """
    path = new_work_dir(spark, "two_level_rollup") + "/fine"
    fine_grain_rollup(spark, base_dir).write.mode("overwrite").parquet(path)
    fine = spark.read.parquet(path)
    coarse = fine.groupBy("country", "currency").agg(
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.sum("amounts").alias("amounts"),
        F.hll_union_agg("customer_sketch").alias("sketch"))
    return coarse.select(
        "country", "currency", "total_amount",
        F.when(F.col("amounts") > 0, F.col("total_amount").cast("double") / F.col("amounts")).alias("avg_amount"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_customers"))


def partitioned_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append each month of transactions as one batch into a year/month-partitioned table.

    Returns the stored rows per partition.  Each append only adds files under
    its own partition, so earlier months are never rewritten.
    """
    path = new_work_dir(spark, "partitioned_append")
    tx = read_table(spark, base_dir, "transactions")
    months = [r[0] for r in tx.select(F.trunc("txn_date", "month")).distinct().orderBy(1).collect()]
    for first in months:
        if first is None:
            append_partition(tx.where("txn_date IS NULL"), path, {"year": None, "month": None})
            continue
        following = (first + _dt.timedelta(days=31)).replace(day=1)
        # Plain bounds on the column let the scan skip the other months.
        batch = tx.where((F.col("txn_date") >= F.lit(first)) & (F.col("txn_date") < F.lit(following)))
        append_partition(batch, path, {"year": first.year, "month": first.month})
    stored = spark.read.parquet(path)
    return stored.groupBy("year", "month").agg(F.count("*").alias("rows")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "rows")


def append_partition(df: DataFrame, path: str, constants: dict[str, int | None]) -> None:
    """Add constant partition columns and append under ``path`` partitioned by them."""
    out = df
    for name, value in constants.items():
        out = out.withColumn(name, F.lit(value).cast("int"))
    out.write.mode("append").partitionBy(*constants.keys()).parquet(path)


def clustered_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite transactions range-ordered by date then customer, so filters skip files."""
    path = new_work_dir(spark, "clustered_write")
    tx = read_table(spark, base_dir, "transactions")
    # The last key lets files share the rows of a busy customer and day.
    write_clustered(tx, ["txn_date", "customer_id", "transaction_id"], path, partitions=tasks_for(tx, ROWS_PER_FILE))
    return spark.read.parquet(path)


def write_clustered(df: DataFrame, keys: list[str], path: str, partitions: int | None = None) -> None:
    """Range-partition on ``keys`` and sort within files, so each file covers a narrow key range.

    ``partitions`` is the number of output files (size it from the input, see
    ``sources.tables.tasks_for``); by default the session's shuffle
    partition count.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def external_table_query(spark: SparkSession, base_dir: str, table: str = "transactions_external") -> DataFrame:
    """Rows and totals per stored currency, reading the Parquet files in place."""
    location = table_path(base_dir, "transactions")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.sql(f"""
        SELECT currency, COUNT(*) AS rows, CAST(SUM(CAST(amount AS {MONEY})) AS {MONEY}) AS total_amount
        FROM {table} GROUP BY currency""")


def store_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each retail line with its store's total revenue of that day."""
    return with_daily_totals(read_table(spark, base_dir, "retail_lines").select("line_id", "store_id", "sale_date", "revenue"))


def with_daily_totals(lines: DataFrame, busy: float = 0.01) -> DataFrame:
    """``lines`` with ``daily_total``, the revenue of all lines of the same store and day.

    The totals are aggregated first (map-side partial sums) and joined back.
    Their counts tell which store-days hold more than the share ``busy`` of all
    lines; those are spread over several tasks of the join.
    """
    days = stored(lines.groupBy("store_id", "sale_date").agg(money_sum(F.col("revenue")).alias("daily_total"),
                                                             F.count("*").alias("n")), "store_days")
    total = days.agg(F.sum("n")).first()[0] or 0
    hot = days.where(F.col("n") > total * busy).select("store_id", "sale_date")
    return salted_join(lines, days.drop("n"), ["store_id", "sale_date"], share=busy, hot=hot).select(*lines.columns, "daily_total")


def store_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of each store's daily revenue, one weight per trading day."""
    lines = read_table(spark, base_dir, "retail_lines").select("store_id", "sale_date", "revenue")
    daily = lines.groupBy("store_id", "sale_date").agg(money_sum(F.col("revenue")).alias("daily_revenue"))
    w = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    mean = F.sum("daily_revenue").over(w).cast("double") / F.count("daily_revenue").over(w)
    return daily.select("store_id", "sale_date", "daily_revenue", mean.alias("moving_avg_7d"))


def store_product_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products ranked by total revenue within each store; ties share a rank, gaps follow."""
    lines = read_table(spark, base_dir, "retail_lines").select("store_id", "product_id", "revenue")
    totals = lines.groupBy("store_id", "product_id").agg(money_sum(F.col("revenue")).alias("total_revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("total_revenue").desc_nulls_last())
    return totals.select("store_id", "product_id", "total_revenue", F.rank().over(w).cast("int").alias("product_rank"))


def user_total_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total of the non-null purchase prices in each user's basket."""
    baskets = read_table(spark, base_dir, "purchase_baskets").where(F.size("purchases") > 0)
    prices = F.filter(F.transform("purchases", lambda p: money(p.getField("price"))), lambda x: x.isNotNull())
    total = F.aggregate(prices, F.lit(0).cast(MONEY), lambda acc, x: (acc + x).cast(MONEY))
    return baskets.select("user_id", "name", F.when(F.size(prices) > 0, total).cast(MONEY).alias("total_spent"))


def user_top_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most frequent purchase tag (ties to the greatest tag) and its count."""
    baskets = read_table(spark, base_dir, "purchase_baskets").select("user_id", "purchases")
    tags = F.flatten(F.transform(F.coalesce(F.col("purchases"), F.array()),
                                 lambda p: F.coalesce(p.getField("tags"), F.array().cast("array<string>"))))
    top = baskets.select("user_id", top_tag_per_row(tags).alias("t")).where(F.col("t").isNotNull())
    return top.select("user_id", "t.top_tag", "t.tag_count")


def address_book_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per address-book entry with the address struct expanded."""
    customers = _customers(spark, base_dir, "customer_id", "address_book")
    rows = customers.select("customer_id", F.explode("address_book").alias("address_kind", "a"))
    return rows.select("customer_id", "address_kind", *[F.col(f"a.{c}").alias(c) for c in
                                                        ["street", "city", "state", "zip"]])


def _typed(v, path: str, types: str, target: str):
    """A JSON field as ``target`` only when its JSON type matches ``types`` (a regex); else null."""
    field = F.expr(f"variant_get({v}, '{path}')")
    kind = F.schema_of_variant(field)
    return F.when(kind.rlike(types), F.expr(f"try_variant_get({v}, '{path}', '{target}')"))


def json_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed columns from the semi-structured JSON properties of app events."""
    events = read_table(spark, base_dir, "user_events").select(
        "event_id", "arrival_ts", F.expr("try_parse_json(props)").alias("v"))
    text, number, integer = "^STRING$", r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$", \
        "^(TINYINT|SMALLINT|INT|BIGINT)$"
    return events.select(
        "event_id", "arrival_ts",
        _typed("v", "$.device", text, "string").alias("device"),
        _typed("v", "$.session_id", text, "string").alias("session_id"),
        _typed("v", "$.page", text, "string").alias("page"),
        _typed("v", "$.query", text, "string").alias("query"),
        _typed("v", "$.amount", number, "double").alias("amount"),
        _typed("v", "$.results", integer, "bigint").alias("results"),
        _typed("v", "$.items", r"^ARRAY<(STRING|VOID)>$", "array<string>").alias("items"),
        _typed("v", "$.geo.country", text, "string").alias("geo_country"),
        _typed("v", "$.geo.city", text, "string").alias("geo_city"),
    )


#: What may be known of a customer outside the team that serves them.
SHARED_CUSTOMER_COLUMNS = ("customer_id", "name", "first_name", "last_name", "country", "created_at", "address",
                           "past_addresses", "address_book")


def restricted_customer_view(spark: SparkSession, base_dir: str, view: str = "customer_profiles_shared") -> DataFrame:
    """Customers without personal contact details, as a catalog view that other sessions can query.

    Only the listed columns are shared, so a column added to the customers
    later stays private until someone lists it.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(SHARED_CUSTOMER_COLUMNS)} "
              f"FROM parquet.`{table_path(base_dir, 'customer_profiles')}`")
    return spark.table(view)


def _event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, "user_events").select("user_id", "event_id") \
        .where(F.col("user_id").isNotNull())
    return events.groupBy("user_id").agg(F.countDistinct("event_id").alias("events"))


def multiway_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, basket sizes and event counts fully outer-joined on one merged id."""
    customers = _customers(spark, base_dir, "customer_id", "name", "country").withColumnRenamed("customer_id", "id")
    baskets = read_table(spark, base_dir, "purchase_baskets").select(
        F.col("user_id").alias("id"), F.size("purchases").alias("basket_size"))
    baskets = baskets.select("id", F.when(F.col("basket_size") >= 0, F.col("basket_size")).cast("int")
                             .alias("basket_size"))
    events = _event_counts(spark, base_dir).withColumnRenamed("user_id", "id")
    return multiway_outer([customers, baskets, events], "id").select("id", "name", "country", "basket_size", "events")


def multiway_nest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baskets and event summaries left-joined onto customers, flat and as structs."""
    customers = _customers(spark, base_dir, "customer_id", "country")
    baskets = read_table(spark, base_dir, "purchase_baskets").select("user_id", "name")
    events = _event_counts(spark, base_dir)
    return nest_frames(customers, "customer_id", {
        "purchase_baskets": (baskets, "user_id"),
        "events": (events, "user_id"),
    })
