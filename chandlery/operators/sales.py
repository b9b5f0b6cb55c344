"""Sold lines and the customer analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import code_value, div_round_half_away, month_start


def product_dimension(variants: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Variant -> product -> category, one row per variant whose product and category exist.

    The three catalogue tables are small and fixed in size; Spark broadcasts
    them by their measured size (and falls back to a shuffle join beyond it).
    """
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "category_id")
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return v.join(p, "product_id").join(c, "category_id")


def sales_lines(orders: DataFrame, lines: DataFrame, variants: DataFrame, products: DataFrame,
                categories: DataFrame) -> DataFrame:
    """One wide row per sold line whose current order, variant, product and category exist.

    ``orders`` are current orders and ``lines`` order lines with repeats removed.
    The catalogue chain is joined first (broadcast), then the order join
    shuffles lines and orders once on the order id.
    """
    dim = product_dimension(variants, products, categories)
    o = orders.select(F.col("id").alias("order_id"), "customer_id",
                      code_value("channel").alias("channel"), "status", "placed_at")
    ln = lines.select(F.col("id").alias("line_id"), "order_id", "product_variant_id", "quantity",
                      "unit_price", "line_total")
    return (ln.join(dim, "product_variant_id").join(o, "order_id")
            .select("line_id", "order_id", "customer_id", "channel", "status", "placed_at",
                    "product_variant_id", "product_id", "product_name", "category_id",
                    "category_name", "quantity", "unit_price", "line_total"))


def customer_metrics(orders: DataFrame, sold: DataFrame) -> DataFrame:
    """Revenue, order count, average ticket and category breadth per customer.

    Revenue and frequency come from the orders alone (summing totals after the
    line join would count an order once per line); orders without lines still
    count. Customers without any sold line are left out by the inner join.
    """
    spend = orders.groupBy("customer_id").agg(
        F.sum("total").cast("decimal(38,4)").alias("revenue"),
        F.count("*").alias("frequency"))
    breadth = sold.groupBy("customer_id").agg(
        F.count_distinct("category_id").alias("category_diversity"))
    return (spend.join(breadth, "customer_id")
            .select("customer_id", "revenue", "frequency",
                    div_round_half_away("revenue", "frequency").alias("avg_ticket"),
                    "category_diversity"))


def loyal_customers(metrics: DataFrame, min_categories: int = 13, k: int = 10) -> DataFrame:
    """The k highest rounded average tickets among customers buying from enough categories.

    The breadth filter runs before the limit; the top-k is a bounded
    per-partition selection followed by one merge of k rows per partition.
    """
    top = (metrics.where(F.col("category_diversity") >= min_categories)
           .orderBy(F.desc("avg_ticket"), F.asc("customer_id")).limit(k))
    w = Window.orderBy(F.desc("avg_ticket"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "revenue",
                      "frequency", "avg_ticket", "category_diversity")


def cohort_top_categories(cohort: DataFrame, sold: DataFrame, k: int = 1) -> DataFrame:
    """Categories where a customer cohort bought the most units, top k by units then id.

    The cohort is a top-k list, so it is broadcast into a semi join.
    """
    ids = F.broadcast(cohort.select("customer_id"))
    units = (sold.join(ids, "customer_id", "left_semi")
             .groupBy("category_id", "category_name")
             .agg(F.sum("quantity").cast("bigint").alias("units")))
    top = units.orderBy(F.desc("units"), F.asc("category_id")).limit(k)
    w = Window.orderBy(F.desc("units"), F.asc("category_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category_id",
                      "category_name", "units")


def sales_kpis(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Headline figures as one row; the three tables feed uncorrelated scalar subqueries."""
    n_customers = customers.agg(F.count_distinct("id")).scalar()
    n_products = products.agg(F.count("*")).scalar()
    head = orders.agg(F.count("*").alias("orders"),
                      F.count_distinct("customer_id").alias("buying_customers"),
                      F.sum("total").cast("decimal(38,4)").alias("revenue"))
    return head.select("orders", n_customers.cast("bigint").alias("customers"),
                       "buying_customers", n_products.cast("bigint").alias("products"),
                       F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
                       div_round_half_away("revenue", "orders").alias("avg_ticket"))


def channel_ticket_by_month(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average ticket per month and normalised channel."""
    return (orders.groupBy(month_start("placed_at").alias("month"), code_value("channel").alias("channel"))
            .agg(F.count("*").alias("orders"), F.sum("total").cast("decimal(38,4)").alias("revenue"))
            .withColumn("avg_ticket", div_round_half_away("revenue", "orders")))


def category_sales_by_month(sold: DataFrame) -> DataFrame:
    """Orders, lines, units and line revenue per month and category."""
    return (sold.groupBy(month_start("placed_at").alias("month"), "category_id", "category_name")
            .agg(F.count_distinct("order_id").alias("orders"), F.count("*").alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("line_total").cast("decimal(38,4)").alias("line_revenue")))


def customer_acquisition_by_month(orders: DataFrame) -> DataFrame:
    """Active, new and returning customers per month, plus orders and revenue.

    Orders are first reduced per customer and month (partially aggregated on
    the map side, so the walk-in customer's many orders never meet in one
    task), then each customer's first month is found with a window over at
    most one row per month of that customer.
    """
    per = (orders.groupBy("customer_id", month_start("placed_at").alias("month"))
           .agg(F.count("*").alias("n"), F.sum("total").alias("rev")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return (per.withColumn("is_new", F.col("month") == first)
            .groupBy("month")
            .agg(F.count("*").alias("active_customers"),
                 F.count_if("is_new").alias("new_customers"),
                 F.sum("n").alias("orders"),
                 F.sum("rev").cast("decimal(38,4)").alias("revenue"))
            .select("month", "active_customers", "new_customers",
                    (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
                    "orders", "revenue"))


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each month since, and for how much.

    Every cohort has a row for each month through the last one with any order, also if nobody returned. Orders
    are reduced per customer and month first, so a customer with very many orders stays small.
    """
    per = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_start("placed_at").alias("month"))
           .agg(F.sum("total").alias("rev")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = (per.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
              .agg(F.count("*").alias("active_customers"), F.sum("rev").alias("revenue")))
    last = per.agg(F.max("month")).scalar()
    grid = (active.where(F.col("month") == F.col("cohort_month"))
            .select("cohort_month", F.col("active_customers").alias("cohort_customers"), last.alias("last"))
            .select("cohort_month", "cohort_customers",
                    F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    active_customers = F.coalesce("active_customers", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_customers",
        active_customers.alias("active_customers"), (active_customers / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"))


def salesperson_performance(orders: DataFrame) -> DataFrame:
    """Orders, revenue, ticket, customers and store share per salesperson and year."""
    return (orders.where(F.col("salesperson_id").isNotNull())
            .groupBy("salesperson_id", F.year("placed_at").alias("year"))
            .agg(F.count("*").alias("orders"), F.sum("total").cast("decimal(38,4)").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_if(code_value("channel") == "pos").alias("store_orders"))
            .select("salesperson_id", "year", "orders", "revenue",
                    div_round_half_away("revenue", "orders").alias("avg_ticket"), "customers",
                    (F.col("store_orders") / F.col("orders")).alias("store_share")))


def tax_by_month(sold: DataFrame, lines: DataFrame) -> DataFrame:
    """Taxable value and implied ICMS and IPI per month, exact on decimals."""
    rates = lines.select(F.col("id").alias("line_id"), "icms_rate", "ipi_rate")
    return (sold.select("line_id", "placed_at", "line_total").join(rates, "line_id")
            .groupBy(month_start("placed_at").alias("month"))
            .agg(F.sum("line_total").cast("decimal(38,4)").alias("taxable"),
                 F.sum(F.col("line_total") * F.col("icms_rate")).cast("decimal(38,8)").alias("icms"),
                 F.sum(F.col("line_total") * F.col("ipi_rate")).cast("decimal(38,8)").alias("ipi")))


def top_selling_variants(sold: DataFrame, k: int = 20) -> DataFrame:
    """The k variants with most units, with their share of all units."""
    all_units = sold.agg(F.sum("quantity")).scalar()
    per = (sold.groupBy("product_variant_id", "product_name")
           .agg(F.sum("quantity").cast("bigint").alias("units"), F.count("*").alias("lines")))
    top = per.orderBy(F.desc("units"), F.asc("product_variant_id")).limit(k)
    w = Window.orderBy(F.desc("units"), F.asc("product_variant_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_variant_id",
                      "product_name", "units", "lines",
                      (F.col("units") / all_units.cast("double")).alias("unit_share"))


def variant_gross_margin(sold: DataFrame, variants: DataFrame) -> DataFrame:
    """Revenue, cost at current cost price and gross margin per sold variant."""
    cost = variants.select(F.col("id").alias("product_variant_id"), "cost_price")
    per = (sold.groupBy("product_variant_id", "product_name")
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                F.sum("line_total").cast("decimal(38,4)").alias("revenue")))
    out = per.join(cost, "product_variant_id", "left").withColumn(
        "cost", (F.col("units").cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(38,4)"))
    out = out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))
    return out.select("product_variant_id", "product_name", "units", "revenue", "cost", "margin",
                      F.when(F.col("revenue") == 0, None)
                      .otherwise(F.col("margin").cast("double") / F.col("revenue").cast("double"))
                      .alias("margin_pct"))


def category_revenue_rollup(sold: DataFrame, categories: DataFrame) -> DataFrame:
    """Own and subtree units and revenue per category, rolled up a category tree of any depth.

    The tree may have any depth: (category, ancestor) pairs are joined with
    themselves, which doubles their reach each round; each round is checkpointed. A parent id that does not
    exist ends the path there (the category is a root); a cycle is an error.
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                             F.col("parent_category_id").alias("parent_id"))
    ids = cats.select(F.col("category_id").alias("pid"))
    # A parent that does not exist makes the category a root.
    links = (cats.join(ids, cats.parent_id == ids.pid, "left")
             .select("category_id", F.when(F.col("pid").isNotNull(), F.col("parent_id")).alias("parent_id")))
    # (descendant, ancestor, distance) pairs; a round doubles the distance that they reach.
    paths = (links.select(F.col("category_id").alias("desc"), F.col("category_id").alias("anc"), F.lit(0).alias("dist"))
             .union(links.where("parent_id is not null").select("category_id", "parent_id", F.lit(1)))).coalesce(1).checkpoint()
    reach, most = 1, links.select("category_id").distinct().count()
    while not paths.where(F.col("dist") == reach).isEmpty():
        if reach >= most:
            raise ValueError("the category tree has a cycle")
        far = paths.where(F.col("dist") == reach).select("desc", F.col("anc").alias("via"))
        on = paths.where("dist > 0").select(F.col("desc").alias("via"), "anc", (F.col("dist") + reach).alias("dist"))
        paths = paths.union(far.join(on, "via").select("desc", "anc", "dist")).coalesce(1).checkpoint()
        reach *= 2
    own = sold.groupBy("category_id").agg(F.sum("quantity").cast("bigint").alias("own_units"),
                                          F.sum("line_total").cast("decimal(38,4)").alias("own_revenue"))
    depth = paths.groupBy(F.col("desc").alias("category_id")).agg(
        F.max("dist").cast("int").alias("depth"),
        F.max_by("anc", "dist").alias("root_id"))
    zero_u = F.lit(0).cast("bigint")
    zero_r = F.lit(0).cast("decimal(38,4)")
    sub = (paths.join(own.withColumnRenamed("category_id", "desc"), "desc", "left")
           .groupBy(F.col("anc").alias("category_id"))
           .agg(F.sum("own_units").cast("bigint").alias("subtree_units"),
                F.sum("own_revenue").cast("decimal(38,4)").alias("subtree_revenue")))
    return (cats.join(depth, "category_id").join(own, "category_id", "left").join(sub, "category_id", "left")
            .select("category_id", "category_name", "depth", "root_id",
                    F.coalesce("own_units", zero_u).alias("own_units"),
                    F.coalesce("own_revenue", zero_r).alias("own_revenue"),
                    F.coalesce("subtree_units", zero_u).alias("subtree_units"),
                    F.coalesce("subtree_revenue", zero_r).alias("subtree_revenue")))
