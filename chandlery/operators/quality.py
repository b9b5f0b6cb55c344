"""Data-quality audits over whole tables.

Every audit is one aggregation pass per table (all counters of a table share
one scan), stacked into a long report with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import code_value


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orders_profile(raw_orders: DataFrame) -> DataFrame:
    """Size, placement range, order value range and mean, negatives and nulls of the raw export."""
    null_cells = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in raw_orders.columns])
    return raw_orders.agg(
        F.count("*").alias("row_count"),
        F.lit(len(raw_orders.columns)).cast("int").alias("column_count"),
        F.min("placed_at").alias("first_placed_at"), F.max("placed_at").alias("last_placed_at"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"),
        F.avg(F.col("total").cast("double")).alias("mean_total"),
        F.count_if(F.col("total") < 0).alias("negative_totals"),
        F.count_if(F.col("total").isNull()).alias("null_totals"),
        null_cells.alias("null_cells"))


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and fraction for every column of every table (one scan per table)."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                          for i, c in enumerate(df.columns)])
        frames.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                    F.inline(pairs)))
    return (_stack(frames)
            .select("table_name", "column_name", "row_count", "null_count",
                    F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count"))
                    .alias("null_fraction")))


def table_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows and distinct non-null first-column values per table, plus a total row."""
    per = _stack([df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                         F.count_distinct(F.col(df.columns[0])).alias("distinct_keys"))
                  for name, df in tables.items()])
    total = per.agg(F.lit("total").alias("table_name"), F.sum("row_count").cast("bigint").alias("row_count"),
                    F.sum("distinct_keys").cast("bigint").alias("distinct_keys"))
    return per.unionByName(total)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows repeated verbatim per table: row count, distinct rows, repeats and repeated groups.

    Grouping on all columns treats nulls as equal, as intended; map-side
    partial aggregation collapses repeats before the shuffle.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        frames.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).alias("repeated_groups")))
    return (_stack(frames)
            .select("table_name", "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_groups"))


def orphan_references(references: list[tuple[str, DataFrame, str, str, DataFrame]]) -> DataFrame:
    """Count child rows and values whose reference matches no parent id.

    ``references`` holds (child_table, child_df, child_column, parent_table,
    parent_df). Child values are first reduced to (value, rows) with partial
    aggregation, then anti-joined with the parent's distinct ids.
    """
    frames = []
    for child_name, child, column, parent_name, parent in references:
        values = (child.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("v")).agg(F.count("*").alias("rows")))
        ids = parent.select(F.col("id").alias("v")).where(F.col("v").isNotNull()).distinct()
        orphans = values.join(ids, "v", "left_anti")
        all_rows = values.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("child_rows"))
        orphan_stats = orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                                   F.count("*").alias("orphan_values"))
        frames.append(all_rows.select(
            F.lit(child_name).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent_name).alias("parent_table"), "child_rows",
            orphan_stats.select("orphan_rows").scalar().alias("orphan_rows"),
            orphan_stats.select("orphan_values").scalar().alias("orphan_values")))
    return _stack(frames)


def table_constraints(tables: dict[str, DataFrame], nullable: dict[str, set[str]],
                      long_text: dict[str, set[str]], max_length: int = 255) -> DataFrame:
    """Violations of a declared schema: required columns null, short text too long, duplicate keys.

    The first column of each table is its key. ``duplicate_key`` counts rows
    beyond the first per non-null key value, exact repeats included.
    """
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        checks = []
        for c, dtype in df.dtypes:
            if c not in nullable.get(name, set()):
                checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
            if dtype == "string" and c not in long_text.get(name, set()):
                checks.append((c, "length", F.count_if(F.length(c) > max_length)))
        checks.append((key, "duplicate_key", F.count(key) - F.count_distinct(key)))
        row = df.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(checks)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                                   F.col(f"_v{i}").cast("bigint").alias("violations"))
                          for i, (c, rule, _) in enumerate(checks)])
        frames.append(row.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _stack(frames).where(F.col("violations") > 0)


def categorical_value_audit(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Raw spellings of coded columns, with row counts and their normalised form."""
    frames = [df.groupBy(F.col(c).alias("raw_value")).agg(F.count("*").alias("row_count"))
              .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_value",
                      code_value("raw_value").alias("normalized"), "row_count")
              for t, df, c in columns]
    return _stack(frames)


def duplicate_product_names(products: DataFrame, variants: DataFrame, lines: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Products whose exact name is shared by other ids, with each id's sales and sale dates."""
    named = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    shared = (named.withColumn("ids_with_name", F.count("*").over(Window.partitionBy("product_name")))
              .where(F.col("ids_with_name") > 1))
    sales = (lines.select("order_id", "product_variant_id", "quantity")
             .join(variants.select(F.col("id").alias("product_variant_id"), "product_id"), "product_variant_id")
             .join(orders.select(F.col("id").alias("order_id"), "placed_at"), "order_id")
             .groupBy("product_id")
             .agg(F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                  F.min("placed_at").alias("first_sale"), F.max("placed_at").alias("last_sale")))
    return (shared.join(sales, "product_id", "left")
            .select("product_name", "product_id", F.col("ids_with_name").cast("bigint"),
                    F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
                    F.coalesce("units", F.lit(0).cast("bigint")).alias("units"), "first_sale", "last_sale"))
