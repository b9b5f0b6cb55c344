"""Which things are bought together: frequent sets and the rules they give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_rules(lines: DataFrame, basket: str, item: str, min_support: float = 0.01) -> DataFrame:
    """Every frequent set of two or more items, once with each item as the consequent of the others.

    A basket is the set of distinct items on its lines. A set is frequent if at least ``min_support`` of all baskets
    contain it; sets may have any size, and no least confidence applies. ``antecedent`` lists items in
    ascending order, joined by commas. The sets are found by parallel FP-growth; what follows joins
    frequent sets only.
    """
    baskets = lines.groupBy(basket).agg(F.collect_set(item).alias("items"))
    # A little less support than asked for, as the threshold is rounded up to a whole number of baskets.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=0.0).fit(baskets)
    total = baskets.agg(F.count("*")).scalar()
    sets = (model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
            .withColumn("support", F.col("baskets") / total).where(F.col("support") >= min_support))
    rules = sets.where(F.size("items") > 1).select("*", F.explode("items").alias("consequent")).withColumn(
        "others", F.array_remove("items", F.col("consequent")))
    known = sets.select(F.col("items").alias("others"), F.col("baskets").alias("with_others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("alone"))
    confidence = F.col("baskets") / F.col("with_others")
    return rules.join(known, "others").join(alone, "consequent").select(
        F.array_join(F.transform("others", lambda i: i.cast("string")), ",").alias("antecedent"), "consequent", "baskets", "support",
        confidence.alias("confidence"), (confidence / F.col("alone")).alias("lift"))
