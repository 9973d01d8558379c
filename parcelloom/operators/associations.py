"""Association rule mining for market basket analysis."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.operators.joins import lookup_join
from parcelloom.workspace import materialize

# Projected databases above this size are mined across the cluster instead of in a single task.
_MAX_ITEMS_PER_TASK = 100_000


def _find_frequent_itemsets(
    basket_items: DataFrame, basket: str, item: str, min_baskets: int, max_items: int
) -> DataFrame:
    """Find sorted itemsets of up to `max_items` `items` that occur in at least `min_baskets` `baskets`.

    Infrequent items are dropped before baskets are collected, which bounds basket size by the number
    of frequent items. MLlib's FPGrowth cannot limit itemset size and would enumerate every subset
    if a few baskets contained all items. PrefixSpan over single-element sequences finds the same
    itemsets and supports a size limit.
    """
    frequent_items = (
        basket_items.groupBy(item).count().filter(F.col("count") >= min_baskets)
    )
    baskets = materialize(
        lookup_join(basket_items, frequent_items, item, "left_semi")
        .groupBy(basket)
        .agg(F.array(F.collect_list(item)).alias("sequence"))
        .select("sequence")
    )
    # Subtract 0.5 so that rounding error cannot change the minimum count derived from the support.
    support = (min_baskets - 0.5) / max(baskets.count(), min_baskets)
    prefix_span = PrefixSpan(
        minSupport=support,
        maxPatternLength=max_items,
        maxLocalProjDBSize=_MAX_ITEMS_PER_TASK,
    )
    return prefix_span.findFrequentSequentialPatterns(baskets).select(
        F.sort_array(F.col("sequence")[0]).alias("items"),
        F.col("freq").alias("baskets"),
    )


def association_rules(
    df: DataFrame,
    basket: str,
    item: str,
    min_support: Fraction,
    min_baskets: int,
    max_items: int,
) -> DataFrame:
    """Generate one rule per item (`consequent`) of each frequent itemset, with the rest as `antecedent`.

    An itemset of two to `max_items` items is frequent if it meets both the `min_baskets` count and
    the `min_support` fraction. Each rule includes `baskets`, `support`, `confidence` and `lift`.
    """
    basket_items = materialize(df.select(basket, item).dropna().distinct())
    num_baskets = basket_items.select(basket).distinct().count()
    min_count = max(min_baskets, ceil(min_support * num_baskets), 1)
    itemsets = materialize(
        _find_frequent_itemsets(basket_items, basket, item, min_count, max_items)
    )
    rules = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("alone", F.array("consequent"))
        .withColumn("antecedent", F.array_except("items", "alone"))
    )
    rules = lookup_join(
        rules, itemsets.toDF("antecedent", "with_antecedent"), "antecedent"
    )
    rules = lookup_join(rules, itemsets.toDF("alone", "with_consequent"), "alone")
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        "baskets",
        (F.col("baskets") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / num_baskets)).alias("lift"),
    )
