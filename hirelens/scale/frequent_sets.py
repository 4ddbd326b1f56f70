"""Level-wise frequent itemset mining for pairs and triples (Apriori; Agrawal and Srikant, 1994).

Spark's FP-growth mines itemsets of every size, which has exponential cost once a few long baskets are frequent.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    product,
    sequence,
    size,
    sort_array,
)

from hirelens.frames import union_all
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.sources.scratch import materialize, materialize_with_metrics, tidy


@tidy
def frequent_pairs_and_triples(
    baskets: DataFrame, min_share: float, min_support: int
) -> DataFrame:
    """Return frequent pairs and triples as (`items`, `support`, `lift`). A basket is an array of distinct `items`.

    Baskets are deduplicated and weighted by count. Only frequent items are paired, and a triple is generated only if
    all three of its pairs are frequent. Each basket's combinations are counted within its task, using integer codes.
    """
    weighted = baskets.groupBy("items").agg(count("*").alias("weight"))
    weighted, metrics = materialize_with_metrics(
        weighted.withColumn("basket", monotonically_increasing_id()),
        n_baskets=F.sum("weight"),
    )
    n_baskets = metrics["n_baskets"] or 1
    support_threshold = max(
        min_support, math.ceil(Fraction(str(min_share)) * n_baskets)
    )

    def find_frequent(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        support_counts = occurrences.groupBy(*item_cols).agg(
            F.sum("weight").alias("support")
        )
        return support_counts.filter(col("support") >= support_threshold)

    exploded = weighted.select("basket", "weight", explode("items").alias("item"))
    share = (col("support") / n_baskets).alias("share")
    items = materialize(
        find_frequent(exploded, "item").select(
            "item", monotonically_increasing_id().alias("code"), share
        )
    )
    exploded = salted_lookup_join(exploded, items, ["item"], spread_by="basket")
    encoded = materialize(
        exploded.groupBy("basket", "weight").agg(
            sort_array(collect_list("code")).alias("codes")
        )
    )

    basket_pairs = _extend_itemsets(
        _extend_itemsets(encoded.withColumn("at", lit(0)), "first"), "second"
    )
    pairs = materialize(find_frequent(basket_pairs, "first", "second"))
    successors = pairs.groupBy("first").agg(collect_list("second").alias("followers"))
    extensions = pairs.join(successors, "first").join(
        successors.toDF("second", "more_followers"), "second"
    )
    extensions = extensions.select(
        "first",
        "second",
        array_intersect("followers", "more_followers").alias("thirds"),
    )
    extensions = materialize(extensions.filter(size("thirds") > 0))
    extendable_pairs = salted_lookup_join(
        basket_pairs, extensions, ["first", "second"], "basket"
    )
    basket_triples = extendable_pairs.withColumn(
        "third", explode(array_intersect("codes", "thirds"))
    )
    triples = find_frequent(basket_triples, "first", "second", "third")

    itemset_codes = union_all(pairs, triples).withColumn(
        "code", explode(array("first", "second", "third"))
    )
    itemsets = itemset_codes.join(items, "code").groupBy(
        "first", "second", "third", "support"
    )
    return itemsets.agg(
        sort_array(collect_list("item")).alias("items"),
        (col("support") / n_baskets / product("share")).alias("lift"),
    ).select("items", "support", "lift")


def _extend_itemsets(df: DataFrame, output_col: str) -> DataFrame:
    """Emit one row per element of `codes` after position `at`, storing it in `output_col` and advancing `at` to it."""
    next_positions = sequence(col("at") + 1, size("codes"))
    exploded = df.filter(col("at") < size("codes")).withColumn(
        "at", explode(next_positions)
    )
    return exploded.withColumn(output_col, element_at("codes", col("at")))
