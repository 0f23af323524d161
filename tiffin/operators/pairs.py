"""Exact co-occurrence counts for item pairs that meet a minimum support.

Enumerating every pair in every basket is quadratic in the size of the largest basket. This module
instead uses prefix filtering from set-similarity joins (Chaudhuri et al., 2006). If a pair needs
k baskets, each item can exclude its k - 1 largest baskets and the pair still co-occurs in another.
Candidates are generated only from the remaining baskets, so rare items and oversized baskets
produce none, and the excluded baskets are then verified with a lookup join. Any large basket that
remains is split into blocks, and each pair of its blocks is joined separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookup import lookup_join, shuffled
from tiffin.operators.ranking import top_n_per_key
from tiffin.session import materialize


def find_frequent_pairs(
    basket_items_df: DataFrame, min_support: int, block_items: int = 256
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    Column ``together`` holds the basket count. ``basket_items_df`` must contain distinct
    (``basket``, ``item``) rows and is scanned several times.
    """
    basket_sizes_df = basket_items_df.groupBy("basket").count().filter("count > 1")
    multi_item_df = lookup_join(basket_items_df, shuffled(basket_sizes_df), "basket")
    top_baskets_df = top_n_per_key(
        multi_item_df, ["item"], [F.desc("count"), F.asc("basket")], min_support
    )
    frequent_items_df = materialize(
        top_baskets_df.groupBy("item")
        .agg(
            F.max("place").alias("places"),
            F.expr(f"collect_list(if(place < {min_support}, basket, NULL))").alias(
                "aside"
            ),
        )
        .filter(f"places = {min_support}")
        .drop("places")
    )
    prefixes_df = lookup_join(
        multi_item_df, shuffled(frequent_items_df), "item"
    ).filter("NOT array_contains(aside, basket)")
    num_blocks_sql = f"1 + (count - 1) DIV {block_items}"

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return prefixes_df.selectExpr(
            "basket",
            f"item AS item_{side}",
            f"pmod(xxhash64(item), {num_blocks_sql}) AS block_{side}",
            f"explode(sequence(0, {num_blocks_sql} - 1)) AS block_{other_side}",
        )

    join_keys = ["basket", "block_a", "block_b"]
    pairs_df = (
        build_join_side("a", "b")
        .join(shuffled(build_join_side("b", "a")), join_keys)
        .filter("item_a < item_b")
    )
    candidates_df = pairs_df.groupBy("item_a", "item_b").count()
    for suffix in ("a", "b"):
        excluded_baskets_df = frequent_items_df.toDF(
            f"item_{suffix}", f"aside_{suffix}"
        )
        candidates_df = lookup_join(
            candidates_df, shuffled(excluded_baskets_df), f"item_{suffix}"
        )

    probes_df = candidates_df.selectExpr(
        "item_a",
        "item_b",
        "count",
        """inline_outer(concat(
            transform(aside_a, x -> struct(x AS basket, item_b AS item)),
            transform(array_except(aside_b, aside_a), x -> struct(x AS basket, item_a AS item))
        ))""",
    )
    membership_df = basket_items_df.selectExpr("*", "true AS found")
    verified_df = lookup_join(
        probes_df, shuffled(membership_df), ["basket", "item"], "left"
    )
    support = (F.max("count") + F.count("found")).alias("together")
    return (
        verified_df.groupBy("item_a", "item_b")
        .agg(support)
        .filter(f"together >= {min_support}")
    )
