"""Reports on loyalty ranks, bonus balances and user identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.detail.orders import IS_CLOSED
from tiffin.detail.sales import get_latest_items
from tiffin.functions.money import MONEY_TOTAL_TYPE, sum_money
from tiffin.operators.components import connected_components
from tiffin.operators.lookup import lookup_join, shuffled
from tiffin.session import materialize


def assign_ranks(accounts: DataFrame, ranks: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each account's closed-order spend and the highest rank whose threshold it meets.

    Accounts that share a user each get the full spend. Threshold ties go to the highest rank id.
    """
    user_spend = (
        sales.filter(IS_CLOSED).groupBy("user_id").agg(sum_money("total_sum", "spend"))
    )
    account_users = accounts.selectExpr("id AS account_id", "order_user_id AS user_id")
    # Ranks are a small lookup table that does not grow with data volume, so they fit in one array.
    sorted_ranks = ranks.agg(
        F.expr(
            "sort_array(collect_list(struct(min_payment_threshold, id, name, bonus_percent)))"
        )
    )
    account_spend = lookup_join(
        account_users, shuffled(user_spend), "user_id", "left"
    ).withColumns(
        {"spend": F.expr("coalesce(spend, 0)"), "ladder": sorted_ranks.scalar()}
    )
    rank_expr = "try_element_at(filter(ladder, step -> step.min_payment_threshold <= spend), -1)"
    return account_spend.withColumn("step", F.expr(rank_expr)).selectExpr(
        "account_id",
        "user_id",
        "spend",
        "step.id AS rank_id",
        "step.name AS rank_name",
        "step.bonus_percent",
    )


def compute_daily_balances(items: DataFrame) -> DataFrame:
    """Return bonuses granted and spent per account and day, with the end-of-day balance."""
    daily_totals = (
        get_latest_items(items)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id", F.col("event_ts").cast("date").alias("balance_date"))
        .agg(sum_money("bonus_grant", "granted"), sum_money("bonus_payment", "spent"))
    )
    # Skew is not a concern here: after aggregation, each account has at most one row per day.
    account_window = Window.partitionBy("account_id").orderBy("balance_date")
    balance = F.sum(F.col("granted") - F.col("spent")).over(account_window)
    return daily_totals.withColumn("balance", balance.cast(MONEY_TOTAL_TYPE))


def cluster_users(documents: DataFrame) -> DataFrame:
    """Cluster users that are transitively connected by shared logins or phone numbers.

    Logins are trimmed and lowercased, and phone numbers are reduced to digits. Each user is linked
    only to the lowest user id with the same identifier, so a shared identifier adds just one edge
    per user.
    """
    users = materialize(
        documents.selectExpr(
            "_id AS user_id",
            "lower(trim(login)) AS login",
            "regexp_replace(phone, '[^0-9]', '') AS phone",
        )
    )
    match_key = ["kind", "value"]
    identifiers = users.unpivot("user_id", ["login", "phone"], *match_key).filter(
        "value != ''"
    )
    shared_identifiers = (
        identifiers.groupBy(*match_key)
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(identifiers, shared_identifiers, match_key).select(
        "user_id", "first_user"
    )
    roots = connected_components(edges).toDF("user_id", "root")
    non_root_counts = roots.groupBy(F.col("root").alias("cluster_id")).count()
    members = users.join(roots, "user_id", "left").selectExpr(
        "user_id", "coalesce(root, user_id) AS cluster_id"
    )
    return lookup_join(members, non_root_counts, "cluster_id", "left").selectExpr(
        "user_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )
