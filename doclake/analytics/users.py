"""Reports on users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.analytics.conversations import read_conversations
from doclake.analytics.fields import USER_FIELDS, select_fields
from doclake.functions.text import normalize_label
from doclake.functions.times import utc_week
from doclake.operators.documents import read_latest_documents
from doclake.operators.graphs import link_by_shared_values


def compute_weekly_retention(users: DataFrame, conversations: DataFrame) -> DataFrame:
    """Compute the ``share`` of each UTC signup-week cohort that was active at each week offset.

    Conversations are deduplicated by user and week before the join, so a shared account with
    millions of conversations contributes only one row per active week.
    """
    cohorts = (
        read_latest_documents(users, select_fields(USER_FIELDS, "signup_at"))
        .filter("signup_at IS NOT NULL")
        .selectExpr("_id AS user_id", f"{utc_week('signup_at')} AS cohort_week")
    )
    week_expr = f"{utc_week('created_at')} AS week"
    activity = read_conversations(
        conversations, ["user_id", "created_at"], "user_id", week_expr
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        activity.select("user_id", "week")
        .distinct()
        .join(cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr("*", "active_users / cohort_users AS share")
    )


def link_accounts(users: DataFrame) -> DataFrame:
    """Find connected components of users that share emails or devices, labeled by smallest ID.

    Emails match ignoring case and padding, and devices exactly. An email never matches a device.
    """
    email_keys = f"array(concat('email ', {normalize_label('email')}))"
    device_keys = "transform(coalesce(devices, array()), name -> concat('device ', nullif(name, '')))"
    user_keys = read_latest_documents(
        users, select_fields(USER_FIELDS, "email", "devices")
    ).selectExpr(
        "_id AS id", f"array_compact(concat({email_keys}, {device_keys})) AS values"
    )
    return link_by_shared_values(user_keys).withColumnRenamed("id", "_id")
