"""Reporting and ML plans for the service's conversations, calls, tickets and users."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doclake.analytics import calls, conversations, tickets, users
from doclake.learning import classifiers, clusters, topics
from doclake.operators.declared import explode_members
from doclake.plans.dataset import load_lines, load_table, publish_scratch_table

# Train/test cutoff: train on conversations created before this time and evaluate on the rest.
TRAIN_BEFORE = datetime(2025, 5, 15, tzinfo=UTC)


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a flat ``messages`` table with one row per message and read it back."""
    return publish_scratch_table(
        conversations.flatten_messages(_load_conversation_export(spark, data_dir)),
        "messages",
    ).read()


def dynamic_keys_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tenant-defined conversation attributes into typed key-value rows."""
    conversations_df = conversations.read_conversations(
        _load_conversation_export(spark, data_dir), ["attrs"], "attrs"
    )
    return explode_members(
        conversations_df.selectExpr("_id AS conversation_id", "attrs"), "attrs"
    )


def conversation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish conversations enriched with user, plan, call and ticket data and read them back."""
    overview_df = conversations.conversation_overview(
        _load_conversation_export(spark, data_dir),
        load_lines(spark, data_dir, "user_export_new"),
        load_lines(spark, data_dir, "call_feed"),
        load_table(spark, data_dir, "staged_tickets"),
        load_table(spark, data_dir, "tenants"),
    )
    return publish_scratch_table(overview_df, "conversation_overview").read()


def daily_tenant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversations, users, messages, escalations and ratings by tenant and day."""
    return conversations.daily_tenant_activity(
        _load_conversation_export(spark, data_dir)
    )


def daily_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket inflow, outflow, backlog and time in state by tenant, state and day."""
    return tickets.compute_daily_backlog(load_table(spark, data_dir, "staged_tickets"))


def reply_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assistant and agent reply time percentiles per tenant."""
    return conversations.compute_reply_time_percentiles(
        _load_conversation_export(spark, data_dir)
    )


def split_conversations_at_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize conversations, splitting on inactivity gaps longer than 30 minutes."""
    return conversations.sessionize_conversations(
        _load_conversation_export(spark, data_dir)
    )


def top_tags_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tags per tenant."""
    return conversations.top_tags_per_tenant(_load_conversation_export(spark, data_dir))


def sample_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten conversations per tenant."""
    return conversations.sample_per_tenant(_load_conversation_export(spark, data_dir))


def conversation_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each conversation's thread."""
    return conversations.find_thread_roots(_load_conversation_export(spark, data_dir))


def usage_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up token usage and cost by month, tenant and model, with subtotals."""
    return calls.compute_usage_cost_rollup(load_lines(spark, data_dir, "call_feed"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the call feed's daily volume, duplicates, malformed lines and arrival lag."""
    return calls.compute_feed_freshness(load_lines(spark, data_dir, "call_feed"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that has a conversation in later weeks."""
    user_export_df = load_lines(spark, data_dir, "user_export_new")
    return users.compute_weekly_retention(
        user_export_df, _load_conversation_export(spark, data_dir)
    )


def link_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user accounts that share an email address or device."""
    return users.link_accounts(load_lines(spark, data_dir, "user_export_new"))


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by conversation frequency, length and verbosity."""
    return clusters.cluster_users(_load_conversation_export(spark, data_dir))


def classify_conversation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each conversation's segment with a model trained on manually labelled examples."""
    return classifiers.classify_segments(
        _load_conversation_export(spark, data_dir), TRAIN_BEFORE
    )


def predict_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of escalation to a human from the start of each conversation."""
    return classifiers.predict_escalation(
        _load_conversation_export(spark, data_dir), TRAIN_BEFORE
    )


def discover_conversation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all conversations and return each one's topic distribution."""
    return topics.discover_topics(_load_conversation_export(spark, data_dir))


def _load_conversation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir, "conversation_export")
