"""Reports on conversations and their messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.analytics.fields import (
    CALL_FIELDS,
    CONVERSATION_FIELDS,
    USER_FIELDS,
    select_fields,
)
from doclake.functions.text import normalize_label
from doclake.functions.times import millis_between, utc_day
from doclake.operators.documents import (
    deduplicate_documents,
    read_documents,
    read_latest_documents,
)
from doclake.operators.graphs import resolve_roots
from doclake.operators.joins import lookup
from doclake.operators.ordered import exact_percentiles
from doclake.operators.rows import top_rows
from doclake.operators.sessions import merge_spans
from doclake.storage.scratch import materialize

SESSION_GAP = timedelta(minutes=30)

# Metrics over a ``messages`` column: message count and total text length in code points.
N_MESSAGES = "CAST(coalesce(array_size(messages), 0) AS BIGINT) AS n_messages"
N_CHARS = "CAST(length(concat_ws('', messages.text)) AS BIGINT) AS n_chars"


def read_conversations(
    lines: DataFrame, paths: Sequence[str], *exprs: str
) -> DataFrame:
    """Select ``_id``, ``tenant_id`` and SQL ``exprs`` over declared ``paths`` per conversation.

    The projection runs before deduplication, so only the projected columns are shuffled.
    """
    documents = read_documents(
        lines,
        select_fields(CONVERSATION_FIELDS, "_id", *paths),
        ["line_id", "tenant_id"],
    )
    projected = documents.selectExpr("_id", "line_id", "tenant_id", *exprs)
    return deduplicate_documents(projected).drop("line_id")


def flatten_messages(lines: DataFrame) -> DataFrame:
    """Explode messages into rows with their ``position``, for engines without array support."""
    message_fields = ("role", "text", "sent_at", "tokens", "attachments.name")
    return (
        read_conversations(
            lines, [f"messages.{name}" for name in message_fields], "messages"
        )
        .selectExpr("_id", "tenant_id", "posexplode(messages) AS (position, message)")
        .selectExpr(
            "_id AS conversation_id",
            "position",
            "tenant_id",
            "message.role",
            "message.text",
            "message.sent_at",
            "message.tokens",
            "coalesce(array_size(message.attachments), 0) AS n_attachments",
        )
    )


def conversation_overview(
    conversations: DataFrame,
    users: DataFrame,
    calls: DataFrame,
    tickets: DataFrame,
    tenants: DataFrame,
) -> DataFrame:
    """Enrich each conversation with its user name, tenant plan, and call and ticket totals.

    Calls and tickets are pre-aggregated to avoid join fan-out and reduce each hot key to one row.
    The join to users is salted to mitigate skew from shared accounts.
    """
    user_names = read_latest_documents(
        users, select_fields(USER_FIELDS, "name")
    ).selectExpr("_id AS user_id", "name AS user_name")
    call_totals = (
        read_latest_documents(
            calls, select_fields(CALL_FIELDS, "conversation_id", "cost")
        )
        .groupBy("conversation_id")
        .agg(F.count("*").alias("n_calls"), F.sum("cost").alias("cost"))
    )
    ticket_totals = tickets.groupBy("conversation_id").agg(
        F.count("*").alias("n_tickets"), F.sum("refund").alias("refund")
    )
    conversation_users = materialize(
        read_conversations(conversations, ["user_id"], "user_id")
    )
    return (
        lookup(conversation_users, user_names, "user_id", "_id")
        .join(tenants.select("tenant_id", "plan_name"), "tenant_id", "left")
        .withColumnRenamed("_id", "conversation_id")
        .join(call_totals, "conversation_id", "left")
        .join(ticket_totals, "conversation_id", "left")
        .selectExpr(
            "conversation_id",
            "user_name",
            "plan_name",
            "coalesce(n_calls, 0) AS n_calls",
            "cost",
            "coalesce(n_tickets, 0) AS n_tickets",
            "refund",
        )
    )


def daily_tenant_activity(lines: DataFrame) -> DataFrame:
    """Report conversations, users, messages, escalations and mean rating per tenant and UTC day."""
    conversations = read_conversations(
        lines,
        ["created_at", "user_id", "status", "rating", "messages.tokens"],
        f"{utc_day('created_at')} AS created_day",
        "user_id",
        "status",
        "rating",
        N_MESSAGES,
    )
    return conversations.groupBy("tenant_id", "created_day").agg(
        F.count("*").alias("n_conversations"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("n_messages").alias("n_messages"),
        F.expr("count_if(status = 'escalated') AS n_escalated"),
        F.avg("rating").alias("mean_rating"),
    )


def compute_reply_time_percentiles(lines: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum reply time per tenant and responder role.

    A reply is an assistant or agent message that directly follows a user message. Null and
    negative reply times are excluded.
    """
    wait_ms = millis_between("get(messages, n - 1).sent_at", "m.sent_at")
    is_reply = "m.role IN ('assistant', 'agent') AND get(messages, n - 1).role = 'user'"
    wait_times = f"transform(messages, (m, n) -> struct(m.role, IF({is_reply}, {wait_ms}, NULL) AS wait))"
    replies = f"filter({wait_times}, reply -> reply.wait >= 0) AS replies"
    histogram = materialize(
        read_conversations(lines, ["messages.role", "messages.sent_at"], replies)
        .selectExpr("tenant_id", "inline(replies)")
        .groupBy("tenant_id", "role", "wait")
        .agg(F.count("*").alias("n_replies"))
    )
    return exact_percentiles(
        histogram,
        ["tenant_id", "role"],
        "wait",
        "n_replies",
        p50_ms=50,
        p95_ms=95,
        max_ms=100,
    )


def sessionize_conversations(
    lines: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Split each conversation's timestamped messages into sessions at gaps exceeding ``max_gap``.

    A conversation is a single document, which bounds its window partition, and is shuffled once.
    """
    message_spans = (
        read_conversations(lines, ["messages.role", "messages.sent_at"], "messages")
        .selectExpr("_id", "inline(messages)")
        .filter("sent_at IS NOT NULL")
        .selectExpr(
            "_id",
            "sent_at AS first_at",
            "sent_at AS last_at",
            "1L AS n_messages",
            "IF(role = 'user', 1L, 0L) AS n_user_messages",
        )
    )
    return merge_spans(
        message_spans, "_id", max_gap, ["n_messages", "n_user_messages"]
    ).selectExpr(
        "_id AS conversation_id",
        "CAST(session AS INT) AS sitting",
        "first_at AS started_at",
        "last_at AS ended_at",
        "n_messages",
        "n_user_messages",
    )


def top_tags_per_tenant(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each tenant's top ``n`` tags by conversation count, ignoring case and padding."""
    tags_expr = (
        f"array_distinct(transform(tags, tag -> {normalize_label('tag')})) AS tags"
    )
    counts = (
        read_conversations(lines, ["tags"], tags_expr)
        .selectExpr("tenant_id", "explode(tags) AS tag")
        .filter("tag IS NOT NULL")
        .groupBy("tenant_id", "tag")
        .agg(F.count("*").alias("n_conversations"))
    )
    ranked = top_rows(counts, n, "n_conversations DESC, tag", per=["tenant_id"])
    return ranked.select("tenant_id", "position", "tag", "n_conversations")


def sample_per_tenant(lines: DataFrame, n: int = 10) -> DataFrame:
    """Sample the ``n`` IDs with the smallest SHA-256 per tenant, reproducibly across engines."""
    conversations = read_conversations(
        lines, ["status", "created_at"], "status", "created_at"
    )
    sampled = top_rows(conversations, n, "sha2(_id, 256), _id", per=["tenant_id"])
    return sampled.select("tenant_id", "position", "_id", "status", "created_at")


def find_thread_roots(lines: DataFrame) -> DataFrame:
    """Find each conversation's thread root and depth, or set ``in_loop`` if a cycle prevents it."""
    edges = read_conversations(lines, ["parent_id"], "parent_id AS parent")
    return resolve_roots(edges.withColumnRenamed("_id", "id")).selectExpr(
        "id AS _id", "root AS root_id", "depth", "root IS NULL AS in_loop"
    )
