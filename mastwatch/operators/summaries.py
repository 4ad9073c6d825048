"""Two-sentence alert summaries, either rule-based or generated by an LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import documents
from mastwatch.functions.text import quoted
from mastwatch.operators.frames import with_columns_no_pushdown

_SUMMARY_PROMPT = (
    "Network operators will read your answer. Put the alert's cause and evidence into two plain "
    "sentences. Mention only figures that appear in the alert."
)
_CAUSE = "coalesce(possible_cause, evidence.possible_cause, alert_type)"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"

MAX_REPLY_TOKENS = 120
LLM_SUMMARY_SOURCE = "rules+llm"

# Request ID for a measurement without an alert. Alert requests use the alert ID.
MEASUREMENT_REQUEST_ID = "cell_id || '@' || unix_micros(event_ts)"


def build_rule_summaries(alerts: DataFrame) -> DataFrame:
    """Summarize each alert's cause and evidence in two templated sentences, without an LLM."""
    cause_text = f"coalesce('points to ' || replace(lower({_CAUSE}), '_', ' '), 'has no known cause')"
    evidence_text = "nullif(concat_ws(', ', evidence.evidence), '')"
    summary = f"""concat(
        'A ', lower(severity), ' alert on ', coalesce('cell ' || cell_id, 'an unnamed cell'),
        ' ', {cause_text}, '. ',
        coalesce('The evidence is ' || {evidence_text}, 'No evidence was recorded'), '.'
    )"""
    return alerts.selectExpr(
        "alert_id",
        f"{_CAUSE} AS possible_cause",
        f"{summary} AS summary",
        "'rules' AS source",
    )


def build_alert_requests(alerts: DataFrame, model: str) -> DataFrame:
    """Build one chat completion request per alert, including all its evidence and metrics."""
    payload_expr = (
        f"struct(severity, {_CAUSE} AS cause, evidence.evidence AS evidence, metrics)"
    )
    return build_chat_requests(alerts, "alert_id", payload_expr, model)


def build_chat_requests(
    df: DataFrame, request_id_expr: str, payload_expr: str, model: str
) -> DataFrame:
    body = f"""named_struct(
        'model', {quoted(model)},
        'max_tokens', {MAX_REPLY_TOKENS},
        'messages', array(
            named_struct('role', 'system', 'content', {quoted(_SUMMARY_PROMPT)}),
            named_struct('role', 'user', 'content', {documents.serialize_json(payload_expr)})
        )
    )"""
    return df.selectExpr(
        f"{request_id_expr} AS request_id",
        f"{documents.serialize_json(body)} AS request",
    )


def parse_llm_replies(replies: DataFrame) -> DataFrame:
    """Return each reply's ``request_id`` and its first choice's trimmed content as ``wording``.

    Replies whose content is missing or not a string are dropped.
    """
    content_expr = (
        "try_variant_get(try_parse_json(reply), '$.choices[0].message.content')"
    )
    text_replies = with_columns_no_pushdown(replies, content=content_expr).filter(
        "schema_of_variant(content) = 'STRING'"
    )
    trimmed_content = (
        f"regexp_replace(string(content), r'{_TRIM_PATTERN}', '') AS wording"
    )
    return text_replies.selectExpr("request_id", trimmed_content)


def with_llm_summary(summaries: DataFrame, llm_summaries: DataFrame) -> DataFrame:
    """Use the LLM summary if present and non-empty, otherwise fall back to the rule-based one."""
    llm_summaries = llm_summaries.filter("wording != ''").withColumnRenamed(
        "request_id", "alert_id"
    )
    return summaries.join(llm_summaries, "alert_id", "left").selectExpr(
        "alert_id",
        "possible_cause",
        "coalesce(wording, summary) AS summary",
        f"IF(wording IS NULL, source, '{LLM_SUMMARY_SOURCE}') AS source",
    )


def attach_llm_summary(
    df: DataFrame, explanation_col: str, request_id_expr: str, llm_summaries: DataFrame
) -> DataFrame:
    """Add a nullable ``llm_summary`` to the explanation struct, alongside the rule-based result."""
    joined = df.join(llm_summaries, F.expr(f"request_id = {request_id_expr}"), "left")
    source = F.expr(
        f"IF(wording IS NULL, {explanation_col}.source, '{LLM_SUMMARY_SOURCE}')"
    )
    updated_struct = (
        F.col(explanation_col)
        .withField("source", source)
        .withField("llm_summary", F.col("wording"))
    )
    return joined.withColumn(explanation_col, updated_struct).select(*df.columns)
