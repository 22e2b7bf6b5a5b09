"""Content and recipients of the build summary email. The scheduler is responsible for sending it."""

from email.message import EmailMessage

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    lit,
    sort_array,
    struct,
)

from optledger.model import LONG, shape
from optledger.monitoring.run_log import HEALTHY_STATUSES
from optledger.operators.frames import create_small_df

# ID of the notification whose recipients get the run summary.
SUMMARY_NOTIFICATION = 14

_HEADINGS = ("Model", "Type", "Status", "Rows", "Seconds")
_HTML_TABLE_TEMPLATE = (
    '<table border="2"><tr>'
    + "".join(f"<th>{heading}</th>" for heading in _HEADINGS)
    + "</tr>%s</table>"
)
_HTML_ROW_TEMPLATE = "<tr>" + "<td>%s</td>" * len(_HEADINGS) + "</tr>"


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Summarize each run as an HTML table of its steps and a count of unhealthy steps.

    A run has one row per build step, so the collected list stays bounded as the log grows.
    """
    rows_affected = coalesce(col("rows_affected").cast("string"), lit(""))
    seconds = col("execution_seconds").try_cast("decimal(38, 1)").cast("string")
    html_row = format_string(
        _HTML_ROW_TEMPLATE,
        "node_name",
        "resource_type",
        "status",
        rows_affected,
        seconds,
    )
    html_rows = sort_array(
        collect_list(struct("node_name", "node_id", html_row.alias("line")))
    )["line"]
    return run_log.groupBy("invocation_id").agg(
        count("*").alias("step_count"),
        count_if(~col("status").isin(*HEALTHY_STATUSES)).alias("issues"),
        format_string(_HTML_TABLE_TEMPLATE, array_join(html_rows, "")).alias("html"),
    )


def get_run_summary(run_log: DataFrame, invocation_id: str | None = None) -> Row | None:
    """Return the summary of one run (the latest by default), or None if it is not in the log."""
    latest_id_df = run_log.select(
        F.max(struct("logged_at", "invocation_id"))["invocation_id"]
    )
    target_id = latest_id_df.scalar() if invocation_id is None else invocation_id
    return summarize_runs(run_log.filter(col("invocation_id") == target_id)).first()


def build_recipient_lists(notifications: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return each notification's active recipient addresses, sorted and comma-separated, and a `should_send` flag."""
    addresses = array_join(sort_array(collect_list("address")), ",")
    recipient_lists = (
        recipients.filter("active")
        .groupBy("notification_id")
        .agg(addresses.alias("recipients"))
    )
    return (
        notifications.select("notification_id")
        .distinct()
        .join(recipient_lists, "notification_id", "left")
        .fillna({"recipients": ""})
        .withColumn("should_send", col("recipients") != "")
    )


def build_summary_email(
    summary: Row, recipients: DataFrame, environment: str
) -> EmailMessage | None:
    """Build the run summary email, or return None if it has no active subscribers."""
    notification_df = create_small_df(
        recipients.sparkSession, [(SUMMARY_NOTIFICATION,)], shape(notification_id=LONG)
    )
    recipients_row = build_recipient_lists(notification_df, recipients).first()
    if not recipients_row.should_send:
        return None
    message = EmailMessage()
    message["To"] = recipients_row.recipients
    message["Subject"] = (
        f"[{environment}] consent build: {summary.issues} of {summary.step_count} steps need a look"
    )
    message.set_content(summary.html, subtype="html")
    return message
