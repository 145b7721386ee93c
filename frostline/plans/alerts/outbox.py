"""The notification outbox read by a mailer, and the state used to deduplicate notifications."""

from datetime import datetime, timezone
from enum import Enum
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from frostline.plans.alerts.digest import (
    DEFAULT_TITLE,
    RULE_WIDTH,
    AlertSet,
    render_digest,
)
from frostline.sources import files
from frostline.sources.tables import create_literal_df
from frostline.sources.warehouse import Warehouse, build_overwrite_writer


class RunStatus(str, Enum):
    """The final status of an alert run."""

    BUILD_FAILED = "BUILD_FAILED"
    NO_ALERTS = "NO_ALERTS"
    UNCHANGED = "UNCHANGED"
    SENT = "SENT"


def new_run_id() -> str:
    """Generate a time-sortable run id, for use when no scheduler supplies one."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


class Outbox:
    """An idempotent outbox with one message per run: a retry overwrites that run's message.

    A message is a directory of text files read in filename order, so tasks can write in parallel.
    """

    def __init__(self, warehouse: Warehouse, title: str = DEFAULT_TITLE):
        self.spark = warehouse.spark
        self.title = title
        self.path = warehouse.path("outbox")
        self.state_path = warehouse.path("alert_state")

    def message_path(self, run_id: str) -> str:
        """Return the message directory for a run."""
        return f"{self.path}/run_id={quote(run_id, safe='')}"

    def send(self, run_id: str, alert_set: AlertSet) -> DataFrame:
        """Write the subject, a heading and every alert in order, or nothing if there are no alerts.

        Returns the rendered digest.
        """
        digest = render_digest(alert_set, self.title)
        if alert_set.total:
            subject = alert_set.subject(self.title)
            header_text = (
                f"Subject: {subject}\n\n{self.title.upper()}\n{'=' * RULE_WIDTH}"
            )
            header_df = create_literal_df(
                self.spark, [(0, header_text)], "alert_number bigint, block string"
            )
            blocks = header_df.unionByName(digest.drop("subject")).orderBy(
                "alert_number"
            )
            paragraphs = blocks.select(concat("block", lit("\n")))
            build_overwrite_writer(paragraphs).text(self.message_path(run_id))
        return digest

    def send_if_changed(self, run_id: str, alert_set: AlertSet) -> RunStatus:
        """Send all alerts unless the alert set is unchanged since the previous run.

        An empty set resets the stored signature. The message is written before the signature is
        saved, so a failure in between can delay a notification but not lose it.
        """
        if alert_set.total and alert_set.signature == self.last_signature():
            return RunStatus.UNCHANGED
        if alert_set.total:
            self.send(run_id, alert_set)
        state_rows = [(run_id, alert_set.signature)]
        state_df = create_literal_df(
            self.spark, state_rows, "run_id string, signature string"
        )
        build_overwrite_writer(state_df).json(self.state_path)
        return RunStatus.SENT if alert_set.total else RunStatus.NO_ALERTS

    def last_signature(self) -> str | None:
        """Return the stored signature, or None if missing or unreadable (treated as a change)."""
        if not files.exists(self.spark, self.state_path):
            return None
        reader = self.spark.read.schema("signature string").option(
            "ignoreCorruptFiles", "true"
        )
        state = reader.json(self.state_path).first()
        return state["signature"] if state else None
