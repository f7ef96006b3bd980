"""Settings shared by producers, consumers and reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

HIGH_WIND_MPH = 8.0
PRODUCER_ZONE = "Europe/London"


@dataclass(frozen=True)
class Settings:
    """Polling, batching and alerting configuration.

    Attributes:
        topic: ``kafka://SERVERS/NAME`` or a folder. If unset, jobs read the data folder's
            ``wind_messages`` and publish to their own folder.
        topic_options: Additional Kafka connector options. Never printed.
        group: The name under which a stream tracks its progress. A new name replays the topic.
        history_table: The catalog table that consumers append to. If unset, they use a copy
            of the data folder's ``wind_history``.
        cell_table: The path of the cell store. If unset, a copy of ``wind_cells`` is used.
        threshold_mph: Wind speeds strictly above this value count as high.
        zone: The time zone in which producers timestamp readings.
        endpoint: The weather API URL, without the query string.
        headers: HTTP headers sent with every request. Never printed, as they usually hold a key.
        poll_seconds: The interval between polling cycles.
        trigger_seconds: A consumer's micro-batch trigger interval. Also the length of the
            arrival-time windows within which only the latest reading can raise an alert.
        recipient: The alert email recipient.
        subject: The alert email subject.
        body: The alert email body.
        preview_rows: The number of rows to print per batch; 0 disables printing.
        preview_batches: The number of most recent batches to print when a backlog is processed
            in one pass.
        live: Whether streams run until stopped. Otherwise they stop once they have caught up.
        batch_limit: The approximate maximum number of messages per batch. A larger backlog is
            processed in arrival order and in whole windows, so this does not affect results.
        idle_seconds: How long a live stream waits for an idle partition, on top of one window.
    """

    topic: str | None = None
    topic_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    group: str = "main"
    history_table: str | None = None
    cell_table: str | None = None
    threshold_mph: float = HIGH_WIND_MPH
    zone: str = PRODUCER_ZONE
    endpoint: str = "https://weather.example.com/current.json"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    poll_seconds: int = 60
    trigger_seconds: int = 5
    recipient: str = "alerts@example.com"
    subject: str = "High Wind Alert"
    body: str = "High wind speed detected!"
    preview_rows: int = 20
    preview_batches: int = 12
    live: bool = False
    batch_limit: int | None = None
    idle_seconds: int = 4

    def __post_init__(self) -> None:
        intervals = ("poll_seconds", "trigger_seconds", "idle_seconds")
        for name in (*intervals, "batch_limit", "preview_batches"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


DEFAULTS = Settings()
