"""Producer and consumer stages that run in isolation against the recorded tables.

Use them to inspect each step's input and output when debugging unexpected data in a sink.
"""

from gustline.stages.alerting import alerting_readings, newest_readings, posted_alerts
from gustline.stages.decoding import (
    decoded_readings,
    flagged_readings,
    occupied_batches,
    parsed_payloads,
    payload_texts,
    restart_deliveries,
    subscribed_messages,
    triggered_readings,
)
from gustline.stages.producing import (
    cycle_requests,
    cycle_stamps,
    encoded_payloads,
    extracted_winds,
    fetched_answers,
    outgoing_readings,
    parsed_documents,
    poll_stamps,
    published_messages,
)
from gustline.stages.storing import (
    appended_history,
    batch_accounts,
    deduplicated_history,
    put_bytes,
    stored_keys,
    stored_readings,
    unstored_messages,
    upserted_cells,
    wind_puts,
)

__all__ = [
    "alerting_readings",
    "appended_history",
    "batch_accounts",
    "cycle_requests",
    "cycle_stamps",
    "decoded_readings",
    "deduplicated_history",
    "encoded_payloads",
    "extracted_winds",
    "fetched_answers",
    "flagged_readings",
    "newest_readings",
    "occupied_batches",
    "outgoing_readings",
    "parsed_documents",
    "parsed_payloads",
    "payload_texts",
    "poll_stamps",
    "posted_alerts",
    "published_messages",
    "put_bytes",
    "restart_deliveries",
    "stored_keys",
    "stored_readings",
    "subscribed_messages",
    "triggered_readings",
    "unstored_messages",
    "upserted_cells",
    "wind_puts",
]
