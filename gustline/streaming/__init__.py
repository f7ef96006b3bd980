"""The jobs that follow a stream.

Each is a function of a session and a data folder that catches up with the stream and returns what
it has written. Given the same ``work_dir`` again, it goes on where it stopped.
"""

from gustline.streaming.alerting.cooldown import stream_alert_cooldown
from gustline.streaming.alerting.raise_clear import stream_alert_raise_clear
from gustline.streaming.alerting.regions import stream_region_warnings
from gustline.streaming.alerting.rules import route_alerts_by_rule
from gustline.streaming.alerting.unusual import stream_unusual_wind
from gustline.streaming.consumers.archive import archive_decoded_topic
from gustline.streaming.consumers.cells import (
    consume_to_cells,
    consume_to_external_store,
)
from gustline.streaming.consumers.replay import replay_topic_backlog
from gustline.streaming.consumers.resume import resume_history_consumer
from gustline.streaming.consumers.validated import consume_validated_history
from gustline.streaming.hygiene.lateness import stream_late_readings
from gustline.streaming.hygiene.matching import stream_match_polls
from gustline.streaming.hygiene.resends import stream_drop_resends
from gustline.streaming.hygiene.silence import stream_silent_stations
from gustline.streaming.monitor import monitor_end_to_end
from gustline.streaming.producers.polling import poll_live_service, poll_stations_once
from gustline.streaming.producers.responses import produce_wind_messages
from gustline.streaming.summaries.current import stream_current_wind
from gustline.streaming.summaries.hourly import refresh_hourly_summary
from gustline.streaming.summaries.sketches import (
    approx_distinct_keys,
    approx_heavy_stations,
)
from gustline.streaming.summaries.sliding import stream_sliding_wind
from gustline.streaming.summaries.spells import stream_high_wind_sessions

__all__ = [
    "approx_distinct_keys",
    "approx_heavy_stations",
    "archive_decoded_topic",
    "consume_to_cells",
    "consume_to_external_store",
    "consume_validated_history",
    "monitor_end_to_end",
    "poll_live_service",
    "poll_stations_once",
    "produce_wind_messages",
    "refresh_hourly_summary",
    "replay_topic_backlog",
    "resume_history_consumer",
    "route_alerts_by_rule",
    "stream_alert_cooldown",
    "stream_alert_raise_clear",
    "stream_current_wind",
    "stream_drop_resends",
    "stream_high_wind_sessions",
    "stream_late_readings",
    "stream_match_polls",
    "stream_region_warnings",
    "stream_silent_stations",
    "stream_sliding_wind",
    "stream_unusual_wind",
]
