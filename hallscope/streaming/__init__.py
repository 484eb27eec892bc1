"""Structured Streaming jobs.

Each function incrementally updates one table and returns it. Given ``source_dir`` (``drop_dir`` for
the loader), it processes the files added to that folder since its last run. Otherwise, it replays
the stored table in ``n_waves`` batches. To run a job continuously, see ``runner``.
"""

from hallscope.streaming.alerts import stream_high_setting_alerts
from hallscope.streaming.board import stream_unit_last_seven
from hallscope.streaming.coverage import stream_hall_coverage
from hallscope.streaming.harvest import stream_page_harvest
from hallscope.streaming.loading import stream_load_drop_folder
from hallscope.streaming.rates import stream_rate_refresh

__all__ = [
    "stream_hall_coverage",
    "stream_high_setting_alerts",
    "stream_load_drop_folder",
    "stream_page_harvest",
    "stream_rate_refresh",
    "stream_unit_last_seven",
]
