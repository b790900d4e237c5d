"""Study periods of the monitoring campaign (UTC).

Defaults describe the current campaign: homes are monitored up to the
calibration break, and every home is empty from 9 to 17 February, which is
the baseline used to learn environmental drift.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Periods:
    # Monitored readings: ts < monitored_end.
    monitored_end: str = "2026-02-08"
    # Empty-home baseline: baseline_start <= ts <= baseline_end.
    baseline_start: str = "2026-02-09"
    baseline_end: str = "2026-02-17"
    # Activity maps cover report_first .. report_last (dates, inclusive).
    report_first: str = "2026-01-12"
    report_last: str = "2026-02-07"
    # Exported labelled series: label_start <= ts <= label_end.
    label_start: str = "2026-01-11"
    label_end: str = "2026-02-08"
    # Plausible clock range of a reading: clock_start <= ts < clock_end.
    clock_start: str = "2026-01-05"
    clock_end: str = "2026-02-19"


CAMPAIGN = Periods()
