"""Every query with a SQL statement of its result agrees with DuckDB on the test tables."""

import os

import pytest

from homesignal.plans import crosscheck, gas_quality, presence
from tests.compare import assert_same

CASES = {
    "gas_time_coverage": (gas_quality.gas_time_coverage, gas_quality.GAS_TIME_COVERAGE_SQL),
    "gas_missing_days": (gas_quality.gas_missing_days, gas_quality.GAS_MISSING_DAYS_SQL),
    "gas_readings_per_day": (gas_quality.gas_readings_per_day, gas_quality.GAS_READINGS_PER_DAY_SQL),
    "duplicate_readings_report": (gas_quality.duplicate_readings_report, gas_quality.DUPLICATE_READINGS_REPORT_SQL),
    "late_arrival_profile": (gas_quality.late_arrival_profile, gas_quality.LATE_ARRIVAL_PROFILE_SQL),
    "timestamp_ties_report": (gas_quality.timestamp_ties_report, gas_quality.TIMESTAMP_TIES_REPORT_SQL),
    "sampling_gaps": (gas_quality.sampling_gaps, gas_quality.SAMPLING_GAPS_SQL),
    "channel_range_violations": (gas_quality.channel_range_violations, gas_quality.CHANNEL_RANGE_VIOLATIONS_SQL),
    "unit_registry_coverage": (gas_quality.unit_registry_coverage, gas_quality.UNIT_REGISTRY_COVERAGE_SQL),
    "gas_table_shape": (gas_quality.gas_table_shape, gas_quality.GAS_TABLE_SHAPE_SQL),
    "gas_null_profile": (gas_quality.gas_null_profile, gas_quality.GAS_NULL_PROFILE_SQL),
    "channel_daily_stats": (gas_quality.channel_daily_stats, gas_quality.CHANNEL_DAILY_STATS_SQL),
    "validate_gas_readings": (gas_quality.validate_gas_readings, gas_quality.VALIDATE_GAS_READINGS_SQL),
    "presence_null_profile": (presence.presence_null_profile, presence.PRESENCE_NULL_PROFILE_SQL),
    "presence_coverage": (presence.presence_coverage, presence.PRESENCE_COVERAGE_SQL),
    "presence_missing_days": (presence.presence_missing_days, presence.PRESENCE_MISSING_DAYS_SQL),
    "pad_presence_midnight": (presence.pad_presence_midnight, presence.PAD_PRESENCE_MIDNIGHT_SQL),
    "pad_presence_missing_days": (presence.pad_presence_missing_days, presence.PAD_PRESENCE_MISSING_DAYS_SQL),
    "presence_readings_per_day": (presence.presence_readings_per_day, presence.PRESENCE_READINGS_PER_DAY_SQL),
    "daily_presence": (presence.daily_presence, presence.DAILY_PRESENCE_SQL),
    "hourly_activity": (presence.hourly_activity, presence.HOURLY_ACTIVITY_SQL),
    "multi_zone_rows": (presence.multi_zone_rows, presence.MULTI_ZONE_ROWS_SQL),
    "presence_routine_profile": (presence.presence_routine_profile, presence.PRESENCE_ROUTINE_PROFILE_SQL),
    "routine_deviation": (presence.routine_deviation, presence.ROUTINE_DEVIATION_SQL),
    "profile_presence": (presence.profile_presence, presence.PROFILE_PRESENCE_SQL),
    "absence_consistency": (crosscheck.absence_consistency, crosscheck.ABSENCE_CONSISTENCY_SQL),
    "site_daily_activity": (crosscheck.site_daily_activity, crosscheck.SITE_DAILY_ACTIVITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    assert_same(fn(spark, root), root, sql)
