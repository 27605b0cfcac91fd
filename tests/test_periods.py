from datetime import date

import pytest

from coursecast.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, midnight
from coursecast.operators import activity, periods
from tests.support import make_log, make_timed_log, rows, make_view_events


def collect_period_tags(spark, *timestamps):
    tagged_df = periods.assign_periods(
        make_timed_log(spark, make_view_events(*timestamps))
    ).orderBy("timestamp")
    return [(row.fixed_period, row.observed_period) for row in tagged_df.collect()]


def test_period_end_is_inclusive(spark):
    first_period = ("0-24H", "0-24H")
    second_period = ("24-48H", "24-48H")
    assert collect_period_tags(
        spark,
        0,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        2 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 1,
    ) == [first_period, first_period, second_period, second_period]


def test_observed_periods_split_short_range_at_midpoint(spark):
    assert collect_period_tags(spark, 0, 100, 200) == [("0-24H", "0-24H")] * 2 + [
        ("0-24H", "24-48H")
    ]
    assert collect_period_tags(spark, 9, 9) == [("0-24H", "0-24H")] * 2


@pytest.mark.parametrize(
    ("operator", "hours"),
    [
        (periods.assign_periods, 5),
        (periods.period_action_counts, 0),
        (periods.period_panel, [24, 5]),
        (periods.period_report, [96]),
    ],
)
def test_period_length_must_divide_window_evenly(spark, operator, hours):
    with pytest.raises(ValueError, match="do not divide"):
        operator(make_timed_log(spark, make_view_events(0)), hours)


def test_totals_have_a_column_for_every_period(spark):
    log_df = make_timed_log(
        spark,
        make_view_events(0, 1, 40 * SECONDS_PER_HOUR) + [(1, 1, 2, "hint_opened")],
    )
    totals = periods.period_action_counts(log_df, 16, totals_only=True).first().asDict()
    assert totals == {
        "user_id": 1,
        "h0_16_actions": 2,
        "h16_32_actions": 0,
        "h32_48_actions": 1,
    }


def test_outlier_threshold_is_offset_from_median(spark):
    # Hourly counts are 1, 0, 4, 0, 8: the threshold is median + 1.5 * IQR = 7, not Q3 + 1.5 * IQR.
    log_df = make_timed_log(
        spark,
        make_view_events(0, *[3 * SECONDS_PER_HOUR] * 4, *[5 * SECONDS_PER_HOUR] * 7)
        + make_view_events(5 * SECONDS_PER_HOUR, step=2),
    )
    report_df = periods.period_report(log_df, [1], window_hours=5)
    assert rows(report_df) == [(1, 8, 1, 4, 2, 0.4, 1.0, 0.2)]


def test_biweekly_bins_end_on_sundays_and_include_empty_bins(spark):
    days = [date(2024, 1, day) for day in (1, 7, 8, 21, 22)] + [date(2024, 3, 1)]
    counts_df = activity.count_biweekly_actions(
        make_log(spark, make_view_events(*map(midnight, days)))
    )
    assert dict(rows(counts_df, "bin_end", "num_rows")) == {
        date(2024, 1, 7): 2,
        date(2024, 1, 21): 2,
        date(2024, 2, 4): 1,
        date(2024, 2, 18): 0,
        date(2024, 3, 3): 1,
    }


def test_burst_rate_counts_rows_per_active_second(spark):
    log_df = make_log(
        spark, make_view_events(*[0, 1_000] * 6) + make_view_events(5, 5, 5, user=2)
    )
    assert rows(activity.find_burst_users(log_df), "user_id", "place", "aps") == [
        (1, 1, 6.0)
    ]
