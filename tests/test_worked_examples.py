"""Check queries on small synthetic datasets against hand-calculated results."""

from math import nan, pi, sin, sqrt

import pytest

from retailcast import catalog
from tests import awkward_tables
from tests.support import day

QUERIES = catalog.discover_queries()


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks selected columns, sorted."""

    def assert_query_result(
        name: str, columns: str, expected: list[tuple], where="true", **tables
    ):
        result_df = QUERIES[name](spark, awkward_tables.write(tmp_path, tables)).filter(
            where
        )
        actual = result_df.select(*columns.split()).orderBy(*columns.split()).collect()
        assert list(map(tuple, actual)) == [
            pytest.approx(row, abs=1e-6) for row in expected
        ]

    return assert_query_result


def make_report(store, offset, sales=None, **values) -> dict:
    date = None if offset is None else day(offset)
    return {"store_id": store, "sale_date": date, "store_net_sales": sales} | values


def series(store, sales) -> list[dict]:
    return [make_report(store, offset, value) for offset, value in enumerate(sales)]


def make_product_sale(offset, units, product=1, store=1, **values) -> dict:
    return make_report(store, offset) | {"product_id": product, "units": units} | values


def make_holidays(*offsets) -> list[dict]:
    return [
        {"holiday_date": day(offset), "holiday_name": str(n)}
        for n, offset in enumerate(offsets)
    ]


def make_issued_forecast(forecast_id, forecaster, origin_offset, daily_sales) -> dict:
    columns = ("forecast_id", "store_id", "forecaster", "origin_date", "daily_sales")
    return dict(
        zip(columns, (forecast_id, 1, forecaster, day(origin_offset), daily_sales))
    )


def test_numeric_coercion(check):
    sales = [" 10 ", '"2e1"', "", "n/a", '"12,5"', "1e999"]
    lines = [f"bad key,,{value}" + "," * 12 for value in sales] + [
        "1,2024-01-01,99",
        "StoreID,x",
    ]
    check(
        "csv_numeric_coercion",
        "n_empty n_parsed n_failed mean_parsed mean_filled",
        [(1, 2, 3, 15, 5), (6, 0, 0, None, 0)],
        where="column_name LIKE 'store%'",
        store_daily_csv=[
            {"file_id": 1, "line_no": n, "line_text": t} for n, t in enumerate(lines)
        ],
    )


def test_detects_duplicate_store_days(check):
    rows = [
        make_report(1, 0, 5),
        make_report(1, 0, 5),
        make_report(1, 0, 8),
        make_report(1, 1, 1),
    ]
    check(
        "duplicate_store_days",
        "store_id n_rows n_surplus n_versions min_sales max_sales",
        [(None, 2, 1, 1, None, None), (1, 3, 2, 2, 5, 8)],
        fact_store_daily=[*rows, make_report(None, 0, nan), make_report(None, 0)],
    )


def test_gaps_span_dates_with_no_reports(check):
    rows = [
        make_report(1, 0),
        make_report(1, 4),
        make_report(None, 1),
        make_report(2, 3),
        make_report(2, 5),
    ]
    check(
        "store_missing_dates",
        "store_id gap_start gap_end n_missing store_total_missing",
        [
            (1, day(1), day(3), 2, 3),
            (1, day(5), day(5), 1, 3),
            (2, day(0), day(1), 2, 3),
            (2, day(4), day(4), 1, 3),
        ],
        fact_store_daily=rows,
    )


def test_counts_calendar_field_mismatches(check):
    valid_row = make_report(1, 33, day_of_week=5, month_num=2, is_holiday=1)
    check(
        "calendar_field_check",
        "day_name day_of_week is_holiday n_rows n_wrong_weekday n_wrong_month n_wrong_holiday",
        [("Saturday", 5, 1, 3, 1, 0, 2)],
        fact_store_daily=[
            valid_row,
            valid_row | {"day_of_week": 6, "is_holiday": 0},
            valid_row | {"is_holiday": None},
        ],
        holiday_calendar=make_holidays(33, 33),
    )


def test_region_means_are_over_reports_not_stores(check):
    north_rows = [
        make_report(1, 0, 10, temp_c=0),
        make_report(1, 0, 20, temp_c=3),
        make_report(2, 0, nan, temp_c=9),
    ]
    check(
        "region_daily_drivers",
        "region_name n_stores net_sales units temp_c",
        [("north", 2, 30, 0, 4), ("unknown", 1, 12, 0, None)],
        fact_store_daily=[*north_rows, make_report(3, 0, 5), make_report(None, 0, 7)],
        dim_store=[{"store_id": store, "region_name": "north"} for store in (1, 2)],
    )


def test_top_and_bottom_stores_break_ties_by_id(check):
    sales = {1: [10], 2: [10], 3: [20, 40], 4: [40], 5: [50], 6: [60], 7: [None]}
    ranked = [(6, None), (5, None), (4, None), (3, sqrt(200)), (1, None), (2, None)]
    check(
        "top_bottom_stores",
        "list_name list_position store_id std_store_sales",
        [
            (name, position, *store)
            for name, stores in (("bottom", ranked[1:]), ("top", ranked[:5]))
            for position, store in enumerate(stores, 1)
        ],
        fact_store_daily=[
            row for store, values in sales.items() for row in series(store, values)
        ],
    )


@pytest.mark.parametrize(
    "name, columns, expected",
    [
        (
            "weekday_profile",
            "day_name n_values",
            [("Monday", 2, 15), ("Sunday", 0, None)],
        ),
        ("monthly_profile", "month_num n_values", [(1, 1, 10), (9, 2, 40)]),
        (
            "holiday_impact",
            "is_holiday n_rows avg_store_units",
            [(0, 1, None, 20), (1, 3, 3, 35)],
        ),
    ],
)
def test_profiles(check, name, columns, expected):
    rows = [
        make_report(1, 0, 10, store_units=2, is_holiday=1, day_of_week=4, month_num=1),
        make_report(None, 7, 20, is_holiday=0, month_num=9),
        make_report(1, None, 60, is_holiday=1, month_num=9),
        make_report(1, 6, nan, store_units=4, is_holiday=1),
    ]
    check(name, f"{columns} avg_store_sales", expected, fact_store_daily=rows)


def test_calendar_fill_imputes_drivers_from_chain_values(check):
    other_rows = [
        make_report(2, 1, 9, temp_c=4, is_holiday=0),
        make_report(None, 1, 9, temp_c=8, is_holiday=1),
    ]
    check(
        "store_calendar_fill",
        "day_of_week is_added net_sales temp_c is_holiday",
        [
            (0, False, 5, 1, None),
            (1, True, 0, 6, 1),
            (2, True, 0, None, None),
            (3, False, 0, 2, None),
        ],
        where="store_id = 1",
        fact_store_daily=[
            make_report(1, 0, 5, temp_c=1),
            make_report(1, 3, temp_c=2),
            *other_rows,
        ],
    )


def test_planned_drivers_use_latest_plan_and_fill_nulls_with_recent_means(check):
    plan = {"store_id": 1, "plan_date": day(9), "issued_at": 0}
    check(
        "store_planned_drivers",
        "step_no plan_id avg_discount_pct marketing_spend is_holiday day_of_week",
        [(1, 2, 0.2, 4, 0, 2), (2, None, None, 4, 1, 3)],
        where="step_no <= 2",
        fact_store_daily=[
            *(make_report(1, t, marketing_spend=t) for t in range(8)),
            make_report(1, 8),
        ],
        driver_plan=[
            plan | {"plan_id": 1, "avg_discount_pct": 0.1, "marketing_spend": 99},
            plan | {"plan_id": 2, "avg_discount_pct": 0.2},
        ],
        holiday_calendar=make_holidays(10),
    )


def test_periodic_series_decomposes_into_trend_and_seasonality(check):
    week = [5, 5, 10, 10, 10, 10, 20]
    check(
        "store_multiplicative_decomposition",
        "sale_date trend seasonal_index resid_index",
        [
            (
                day(t),
                10 if 3 <= t < 11 else None,
                sales / 10,
                1 if 3 <= t < 11 else None,
            )
            for t, sales in enumerate(week * 2)
        ],
        fact_store_daily=series(1, week * 2),
    )


def test_regresses_seasonal_amplitude_on_level(check):
    weeks = [[10] * 5 + [9, 11], [20] * 5 + [17, 23], [30] * 5 + [28, 32], [999]]
    check(
        "store_seasonal_amplitude_check",
        "store_id n_blocks mean_level mean_swing swing_slope swing_corr",
        [(1, 3, 20, 4, 0.1, 0.5), (2, 0, None, None, None, None)],
        fact_store_daily=series(1, sum(weeks, [])) + series(2, [1]),
    )


def test_detects_single_spike_in_constant_series(check):
    # The trend is defined for five weeks. Detrending the spike of 35 leaves 30 on its day and -5 on
    # six others. Weekly seasonality absorbs a fifth, giving residuals 24, -4 (x6), -6 (x4), 1 (x24).
    check(
        "store_residual_spikes",
        "sale_date net_sales resid z_score on_holiday",
        [(day(20), 135, 24, 24 / sqrt(840 / 34), True)],
        fact_store_daily=series(1, [100] * 20 + [135] + [100] * 20)
        + series(2, [7] * 41),
        holiday_calendar=make_holidays(20, 20),
    )


def test_baseline_errors_by_store_size_on_linear_trend(check):
    check(
        "baseline_error_by_store_size",
        "size_band model_name n_stores mae mean_actual mae_pct",
        [
            (1, "naive", 1, 0, 0, None),
            (1, "rolling_mean_7", 1, 0, 0, None),
            (1, "seasonal_naive_7", 1, 0, 0, None),
            (3, "naive", 1, 1, 51.5, 100 / 51.5),
            (3, "rolling_mean_7", 1, 4, 51.5, 400 / 51.5),
            (3, "seasonal_naive_7", 1, 7, 51.5, 700 / 51.5),
        ],
        fact_store_daily=series(1, range(97))
        + series(2, [0] * 97)
        + series(3, range(96)),
    )


def test_scorecard_uses_only_latest_forecast_version(check):
    check(
        "issued_forecast_scorecard",
        "forecaster n_scored mae rmse mape_pct mae_rank",
        [("budget", 2, 3.5, sqrt(12.5), 20, 2), ("tool", 1, 1, 1, 5, 1)],
        fact_store_daily=series(1, [10, 20, 40]),
        issued_forecasts=[
            make_issued_forecast(1, "budget", -1, [0, 0, 0]),
            make_issued_forecast(2, "BUDGET ", -1, [13, None, 36, 50]),
            make_issued_forecast(3, "tool", 0, [21, nan]),
        ],
    )


def test_skill_baseline_uses_only_data_available_at_forecast_origin(check):
    check(
        "issued_forecast_skill",
        "horizon_week n_scored forecast_mae baseline_mae mae_ratio",
        [(1, 2, 1.5, 7, 1.5 / 7), (2, 1, 7, 14, 0.5)],
        fact_store_daily=series(1, range(15)),
        issued_forecasts=[
            make_issued_forecast(1, "tool", 6, [8, *[None] * 5, 15, 21, 99])
        ],
    )


def test_aggregates_product_rows_by_store_and_day(check):
    check(
        "product_store_day_rollup",
        "n_products net_sales units avg_discount_pct promo_sku_share stockout_sku_share",
        [(2, 20, 2, 0.2, 0.5, 0)],
        fact_store_product_daily=[
            make_product_sale(0, 3, net_sales=30, discount_pct=0.3, is_promo=1),
            make_product_sale(0, -1, net_sales=-10, discount_pct=0.3, is_promo=1),
            make_product_sale(0, None, product=2, net_sales=nan, discount_pct=0),
            make_product_sale(0, 9, product=None, is_stockout=1),
        ],
    )


def test_sparsity_counts_zero_demand_days_through_last_table_date(check):
    check(
        "product_demand_sparsity",
        "product_id n_days n_demand_days idle_share mean_demand std_demand longest_idle_run",
        [(1, 10, 2, 0.8, 3, sqrt(2), 6), (2, 1, 1, 0, 5, None, 0)],
        fact_store_product_daily=[
            make_product_sale(0, 2),
            make_product_sale(3, 1),
            make_product_sale(3, 3),
            make_product_sale(5, -1),
            make_product_sale(9, 5, product=2),
        ],
    )


def test_promotion_lift_excludes_stockouts_and_includes_zero_demand_days(check):
    check(
        "product_promo_impact",
        "category promo_days regular_days avg_promo_units avg_regular_units promo_lift",
        [("Tea ", 1, 4, 6, 1.5, 4)],
        fact_store_product_daily=[
            make_product_sale(0, 2),
            make_product_sale(1, 5, is_promo=1),
            make_product_sale(1, 1),
            make_product_sale(2, 50, is_promo=1, is_stockout=1),
            make_product_sale(4, 4, store=2),
        ],
        dim_product=[{"product_id": 1, "category": "Tea "}],
    )


def test_estimates_lost_demand_per_stockout_period(check):
    stockout_rows = [
        make_product_sale(t, n, is_stockout=1)
        for t, n in ((0, 0), (3, 1), (4, 0), (6, 9))
    ]
    check(
        "product_stockout_spells",
        "start_date n_days units_sold usual_units lost_units",
        [(day(0), 1, 0, None, None), (day(3), 2, 1, 3, 5), (day(6), 1, 9, 2, 0)],
        fact_store_product_daily=[make_product_sale(1, 6), *stockout_rows],
    )


def test_ranks_baseline_forecasts_on_sparse_series(check):
    check(
        "product_baseline_leaderboard",
        "mae_rank model_name n_scored mae rmse",
        [
            (1, "naive", 2, 1.5, sqrt(4.5)),
            (2, "rolling_mean_7", 2, 2, sqrt(5)),
            (3, "seasonal_naive_7", 2, 5, sqrt(29)),
        ],
        fact_store_product_daily=[
            make_product_sale(0, 7),
            make_product_sale(8, 3),
            make_product_sale(5, 1, product=2),
        ],
    )


def test_each_export_is_audited_against_its_own_header(check):
    first_file_lines = [
        "",
        'id, " a,""b"" " ,id',
        "7,NA,id",
        "007, x ,",
        '7,"x",id',
        "cut off",
        "1,2,3,4",
    ]
    lines = [(1, text) for text in first_file_lines] + [(-2, "null")]
    check(
        "raw_export_audit_job",
        "file_id column_no column_name n_columns n_rows n_malformed n_missing n_distinct",
        [
            (-2, 1, "null", 1, 0, 0, 0, 0),
            (1, 1, "id", 3, 3, 2, 0, 2),
            (1, 2, 'a,"b"', 3, 3, 2, 1, 1),
            (1, 3, "id", 3, 3, 2, 1, 1),
        ],
        store_daily_csv=[
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, (file_id, text) in reversed(list(enumerate(lines)))
        ],
    )


def test_driver_imputation_falls_back_to_region_chain_history_then_zero(check):
    observed_rows = [
        make_report(2, 1, temp_c=2),
        make_report(2, 1, temp_c=4),
        make_report(3, 1, temp_c=9),
    ]
    rows_to_impute = [
        make_report(4, 1),
        *(make_report(1, t, temp_c=nan) for t in (0, 1, 5)),
    ]
    check(
        "driver_imputation_job",
        "store_id sale_date temp_c n_from_region n_from_chain n_from_past n_zeroed",
        [
            (1, day(0), 0, 0, 0, 0, 7),
            (1, day(1), 3, 1, 0, 0, 6),
            (1, day(5), 3, 0, 0, 1, 6),
            (3, day(1), 9, 0, 0, 0, 6),
            (4, day(1), 6, 0, 1, 0, 6),
        ],
        where="store_id != 2",
        fact_store_daily=observed_rows + rows_to_impute,
        dim_store=[
            {"store_id": n, "region_name": "north" if n < 3 else None}
            for n in range(1, 5)
        ],
    )


def test_calendar_regression_recovers_known_components(check):
    def yearly_effect(t: int) -> float:
        return 30 * sin(4 * pi * t / 365.25)

    def sales(t: int) -> float:
        return (
            500 + t / 10 + 20 * (t % 7 == 5) + yearly_effect(t) + 70 * (t in (100, 838))
        )

    weekday_rows = [make_report(2, t, 9) for t in range(600, 838) if t % 7 < 5] + [
        make_report(2, 838, 1)
    ]
    check(
        "store_yearly_seasonal_forecast",
        "store_id sale_date forecast yearly_effect holiday_effect",
        [
            (1, day(837), sales(837), yearly_effect(837), 0),
            (1, day(838), sales(838), yearly_effect(838), 70),
            (2, day(837), 9, 0, 0),
            (2, day(838), None, 0, 0),
        ],
        where=f"sale_date >= '{day(837)}'",
        fact_store_daily=series(1, map(sales, range(839))) + weekday_rows,
        holiday_calendar=make_holidays(100, 838),
    )
