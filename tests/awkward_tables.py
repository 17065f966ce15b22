"""Small synthetic input tables covering the edge cases and data quality issues of real feeds."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from retailcast.sources.exports import EXPECTED_HEADER
from retailcast.sources.schemas import TABLES
from tests.support import day

N_DAYS = 330
HOLIDAYS = (0, 45, 90, 120, 185, 250, 300, 335)
WEEKLY_PATTERN = (0.8, 0.8, 0.9, 1.0, 1.2, 1.6, 1.3)

CONSTANT_STORE = 5
SILENT_STORE = 6
PERIODIC_STORE = 7
NEW_STORE = 12
# An id that cannot be represented exactly as a double.
LARGE_ID_STORE = 2**53 + 1


def make_report(rng: random.Random, store_id: int | None, t: int, **overrides) -> dict:
    """Generate a realistic daily report with weekday, holiday and promotion effects on sales."""
    promo_share = rng.uniform(0, 0.4)
    base_sales = 1000 * (1 + (store_id or 0) % 5)
    lift = WEEKLY_PATTERN[t % 7] * (1 + promo_share) * (1.5 if t in HOLIDAYS else 1)
    return {
        "store_id": store_id,
        "sale_date": day(t),
        "store_net_sales": round(base_sales * lift * rng.gauss(1, 0.03), 2),
        "store_units": rng.randint(50, 500),
        "avg_discount_pct": rng.uniform(0, 0.1),
        "promo_sku_share": promo_share,
        "stockout_sku_share": rng.uniform(0, 0.05),
        "marketing_spend": rng.uniform(500, 900),
        "temp_c": rng.uniform(-5, 30),
        "rain_mm": max(0.0, rng.gauss(0, 3)),
        "humidity_pct": rng.uniform(30, 90),
        "is_holiday": int(t in HOLIDAYS),
        "day_of_week": t % 7,
        "month_num": day(t).month,
    } | overrides


def _inject_missing_values(rng: random.Random, row: dict, rate: float) -> dict:
    """Randomly replace values with null; doubles become null or NaN with equal probability."""
    missing_values = {
        name: rng.choice([None, math.nan]) if isinstance(value, float) else None
        for name, value in row.items()
        if rng.random() < rate
    }
    return row | missing_values


def _make_reports(rng: random.Random) -> list[dict]:
    open_days = [t for t in range(N_DAYS) if t != 40]
    rows = [
        _inject_missing_values(rng, make_report(rng, store_id, t), 0.005)
        for store_id in (1, 2, LARGE_ID_STORE)
        for t in open_days
    ]
    rows += [
        make_report(rng, 3, t) for t in open_days if t % 7 != 6 and not 100 <= t < 130
    ]
    rows += [make_report(rng, -4, t, rain_mm=0.1) for t in open_days[:200]]
    rows += rng.sample(rows, 25) + [
        make_report(rng, 1, t) for t in rng.sample(open_days, 10)
    ]
    rows += [make_report(rng, 2, 77, store_net_sales=-3.5)] * 40
    rows += [
        make_report(rng, CONSTANT_STORE, t, store_net_sales=750.1) for t in open_days
    ]
    rows += [make_report(rng, SILENT_STORE, t, store_net_sales=None) for t in open_days]
    rows += [
        make_report(rng, PERIODIC_STORE, t, store_net_sales=100.0 + t % 7)
        for t in open_days[50:]
    ]
    rows += [make_report(rng, 8, t, humidity_pct=None) for t in open_days[150:]]
    for store_id, n_days in {
        9: 1,
        10: 7,
        11: 13,
        NEW_STORE: 60,
        13: 97,
        14: 34,
    }.items():
        rows += [make_report(rng, store_id, t) for t in open_days[-n_days:]]
    rows += [make_report(rng, 15, 3, sale_date=None), make_report(rng, None, -9)]
    rows += [dict.fromkeys(rows[0])] * 2
    return [
        row | {"temp_c": None} if row["sale_date"] == day(310) else row for row in rows
    ]


def _make_product_sales(rng: random.Random) -> list[dict]:
    rows = []
    for store_id, product_id in [
        (s, p) for s in (1, 2, LARGE_ID_STORE) for p in range(1, 6)
    ]:
        is_stockout = False
        for t in range(rng.choice([0, 0, 60, 150, 195]), 200):
            is_stockout = rng.random() < (0.6 if is_stockout else 0.05)
            is_promo = rng.random() < 0.1
            if is_stockout or is_promo or rng.random() < 1 / product_id**2:
                units = (
                    rng.randint(0, 1)
                    if is_stockout
                    else rng.randint(-1, 6) + 8 * is_promo
                )
                values = (
                    store_id,
                    product_id,
                    day(t),
                    units,
                    2.5 * units,
                    rng.random() / 4,
                )
                row = dict(zip(TABLES["fact_store_product_daily"].names, values))
                row |= {"is_promo": int(is_promo), "is_stockout": int(is_stockout)}
                rows.append(_inject_missing_values(rng, row, 0.02))
    never_in_stock = {"store_id": 1, "product_id": 9, "units": 0, "is_stockout": 1}
    rows += rng.sample(rows, 30)
    return rows + [never_in_stock | {"sale_date": day(t)} for t in (198, 199)]


def _make_timestamp(t: int, hour: int) -> datetime.datetime:
    return datetime.datetime.combine(day(t), datetime.time(hour))


def _make_feed(rng: random.Random) -> list[dict]:
    keys = [
        (store_id, t)
        for store_id in (1, 2, LARGE_ID_STORE)
        for t in range(N_DAYS - 35, N_DAYS + 5)
    ]
    keys += [
        (1, 2),
        (1, 40),
        (2, -20),
        (3, 110),
        (3, 111),
        (3, 200),
        (9, N_DAYS),
        (99, N_DAYS),
    ]
    keys += rng.choices(keys, k=80)
    rows = [
        _inject_missing_values(rng, make_report(rng, store_id, t), 0.03)
        | {
            "message_id": message_id,
            "received_at": _make_timestamp(
                max(t, N_DAYS - 35) + rng.choice([0, 1, 1, 4]), rng.choice([0, 23])
            ),
            "remark": rng.choice([None, "größe 再送"]),
        }
        for message_id, (store_id, t) in zip(
            rng.sample(range(2**60, 2**60 + 999), 999), keys
        )
    ]
    return rows + rng.choices(rows, k=40)


def _make_export_lines(rng: random.Random) -> list[dict]:
    # Synthetic test data with deliberately malformed values and lines.
    invalid = [
        "",
        " ",
        "n/a",
        "NaN",
        "1d",
        "0x1A",
        '"12,5"',
        "１２",
        "1e",
        "-",
        ".",
        "\t5",
    ]
    invalid += ["2024-02-30", "1e999"]
    edge_cases = [
        " 7 ",
        '"8"',
        '" 9 "',
        "+3",
        "-0",
        "1.",
        ".5",
        "2.5E+02",
        "3000000000",
        "9" * 20,
    ]
    remarks = [
        "",
        "plain",
        '"a, b"',
        '"said ""x,"" twice"',
        '"' + "long, " * 5000 + '"',
    ]
    rows = []
    for file_id in range(4):
        lines = [EXPECTED_HEADER, "", "   ", "1001", "," * 30_000, EXPECTED_HEADER]
        for t in range(40):
            fields = [str(value) for value in make_report(rng, file_id, t % 9).values()]
            fields = [
                rng.choice(invalid + edge_cases) if rng.random() < 0.1 else text
                for text in fields
            ]
            fields = [*fields, rng.choice(remarks), "0"][
                : rng.choice([14, 16] + [15] * 10)
            ]
            lines += [",".join(fields)] * rng.choice([1, 1, 1, 2])
        rows += [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows


def _make_plans(rng: random.Random) -> list[dict]:
    plan_columns = ("avg_discount_pct", "promo_sku_share", "marketing_spend")
    return [
        _inject_missing_values(
            rng, {name: make_report(rng, 1, 0)[name] for name in plan_columns}, 0.3
        )
        | {
            "plan_id": plan_id,
            "store_id": rng.choice([1, 2, 9, 99]),
            "plan_date": day(N_DAYS + rng.randint(-3, 33)),
            "issued_at": _make_timestamp(N_DAYS - rng.randint(1, 2), 9),
        }
        for plan_id in range(200)
    ]


def _make_issued_forecasts(rng: random.Random) -> list[dict]:
    def make_daily_sales() -> list | None:
        values = [
            rng.choice([None, math.nan, *[rng.uniform(1e3, 5e3)] * 10])
            for _ in range(25)
        ]
        return rng.choice([None, [], values[:5], values, values, values])

    return [
        {
            "forecast_id": forecast_id,
            "store_id": rng.choice([1, 3, CONSTANT_STORE, LARGE_ID_STORE, 99]),
            "forecaster": rng.choice(["budget", "BUDGET", "manager ", "Étoile"]),
            "origin_date": day(N_DAYS - rng.choice([10, 24, 38])),
            "daily_sales": make_daily_sales(),
        }
        for forecast_id in range(90)
    ]


def build(seed: int = 11) -> dict[str, list[dict]]:
    """Generate the rows of every table, in shuffled order."""
    rng = random.Random(seed)
    regions = {
        1: "North",
        2: "north",
        3: "Süd",
        5: None,
        6: "unknown",
        7: "North",
        77: "East",
    }
    tables = {
        "fact_store_daily": _make_reports(rng),
        "fact_store_product_daily": _make_product_sales(rng),
        "store_daily_feed": _make_feed(rng),
        "store_daily_csv": _make_export_lines(rng),
        "driver_plan": _make_plans(rng),
        "issued_forecasts": _make_issued_forecasts(rng),
        "dim_store": [
            {"store_id": key, "region_name": name} for key, name in regions.items()
        ],
        "dim_product": [
            {"product_id": key, "category": name}
            for key, name in {1: "Dairy ", 2: "dairy", 3: None, 77: "Unsold"}.items()
        ],
        "holiday_calendar": [
            {"holiday_date": day(t), "holiday_name": f"Holiday {index}"}
            for index, t in enumerate((*HOLIDAYS, 120, 335))
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def forty_days() -> dict[str, list[dict]]:
    """Generate tables spanning 40 days for one store and one product."""
    rng = random.Random(0)
    return {
        "fact_store_daily": [make_report(rng, 1, t) for t in range(40)],
        "fact_store_product_daily": [
            {"store_id": 1, "product_id": 1, "sale_date": day(t), "units": 2}
            for t in (0, 39)
        ],
    }


def make_tables_with_changed_sales(since: datetime.date) -> dict[str, list[dict]]:
    """Build the default tables with reports reordered and store sales changed from ``since`` on."""
    tables = build()
    tables["fact_store_daily"] = [
        (
            row | {"store_net_sales": 12345.0}
            if (row["sale_date"] or day(0)) >= since
            else row
        )
        for row in reversed(tables["fact_store_daily"])
    ]
    return tables


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
