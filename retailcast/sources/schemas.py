"""Schema definitions and validation for input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from retailcast.columns import CALENDAR_FIELDS, DRIVERS, STORE


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


def with_store_codes(schema: StructType) -> StructType:
    """Return ``schema`` with a string store ID, for chains that use store codes such as S001."""
    store_code_field = StructField(STORE, StringType())
    return StructType(
        [store_code_field if field.name == STORE else field for field in schema]
    )


DAILY_REPORT = StructType(
    _fields(
        store_id=LongType(),
        sale_date=DateType(),
        store_net_sales=DoubleType(),
        store_units=LongType(),
        **dict.fromkeys(DRIVERS, DoubleType()),
        **dict.fromkeys(CALENDAR_FIELDS, IntegerType()),
    )
)
REPORT_COLUMNS = tuple(DAILY_REPORT.names)
DAILY_REPORT_WITH_STORE_CODES = with_store_codes(DAILY_REPORT)

# Maps daily report column names to their CSV export header names.
EXPORT_HEADINGS = {
    "store_id": "StoreID",
    "sale_date": "Date",
    "store_net_sales": "StoreNetSales",
    "store_units": "StoreUnits",
    "avg_discount_pct": "AvgDiscountPct",
    "promo_sku_share": "PromoSKUShare",
    "stockout_sku_share": "StockoutSKUShare",
    "marketing_spend": "MarketingSpendRegionDay",
    "temp_c": "TempC",
    "rain_mm": "RainMM",
    "humidity_pct": "HumidityPct",
    "is_holiday": "IsHoliday",
    "day_of_week": "DayOfWeek",
    "month_num": "Month",
    "remark": "Remark",
}

FEED_MESSAGE = StructType(
    _fields(message_id=LongType(), received_at=TimestampNTZType())
    + DAILY_REPORT.fields
    + _fields(remark=StringType())
)

TABLES = {
    "fact_store_daily": DAILY_REPORT,
    "store_daily_feed": FEED_MESSAGE,
    "fact_store_product_daily": StructType(
        _fields(
            store_id=LongType(),
            product_id=LongType(),
            sale_date=DateType(),
            units=LongType(),
            net_sales=DoubleType(),
            discount_pct=DoubleType(),
            is_promo=IntegerType(),
            is_stockout=IntegerType(),
        )
    ),
    "store_daily_csv": StructType(
        _fields(file_id=LongType(), line_no=LongType(), line_text=StringType())
    ),
    "driver_plan": StructType(
        _fields(
            plan_id=LongType(),
            store_id=LongType(),
            plan_date=DateType(),
            issued_at=TimestampNTZType(),
            avg_discount_pct=DoubleType(),
            promo_sku_share=DoubleType(),
            marketing_spend=DoubleType(),
        )
    ),
    "issued_forecasts": StructType(
        _fields(
            forecast_id=LongType(),
            store_id=LongType(),
            forecaster=StringType(),
            origin_date=DateType(),
            daily_sales=ArrayType(DoubleType()),
        )
    ),
    "dim_store": StructType(
        _fields(
            store_id=LongType(),
            store_name=StringType(),
            region_name=StringType(),
            store_format=StringType(),
            opened_on=DateType(),
        )
    ),
    "dim_product": StructType(
        _fields(
            product_id=LongType(),
            product_name=StringType(),
            category=StringType(),
            list_price=DoubleType(),
        )
    ),
    "holiday_calendar": StructType(
        _fields(holiday_date=DateType(), holiday_name=StringType())
    ),
}


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing from ``source``."""
    available_cols = set(actual_cols)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing_cols)}")


def require_schema(df: DataFrame, schema: StructType, source: str) -> None:
    """Raise ``SchemaError`` if a ``schema`` column is missing from ``df`` or has the wrong type."""
    require_columns(df.columns, schema.names, source)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{source} has columns of the wrong type: {'; '.join(mismatches)}"
        )
