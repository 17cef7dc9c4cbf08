"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from tallyhouse.functions.codes import (
    ORDER_CHANNELS, REGION_BY_CITY, SERVICE_PREFIX_RULES, SERVICE_TILL_RULES,
    TABLE_TYPES, decode, order_channel, region, service_type, table_type)
from tallyhouse.functions.dates import (
    business_date, is_business_date, is_time_of_day, month_start,
    padded_weekday, parse_iso_timestamp)
from tallyhouse.functions.numbers import exact_mean, parse_rating
from tallyhouse.functions.text import concat_text

__all__ = [
    "ORDER_CHANNELS", "REGION_BY_CITY", "SERVICE_PREFIX_RULES", "SERVICE_TILL_RULES",
    "TABLE_TYPES", "business_date", "concat_text", "decode", "exact_mean", "is_business_date",
    "is_time_of_day", "month_start", "order_channel", "padded_weekday", "parse_iso_timestamp",
    "parse_rating", "region", "service_type", "table_type",
]
