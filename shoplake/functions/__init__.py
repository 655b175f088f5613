"""Column-level building blocks: JSON extraction, dates, flags, money and text keys.

Every function returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from shoplake.functions.columns import (
    channel_by_order_id,
    contains_ci,
    is_paid,
    ltv_tier,
    month_label,
    month_start,
    months_between_months,
    round_money,
    round_share,
    safe_ratio,
    to_money,
    utc_date,
)
from shoplake.functions.json import (
    json_array,
    json_is_array,
    json_is_number,
    json_is_object,
    json_scalar,
    parse_json_text,
)
from shoplake.functions.text import casefold_key, digits_key, query_param, url_param_decode

__all__ = [
    "casefold_key",
    "channel_by_order_id",
    "contains_ci",
    "digits_key",
    "is_paid",
    "json_array",
    "json_is_array",
    "json_is_number",
    "json_is_object",
    "json_scalar",
    "ltv_tier",
    "month_label",
    "month_start",
    "months_between_months",
    "parse_json_text",
    "query_param",
    "round_money",
    "round_share",
    "safe_ratio",
    "to_money",
    "url_param_decode",
    "utc_date",
]
