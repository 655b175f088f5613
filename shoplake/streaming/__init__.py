"""Near-real-time maintenance of the newest-version tables and the marts built on them."""

from shoplake.streaming.orders import (
    stream_customer_ltv,
    stream_newest_versions,
    stream_revenue_monthly,
)

__all__ = ["stream_customer_ltv", "stream_newest_versions", "stream_revenue_monthly"]
