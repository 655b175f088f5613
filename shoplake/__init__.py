"""shoplake: online-store analytics on Spark.

Turns raw store data (orders with nested JSON line items, customers, products,
variants, refunds, ad spend, FX rates and a hand-kept cost sheet) into staged
views, marts, data-quality reports and dashboard figures, all as lazy
DataFrame plans over built-in Spark expressions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
