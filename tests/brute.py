"""Plain-Python restatements of the staging rules and marts, used as test oracles.

They read the Parquet files with pyarrow and compute row by row, sharing no code with
the Spark implementation.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse(doc):
    if doc is None:
        return None
    try:
        return json.loads(doc, parse_float=str)
    except ValueError:
        return None


def scalar(d, key):
    if not isinstance(d, dict):
        return None
    v = d.get(key)
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def utc_day(ts):
    return None if ts is None else ts.astimezone(timezone.utc).date()


def month(d):
    return None if d is None else d.replace(day=1)


def stg_orders(raw: list[dict]) -> list[dict]:
    out = []
    for r in raw:
        if r["id"] is None or r["deleted_at"] is not None:
            continue
        d = utc_day(r["created_at"])
        bill = parse(r["billing_address"])
        out.append({
            "order_id": str(r["id"]), "customer_id": scalar(parse(r["customer"]), "id"),
            "order_date": d, "order_month": month(d), "is_completed": r["financial_status"] == "paid",
            "total_price": r["total_price"], "total_discounts": r["total_discounts"], "total_tax": r["total_tax"],
            "billing_city": scalar(bill, "city"), "billing_country": scalar(bill, "country_code"),
            "tags": r["tags"], "line_items": r["line_items"], "currency": r["currency"],
            "source_name": r["source_name"], "landing_site": r["landing_site"],
        })
    return out


def stg_order_lines(raw: list[dict]) -> list[dict]:
    out = []
    for r in raw:
        if r["id"] is None or r["deleted_at"] is not None:
            continue
        items = parse(r["line_items"])
        if not isinstance(items, list):
            continue
        d = utc_day(r["created_at"])
        for e in items:
            q = scalar(e, "quantity")
            p = scalar(e, "price")
            qty = None if q is None else int(q)
            price = None if p is None else Decimal(p).quantize(Decimal("0.01"))
            out.append({
                "order_id": str(r["id"]), "order_date": d, "order_month": month(d),
                "is_completed": r["financial_status"] == "paid",
                "line_item_id": scalar(e, "id"), "currency": r["currency"],
                "product_id": scalar(e, "product_id"), "variant_id": scalar(e, "variant_id"), "vendor": scalar(e, "vendor"),
                "quantity": qty, "unit_price": price,
                "line_total": None if qty is None or price is None else qty * price,
            })
    return out


def round2(x):
    return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def round4(x):
    return None if x is None else x.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def mean(values):
    vals = [v for v in values if v is not None]
    return round2(Decimal(sum(vals)) / len(vals)) if vals else None


def sum_or_none(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def eur_converter(fx):
    """Function of an amount, its currency and a day; None without a rate on or before the day."""
    rates = defaultdict(dict)
    for r in fx:
        rates[r["quote_currency"]][r["rate_date"]] = r["rate"]

    def convert(amount, currency, day):
        if currency == "EUR":
            return amount
        days = [d for d in rates[currency] if day is not None and d <= day]
        return round2(amount / rates[currency][max(days)]) if days and amount is not None else None

    return convert


def units_by_order(lines):
    u = defaultdict(list)
    for l in lines:
        if l["is_completed"]:
            u[l["order_id"]].append(l["quantity"])
    return {k: sum_or_none(v) for k, v in u.items()}


def revenue_monthly(orders, lines):
    units = units_by_order(lines)
    by = defaultdict(list)
    for o in orders:
        if o["is_completed"]:
            by[o["order_month"]].append(o)
    out = {}
    for m, os_ in by.items():
        gross = sum_or_none([o["total_price"] for o in os_])
        disc = sum_or_none([o["total_discounts"] for o in os_])
        out[m] = {
            "total_orders": len({o["order_id"] for o in os_}),
            "unique_customers": len({o["customer_id"] for o in os_ if o["customer_id"] is not None}),
            "total_items_sold": sum_or_none([units.get(o["order_id"]) for o in os_]),
            "gross_revenue": gross, "total_discounts": disc,
            "net_revenue": None if gross is None or disc is None else gross - disc,
            "total_tax": sum_or_none([o["total_tax"] for o in os_]),
            "avg_order_value": mean([o["total_price"] for o in os_]),
            "countries": Counter(o["billing_country"] for o in os_),
            "cities": Counter(o["billing_city"] for o in os_),
        }
    return out


def customer_ltv(orders, lines, fanout=True):
    """Per customer over (order row, line) pairs, as a left join of orders to lines."""
    by_order = defaultdict(list)
    for l in lines:
        if l["is_completed"]:
            by_order[l["order_id"]].append(l)
    pairs = defaultdict(list)
    own_rows = defaultdict(list)
    for o in orders:
        if not o["is_completed"] or o["customer_id"] is None:
            continue
        own_rows[o["customer_id"]].append(o)
        for l in by_order.get(o["order_id"]) or [None]:
            pairs[o["customer_id"]].append((o, l))
    out = {}
    for cid, ps in pairs.items():
        prices = [o["total_price"] for o, _ in ps] if fanout else [o["total_price"] for o in own_rows[cid]]
        vendors = Counter(l["vendor"] if l else None for _, l in ps)
        top = max(vendors.values())
        dates = [o["order_date"] for o, _ in ps if o["order_date"] is not None]
        first = min(dates) if dates else None
        last = max(dates) if dates else None
        out[cid] = {
            "total_orders": len({o["order_id"] for o, _ in ps}),
            "first_order_date": first, "last_order_date": last,
            "total_revenue": sum_or_none(prices) or Decimal("0"),
            "avg_order_value": mean(prices) or Decimal("0"),
            "days_active": (last - first).days if dates else 0,
            "total_items_bought": sum_or_none([l["quantity"] for _, l in ps if l]) or 0,
            "unique_products_bought": len({l["product_id"] for _, l in ps if l and l["product_id"] is not None}),
            "top_vendors": {v for v, n in vendors.items() if n == top},
            "top_count": top,
        }
    return out
