"""Euro figures, margins, refunds and cohorts against plain-Python restatements."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from shoplake import jobs

ZERO = Decimal("0")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def shop(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    tables = {t: brute.rows(f"{folder}/{t}.parquet")
              for t in ("shop_orders", "shop_customers", "order_refunds", "product_margins", "fx_rates")}
    return folder, tables, brute.eur_converter(tables["fx_rates"])


def _keyed(rows, keys=1):
    return {tuple(r)[:keys] if keys > 1 else r[0]: tuple(r)[keys:] for r in rows}


def _sold_lines(tables, to_eur):
    """Completed lines with their revenue in euros, where it is known, and their unit cost."""
    costs = defaultdict(set)
    for r in tables["product_margins"]:
        if r["product_id"] is not None and r["cogs_eur"] is not None:
            costs[r["product_id"].strip(" ")].add(r["cogs_eur"])
    for line in brute.stg_order_lines(tables["shop_orders"]):
        eur = to_eur(line["line_total"], line["currency"], line["order_date"])
        if line["is_completed"] and eur is not None:
            known = costs[line["product_id"]]
            yield line, eur, next(iter(known)) if len(known) == 1 else None


def test_revenue_monthly_eur(spark, shop):
    folder, tables, to_eur = shop
    months = defaultdict(list)
    for o in brute.stg_orders(tables["shop_orders"]):
        if o["is_completed"]:
            months[o["order_month"]].append((o, to_eur(o["total_price"], o["currency"], o["order_date"])))
    want = {m: (len({o["order_id"] for o, _ in rows}), brute.sum_or_none([eur for _, eur in rows]),
                sum(o["total_price"] is not None and eur is None for o, eur in rows)) for m, rows in months.items()}
    assert _keyed(jobs.revenue_monthly_eur(spark, folder).collect()) == want


def test_product_margin(spark, shop):
    folder, tables, to_eur = shop
    products = defaultdict(list)
    for line, eur, cost in _sold_lines(tables, to_eur):
        if line["product_id"] is not None:
            products[line["product_id"]].append((line["quantity"], eur, cost))
    want = {}
    for product, rows in products.items():
        units, revenue, cost = sum(r[0] for r in rows), sum(r[1] for r in rows), rows[0][2]
        margin = None if cost is None else revenue - units * cost
        share = brute.round4(margin / revenue) if margin is not None and revenue else None
        want[product] = (units, revenue, cost, None if cost is None else units * cost, margin, share)
    assert _keyed(jobs.product_margin(spark, folder).collect()) == want


def test_monthly_margin(spark, shop):
    folder, tables, to_eur = shop
    months = defaultdict(list)
    for line, eur, cost in _sold_lines(tables, to_eur):
        months[line["order_month"]].append((line["quantity"], eur, cost))
    want = {}
    for month, rows in months.items():
        revenue = sum(r[1] for r in rows)
        costed = sum((r[1] for r in rows if r[2] is not None), ZERO)
        cost = sum((r[0] * r[2] for r in rows if r[2] is not None), ZERO)
        want[month] = (revenue, costed, cost, costed - cost, revenue - costed,
                       brute.round4((costed - cost) / costed) if costed else None)
    assert _keyed(jobs.monthly_margin(spark, folder).collect()) == want


def test_refund_status_mismatch(spark, shop):
    folder, tables, _ = shop
    orders, refunds, refunded = {}, {}, Counter()
    for o in tables["shop_orders"]:
        if o["id"] is not None and (o["id"] not in orders or o["updated_at"] > orders[o["id"]]["updated_at"]):
            orders[o["id"]] = o
    for r in tables["order_refunds"]:
        version = (r["created_at"], r["order_id"], r["transactions"])
        if r["id"] is not None and (r["id"] not in refunds or version > refunds[r["id"]]):
            refunds[r["id"]] = version
    for _, order, text in refunds.values():
        payments = brute.parse(text)
        for p in payments if isinstance(payments, list) else []:
            if brute.scalar(p, "kind") == "refund" and brute.scalar(p, "status") == "success":
                refunded[order] += Decimal(brute.scalar(p, "amount") or 0)
    want = {}
    for i, o in orders.items():
        status, amount = o["financial_status"], refunded[i]
        if status in ("refunded", "partially_refunded"):
            issue = "refund_missing" if amount == 0 else \
                "refund_not_full" if status == "refunded" and amount != o["total_price"] else None
        else:
            issue = "refund_on_unrefunded" if amount > 0 else None
        if issue:
            want[i] = (status, o["total_price"], amount, issue)
    assert _keyed(jobs.refund_status_mismatch(spark, folder).collect()) == want


def test_cohort_revenue(spark, shop):
    folder, tables, _ = shop
    joined = {}
    for c in tables["shop_customers"]:
        if c["id"] is not None and c["created_at"] is not None:
            joined[str(c["id"])] = min(joined.get(str(c["id"]), c["created_at"]), c["created_at"])
    cohorts = {c: brute.month(brute.utc_day(at)) for c, at in joined.items()}
    sizes, cells = Counter(cohorts.values()), defaultdict(list)
    for o in brute.stg_orders(tables["shop_orders"]):
        start, month = cohorts.get(o["customer_id"]), o["order_month"]
        if o["is_completed"] and start and month and month >= start:
            cells[start, 12 * (month.year - start.year) + month.month - start.month].append(o["total_price"] or ZERO)
    want = {(start, since): (sizes[start], sum(prices), brute.round2(
        sum(sum(p) for (s, n), p in cells.items() if s == start and n <= since) / Decimal(sizes[start])))
        for (start, since), prices in cells.items()}
    got = _keyed(jobs.cohort_revenue(spark, folder).collect(), 2)
    assert {k: (n, revenue or ZERO, each) for k, (n, revenue, each) in got.items()} == want
