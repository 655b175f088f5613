"""Client reports, product reports and releases against plain-Python restatements."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from shoplake import jobs

ZERO = Decimal("0.00")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def shop(data_dir, request):
    folder = f"{data_dir}/{request.param}"
    names = ("shop_orders", "shop_customers", "order_refunds", "fx_rates", "ad_spend", "campaign_links", "product_margins")
    tables = {n: brute.rows(f"{folder}/{n}.parquet") for n in names}
    return tables | {"folder": folder, "eur": brute.eur_converter(tables["fx_rates"]),
                     "orders": [o for o in brute.stg_orders(tables["shop_orders"]) if o["is_completed"]],
                     "lines": [l for l in brute.stg_order_lines(tables["shop_orders"]) if l["is_completed"]]}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _spend(shop):
    """(month, campaign, euros) of the latest figure of each campaign and day."""
    latest = {}
    for r in shop["ad_spend"]:
        key = (r["campaign_id"], r["spend_date"])
        if key not in latest or r["fetched_at"] > latest[key]["fetched_at"]:
            latest[key] = r
    found = ((brute.month(r["spend_date"]), r["campaign_id"], shop["eur"](r["spend"], r["currency"], r["spend_date"])) for r in latest.values())
    return [f for f in found if f[2] is not None]


def _costs(shop):
    costs = defaultdict(set)
    for r in shop["product_margins"]:
        costs[r["product_id"].strip(" ")].add(r["cogs_eur"])
    return {p: (c - {None}).pop() for p, c in costs.items() if len(c - {None}) == 1}


def _margins(shop, by):
    costs, cells = _costs(shop), defaultdict(lambda: [0, ZERO, ZERO, ZERO])
    for l in shop["lines"]:
        revenue = shop["eur"](l["line_total"], l["currency"], l["order_date"])
        if l["line_total"] is not None and revenue is not None:
            cell, cost = cells[by(l)], costs.get(l["product_id"])
            cell[0] += l["quantity"]
            cell[1] += revenue
            if cost is not None:
                cell[2] += revenue
                cell[3] += l["quantity"] * cost
    return {k: (n, all_, costed, cost, costed - cost, all_ - costed, brute.round4((costed - cost) / costed) if costed else None)
            for k, (n, all_, costed, cost) in cells.items()}


def test_vendor_margin_monthly(spark, shop):
    want = _margins(shop, lambda l: (l["order_month"], l["vendor"] and l["vendor"].strip().lower()))
    assert _rows(jobs.vendor_margin_monthly(spark, shop["folder"])) == sorted((k + v for k, v in want.items()), key=repr)


def test_monthly_report(spark, shop, tmp_path):
    months = defaultdict(lambda: [set(), ZERO, ZERO])
    first = {}
    for o in shop["orders"]:
        months[o["order_month"]][0].add(o["order_id"])
        months[o["order_month"]][1] += shop["eur"](o["total_price"], o["currency"], o["order_date"]) or 0
        if o["customer_id"] is not None and o["order_month"] is not None:
            first[o["customer_id"]] = min(o["order_month"], first.get(o["customer_id"], dt.date.max))
    for month, _, euros in _spend(shop):
        months[month][2] += euros
    months.pop(None, None)
    buyers = {(o["order_month"], o["customer_id"]) for o in shop["orders"] if o["customer_id"] is not None}
    margins = _margins(shop, lambda l: l["order_month"])
    want = []
    for m, (ids, revenue, spend) in months.items():
        margin = margins[m][4] if m in margins else ZERO
        new, seen = (sum(b[0] == m and (first[b[1]] == m) == is_new for b in buyers) for is_new in (True, False))
        before = months.get(brute.month(m - dt.timedelta(days=1)), (0, ZERO))[1]
        want.append((m, len(ids), revenue, margin, spend, margin - spend, new, seen, brute.round2(spend / new) if new else None,
                     brute.round4((revenue - before) / before) if before else None))
    assert _rows(jobs.monthly_report(spark, shop["folder"])) == sorted(want, key=repr)

    # A cost sheet made up for the test: one without costs leaves no margin, a malformed one fails.
    sheet = tmp_path / "costs.csv"
    sheet.write_text("product_id,product_title,cogs_eur,category\nnone,Nothing,1.00,\n")
    assert {r["margin_eur"] for r in jobs.monthly_report(spark, shop["folder"], str(sheet)).collect()} == {ZERO}
    sheet.write_text("product_id,product_title,cogs_eur,category\nnone,Nothing,cheap,\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.monthly_report(spark, shop["folder"], str(sheet)).collect()


def test_campaign_roas(spark, shop):
    def parts(url):
        pairs = [p.partition("=") for p in (url or "").partition("?")[2].split("&")]
        return tuple(next((v for n, _, v in pairs if n == name), "").strip().lower() for name in ("utm_source", "utm_campaign"))

    links = {}
    for r in shop["campaign_links"]:
        key = (r["utm_source"].strip().lower(), r["utm_campaign"].strip().lower())
        links[key] = min(r["campaign_id"], links.get(key, r["campaign_id"]))
    cells = defaultdict(lambda: [set(), ZERO, ZERO])
    for o in shop["orders"]:
        if o["order_month"] is not None:
            cell = cells[o["order_month"], links.get(parts(o["landing_site"])) if all(parts(o["landing_site"])) else None]
            cell[0].add(o["order_id"])
            cell[1] += shop["eur"](o["total_price"], o["currency"], o["order_date"]) or 0
    for month, campaign, euros in _spend(shop):
        cells[month, campaign][2] += euros
    want = [(*k, len(ids), revenue, spend, brute.round4(revenue / spend) if spend else None) for k, (ids, revenue, spend) in cells.items()]
    assert _rows(jobs.campaign_roas(spark, shop["folder"])) == sorted(want, key=repr)


def test_cohort_ltv_curve(spark, shop):
    created = {}
    for c in shop["shop_customers"]:
        if c["id"] is not None and c["created_at"] is not None:
            created[str(c["id"])] = min(c["created_at"], created.get(str(c["id"]), c["created_at"]))
    cohort = {i: brute.month(brute.utc_day(t)) for i, t in created.items()}

    def distance(a, b):
        return (b.year - a.year) * 12 + b.month - a.month

    revenue = defaultdict(lambda: ZERO)
    for o in shop["orders"]:
        if o["customer_id"] in cohort and o["order_month"] is not None:
            start = cohort[o["customer_id"]]
            revenue[start, distance(start, o["order_month"])] += shop["eur"](o["total_price"], o["currency"], o["order_date"]) or 0
    latest, want = max(o["order_month"] for o in shop["orders"] if o["order_month"]), []
    for start, size in Counter(cohort.values()).items():
        total = ZERO
        for i in range(distance(start, latest) + 1):
            total += revenue[start, i]
            want.append((start, i, size, revenue[start, i], total, brute.round2(total / size)))
    assert _rows(jobs.cohort_ltv_curve(spark, shop["folder"])) == sorted(want, key=repr)


def test_product_return_rate(spark, shop):
    newest, refunds = {}, {}
    for r in shop["shop_orders"]:
        if r["id"] is not None and (r["id"] not in newest or r["updated_at"] > newest[r["id"]]["updated_at"]):
            newest[r["id"]] = r
    for r in shop["order_refunds"]:
        key = (r["created_at"], r["order_id"] or -1)
        if r["id"] is not None and (r["id"] not in refunds or key > refunds[r["id"]][0]):
            refunds[r["id"]] = (key, r)
    kept = [r for r in newest.values() if r["financial_status"] in ("paid", "refunded", "partially_refunded")]
    sold, back, named = Counter(), Counter(), defaultdict(set)
    for l in brute.stg_order_lines(kept):
        if l["product_id"] is not None:
            sold[l["product_id"]] += l["quantity"] or 0
            named[l["order_id"], l["line_item_id"]].add(l["product_id"])
    for _, r in refunds.values():
        items = brute.parse(r["refund_line_items"])
        for item in items if isinstance(items, list) else []:
            line = brute.scalar(item, "line_item_id")
            for product in named.get((str(r["order_id"]), line), ()) if line is not None else ():
                back[product] += int(brute.scalar(item, "quantity") or 0)
    want = [(p, n, back[p], brute.round4(Decimal(back[p]) / n) if n else None) for p, n in sold.items()]
    assert _rows(jobs.product_return_rate(spark, shop["folder"])) == sorted(want, key=repr)


def test_also_bought_products(spark, shop):
    baskets = defaultdict(set)
    for l in shop["lines"]:
        if l["product_id"] is not None:
            baskets[l["order_id"]].add(l["product_id"])
    held = Counter(p for b in baskets.values() for p in b)
    shared = Counter((a, b) for items in baskets.values() for a in items for b in items if a != b)
    want = []
    for p in held:
        others = sorted((-n, b) for (a, b), n in shared.items() if a == p)[:5]
        want += [(p, i, b, -n, brute.round4(Decimal(-n) / held[p]), brute.round4(Decimal(-n * len(baskets)) / (held[p] * held[b])))
                 for i, (n, b) in enumerate(others, 1)]
    assert _rows(jobs.also_bought_products(spark, shop["folder"])) == sorted(want, key=repr)
