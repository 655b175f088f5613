"""Reports against plain-Python restatements over the odd test tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute
from shoplake import jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return {"folder": folder, "orders": brute.rows(f"{folder}/shop_orders.parquet"),
            "customers": brute.rows(f"{folder}/shop_customers.parquet"),
            "refunds": brute.rows(f"{folder}/order_refunds.parquet"),
            "fx": brute.rows(f"{folder}/fx_rates.parquet")}


def _newest(rows, key="id", order="updated_at"):
    best = {}
    for r in rows:
        k = r[key]
        if k is not None and (k not in best or r[order] > best[k][order]):
            best[k] = r
    return best


def _refund_amount(text):
    arr = brute.parse(text)
    if not isinstance(arr, list):
        return Decimal("0")
    total = Decimal("0")
    for t in arr:
        if brute.scalar(t, "kind") == "refund" and brute.scalar(t, "status") == "success":
            a = brute.scalar(t, "amount")
            total += Decimal(a) if a is not None else 0
    return total


def test_refund_adjusted_revenue(spark, odd):
    # An id repeated with different contents keeps its latest-created row (ties: greatest values).
    refunds = {}
    for r in odd["refunds"]:
        k = (r["created_at"], r["order_id"], r["transactions"])
        if r["id"] is not None and (r["id"] not in refunds or k > refunds[r["id"]][0]):
            refunds[r["id"]] = (k, r)
    refunds = {i: r for i, (_, r) in refunds.items()}
    by_order = defaultdict(Decimal)
    for r in refunds.values():
        if r["order_id"] is not None:
            by_order[r["order_id"]] += _refund_amount(r["transactions"])
    want = defaultdict(lambda: [0, [], Decimal("0")])
    for o in _newest(odd["orders"]).values():
        if o["deleted_at"] is None and o["financial_status"] in ("paid", "refunded", "partially_refunded"):
            m = brute.month(brute.utc_day(o["created_at"]))
            w = want[m]
            w[0] += 1
            w[1].append(o["total_price"])
            w[2] += by_order.get(o["id"], Decimal("0"))
    got = {r["order_month"]: (r["orders"], r["gross_revenue"], r["refunded_amount"])
           for r in jobs.refund_adjusted_revenue(spark, odd["folder"]).collect()}
    assert got == {m: (w[0], brute.sum_or_none(w[1]), w[2]) for m, w in want.items()}


def test_orders_in_eur(spark, odd):
    rates = defaultdict(dict)
    for r in odd["fx"]:
        rates[r["quote_currency"]][r["rate_date"]] = r["rate"]
    got = Counter((r["order_id"], r["fx_rate"], r["total_price_eur"])
                  for r in jobs.orders_in_eur(spark, odd["folder"]).collect())
    want = Counter()
    for o in brute.stg_orders(odd["orders"]):
        if not o["is_completed"]:
            continue
        if o["currency"] == "EUR":
            rate = Decimal("1")
        elif o["order_date"] is None:
            rate = None
        else:
            days = [d for d in rates.get(o["currency"], {}) if d <= o["order_date"]]
            rate = rates[o["currency"]][max(days)] if days else None
        eur = None if rate is None or o["total_price"] is None else \
            (o["total_price"] / rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want[(o["order_id"], rate, eur)] += 1
    assert got == want


def test_new_vs_returning(spark, odd):
    rows = [o for o in brute.stg_orders(odd["orders"]) if o["is_completed"] and o["order_month"] is not None]
    first = {}
    for o in rows:
        if o["customer_id"] is not None:
            first[o["customer_id"]] = min(first.get(o["customer_id"], o["order_month"]), o["order_month"])
    want = {}
    for m in {o["order_month"] for o in rows}:
        mo = [o for o in rows if o["order_month"] == m]
        new = {o["customer_id"] for o in mo if o["customer_id"] is not None and first[o["customer_id"]] == m}
        ret = {o["customer_id"] for o in mo if o["customer_id"] is not None and first[o["customer_id"]] < m}
        def s(xs):
            return sum((x for x in xs if x is not None), Decimal("0"))
        want[m] = (len(new), len(ret), s(o["total_price"] for o in mo if o["customer_id"] in new),
                   s(o["total_price"] for o in mo if o["customer_id"] in ret),
                   s(o["total_price"] for o in mo if o["customer_id"] is None))
    got = {r["order_month"]: tuple(r)[1:] for r in jobs.new_vs_returning_monthly(spark, odd["folder"]).collect()}
    assert got == want


def test_rfm_scores(spark, odd):
    rows = [o for o in brute.stg_orders(odd["orders"])
            if o["is_completed"] and o["customer_id"] is not None and o["order_date"] is not None]
    as_of = max(o["order_date"] for o in rows) + dt.timedelta(days=1)
    per = defaultdict(list)
    for o in rows:
        per[o["customer_id"]].append(o)
    base = {c: ((as_of - max(o["order_date"] for o in os_)).days, len({o["order_id"] for o in os_}),
                sum((o["total_price"] or Decimal("0")) for o in os_)) for c, os_ in per.items()}
    n = len(base)
    vals = list(base.values())

    def score(v, i, larger):
        better = sum(1 for w in vals if (w[i] > v if larger else w[i] < v))
        return 1 + (5 * better) // n

    got = {r["customer_id"]: (r["recency_days"], r["frequency"], r["monetary"], r["rfm"])
           for r in jobs.rfm_segments(spark, odd["folder"]).collect()}
    want = {c: (v[0], v[1], v[2], f"{score(v[0], 0, True)}{score(v[1], 1, False)}{score(v[2], 2, False)}")
            for c, v in base.items()}
    assert got == want


def test_email_duplicates_and_identities(spark, odd):
    keys = defaultdict(set)
    for c in odd["customers"]:
        if c["id"] is not None and c["email"] is not None:
            keys[c["email"].strip().lower()].add(c["id"])
    want = {k: sorted(v) for k, v in keys.items() if len(v) >= 2}
    got = {r["email_key"]: r["customer_ids"] for r in jobs.email_duplicates_normalized(spark, odd["folder"]).collect()}
    assert got == want
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    links = defaultdict(set)
    for c in odd["customers"]:
        if c["id"] is None:
            continue
        find(c["id"])
        if c["email"] is not None:
            links["e" + c["email"].strip().lower()].add(c["id"])
        digits = "".join(ch for ch in (c["phone"] or "") if ch in "0123456789")
        if len(digits) >= 8:
            links["p" + digits].add(c["id"])
    for ids in links.values():
        ids = sorted(ids)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in list(parent):
        groups[find(i)].append(i)
    want_id = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got_id = {r["customer_id"]: (r["identity_id"], r["identity_size"])
              for r in jobs.customer_identity_resolution(spark, odd["folder"]).collect()}
    assert got_id == want_id


def test_order_channel_utm(spark, odd):
    def utm(url):
        if url is None or "?" not in url:
            return None
        for pair in url.split("?", 1)[1].split("&"):
            name, eq, value = pair.partition("=")
            if name == "utm_source":
                return value
        return None

    want = Counter()
    for o in brute.stg_orders(odd["orders"]):
        if not o["is_completed"]:
            continue
        u = utm(o["landing_site"])
        src = (u or "").strip().lower() or (o["source_name"] or "").strip().lower() or "direct"
        want[(o["order_id"], u, src)] += 1
    got = Counter((r["order_id"], r["utm_source"], r["channel_source"])
                  for r in jobs.order_channel_utm(spark, odd["folder"]).collect())
    assert got == want


def test_sketches_within_their_error_bounds(spark, odd):
    rows = [o for o in brute.stg_orders(odd["orders"]) if o["is_completed"]]
    by_month = defaultdict(list)
    for o in rows:
        by_month[o["order_month"]].append(o)
    topk = {r["order_month"]: r for r in jobs.revenue_monthly_approx_topk(spark, odd["folder"]).collect()}
    distinct = {r["order_month"]: r["approx_unique_customers"]
                for r in jobs.approx_unique_customers_monthly(spark, odd["folder"]).collect()}
    assert set(topk) == set(by_month) == set(distinct)
    for m, os_ in by_month.items():
        n = len(os_)
        for col, field in (("top_countries", "billing_country"), ("top_cities", "billing_city")):
            true = Counter(o[field] for o in os_)
            assert len(topk[m][col]) == min(3, len(true))
            for e in topk[m][col]:
                assert abs(e["count"] - true[e["value"]]) <= 0.01 * n
        exact = len({o["customer_id"] for o in os_ if o["customer_id"] is not None})
        assert abs(distinct[m] - exact) <= 0.05 * exact
