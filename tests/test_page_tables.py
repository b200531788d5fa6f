"""Page loads on the stored pages against a plain-Python parse of the same pages."""

import datetime as dt
import html as htmllib
import math
import re

import pandas as pd
import pytest

from tradewind.plans import daily
from tradewind.sources.tables import Tables


def _cell_number(text):
    t = re.sub(r"<[^>]*>", "", text)
    t = re.sub(r"[,+ \r\n]", "", t)
    if t in ("", "-"):
        return 0.0
    try:
        value = float(t)
    except ValueError:
        return None
    return None if math.isnan(value) else value


def _pages(spark, folder, kind):
    return Tables(spark, folder).web_pages.where(f"kind = '{kind}'").toPandas()


def _latest(df):
    return df.sort_values(["fetched_at", "page_id"]).groupby("quote").tail(1)


def _first_tbody(html, closed):
    start = re.search(r"<tbody[^>]*>", html, re.S)
    if not start:
        return None
    rest = html[start.end():]
    end = rest.find("</tbody>")
    if end < 0:
        return None if closed else rest
    body = rest[:end]
    if closed and "<tbody" in body.lower():
        return None
    return body


def _rows(body):
    return [re.findall(r"<td[^>]*>(.*?)</td>", r, re.S) for r in re.findall(r"<tr[^>]*>(.*?)</tr>", body, re.S)]


def _day(cell):
    try:
        return dt.datetime.strptime(re.sub(r"\s", "", re.sub(r"<[^>]*>", "", cell)), "%d/%m/%Y").date()
    except ValueError:
        return None


def expected_bars(pages):
    out = []
    for _, p in _latest(pages).iterrows():
        body = _first_tbody(p["html"], closed=True)
        if body is None:
            continue
        rows = _rows(body)
        if any(len(r) < 9 or _day(r[0]) is None for r in rows):
            continue
        for pos, r in enumerate(rows):
            close = _cell_number(r[5])
            vol = _cell_number(r[8])
            out.append((p["quote"], 100 - pos, _day(r[0]), _cell_number(r[1]), _cell_number(r[2]),
                        _cell_number(r[3]), close, close, None if vol is None else vol * 1000.0))
    return sorted(out, key=lambda t: (t[0], t[2]))


def test_change_quantiles_rank_bounds(spark, sf001):
    changes = daily.price_change(spark, sf001).where("chg_d_pct IS NOT NULL").toPandas()
    got = daily.daily_change_quantiles_approx(spark, sf001).toPandas()
    by_date = {d: sorted(g["chg_d_pct"]) for d, g in changes.groupby("date")}
    assert len(got) == len(by_date)
    for r in got.itertuples(index=False):
        values = by_date[r.date]
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
