"""Page extraction on small pages built by the test, including broken ones."""

import datetime as dt
import json
from pathlib import Path

from tradewind.functions.text import clean_number, float_text, parse_flag
from tradewind.sources import sinks

PAGE_SCHEMA = "page_id long, kind string, quote string, fetched_at timestamp_ntz, html string"
T0 = dt.datetime(2026, 12, 30, 19, 0)


def _history(rows, closed=True):
    # made-up history page in the exchange's table layout
    body = "".join(
        "<tr>" + "".join(f"<td>\n  {c}\n</td>" for c in r) + "</tr>\n" for r in rows
    )
    end = "</tbody></table>" if closed else ""
    return f"<html><body><table><thead><tr><th>Date</th></tr></thead><tbody>{body}{end}</body></html>"


ROW_NEW = ["30/12/2026", "1,000.50", "1,010.00", "990.00", "1,000.00", "+1,005.25", "+5.00", "+0.50", "1,234", "1.2"]
ROW_OLD = ["29/12/2026", "-", "1,001.00", "980.00", "990", "1,000.25", "-", "-", "", "0.9"]


def _quote_page(values, rows=10):
    # made-up quote page: label and value per row, row 0 unused
    cells = [("Sign", "XD")] + [(f"label {i}", v) for i, v in enumerate(values, 1)]
    body = "".join(f"<tr><td>{a}</td><td>\n      {b}\n    </td></tr>" for a, b in cells[:rows])
    return f"<html><body><table><tbody>{body}</tbody></table></body></html>"


def test_cells_flags_and_number_text(spark):
    df = spark.createDataFrame([("+1,234.50",), ("-",), ("",), ("-0.25",), ("n/a",)], "c string")
    assert [r[0] for r in df.select(clean_number("c")).collect()] == [1234.5, 0.0, 0.0, -0.25, None]
    flags = spark.createDataFrame([(" TRUE ",), ("FALSE",), ("yes",), ("0",), ("",), (None,), ("Y",)], "f string")
    assert [r[0] for r in flags.select(parse_flag("f")).collect()] == [True, False, True, False, False, False, True]
    values = [11.5, 13.0, 4.35, 12000000.0, 1e-05, 1.5e16, 0.1 + 0.2, None]
    nums = spark.createDataFrame([(v,) for v in values], "x double")
    expected = [repr(v) if v is not None else "nan" for v in values]
    assert [r[0] for r in nums.select(float_text("x")).collect()] == expected


def test_keyed_json_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("B", "beta", "1"), ("A", 'al"pha', None)], "quote string, name string, pe string")
    path = str(tmp_path / "dim")
    sinks.write_keyed_json(df, "quote", path)
    schema = df.drop("quote").schema
    rows = sorted(tuple(r) for r in df.collect())
    assert sorted(tuple(r) for r in sinks.read_keyed_json(spark, path, "quote", schema, entry_per_line=True).collect()) == rows
    # the parts in order are one document, which other readers take whole
    parts = sorted(p for p in Path(path).iterdir() if p.suffix == ".txt")
    document = "".join(p.read_text() for p in parts)
    assert json.loads(document) == {"A": {"name": 'al"pha'}, "B": {"name": "beta", "pe": "1"}}
    (tmp_path / "one.json").write_text(document)
    assert sorted(tuple(r) for r in sinks.read_keyed_json(spark, str(tmp_path / "one.json"), "quote", schema).collect()) == rows


def test_keyed_json_of_many_and_of_no_rows(spark, tmp_path):
    df = spark.range(1000).selectExpr("format_string('K%05d', id) AS quote", "CAST(id AS STRING) AS name").repartition(5)
    for name, table in (("many", df), ("none", df.limit(0))):
        path = str(tmp_path / name)
        sinks.write_keyed_json(table, "quote", path)
        document = "".join(p.read_text() for p in sorted(Path(path).glob("*.txt")))
        assert list(json.loads(document)) == sorted(r["quote"] for r in table.collect())
        assert sinks.read_keyed_json(spark, path, "quote", df.select("name").schema, entry_per_line=True).count() == table.count()
