"""Per-symbol CSV files: symbol from the file name, numbers and dates parsed."""

import os
import tempfile

from tradewind.sources.csv_bars import read_bars_csv


def test_symbols_come_from_file_names(spark):
    folder = tempfile.mkdtemp(prefix="csv-bars-")
    # made-up bars; one code contains a dot and one file carries the long-history suffix
    files = {
        "AAA.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,10,11,9,10.5,10.5,1000\n2024-01-03,10.5,12,10,-,11,n/a\n",
        "BB.R.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,5,6,4,5.5,5.5,200\n",
        "CCC.BK.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,1,1.5,1.5,NaN\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    rows = {(r["quote"], str(r["date"])): r for r in read_bars_csv(spark, folder).collect()}
    assert set(q for q, _ in rows) == {"AAA", "BB.R", "CCC"}
    bad = rows[("AAA", "2024-01-03")]
    assert bad["close"] is None and bad["volume"] is None and bad["high"] == 12.0
    assert rows[("CCC", "2024-01-02")]["volume"] is None
    assert rows[("BB.R", "2024-01-02")]["adj_close"] == 5.5
