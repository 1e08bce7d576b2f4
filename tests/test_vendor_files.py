"""Download files of one symbol each, under differing headers; all files are made up for the test."""

import os

from barlake import jobs
from barlake.sources.vendor_files import land_vendor_files


def _file(folder, symbol, text):
    os.makedirs(f"{folder}/symbol={symbol}")
    with open(f"{folder}/symbol={symbol}/bars.csv", "w") as out:
        out.write(text)


def test_headers_are_matched_and_bad_files_reported(spark, scratch):
    _file(scratch, "0417", 'Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,0.5,1.5,1.25,10\n"",1,2,0.5,1.5,,\n')
    _file(scratch, "AB", "volume,PRICE,open,high,low,adj close,close\n7,n/a,1,2,0.5,NaN,1.5\n7,n/a,1,2,0.5,NaN,1.5\n")
    tagged = ",".join(f"\"('{name}', 'LOW')\"" for name in ("Open", "High", "Low", "Close", "Adj Close", "Volume"))
    _file(scratch, "LOW", f"Date,{tagged}\n2024-01-03,1,2,0.5,1.5,1.5,3\n")
    _file(scratch, "BAD", "<html>not found</html>\n")
    _file(scratch, "NIL", "")
    found = land_vendor_files(spark, scratch)
    rows = sorted(str(tuple(r)) for r in found.bars.collect())
    assert rows == sorted([
        "('0417', '2024-01-02', 1.0, 2.0, 0.5, 1.5, 1.25, 10)", "('0417', '', 1.0, 2.0, 0.5, 1.5, None, None)",
        "('AB', 'n/a', 1.0, 2.0, 0.5, 1.5, nan, 7)", "('AB', 'n/a', 1.0, 2.0, 0.5, 1.5, nan, 7)",
        "('LOW', '2024-01-03', 1.0, 2.0, 0.5, 1.5, 1.5, 3)",
    ])
    assert sorted(r["path"].split("symbol=")[1] for r in found.unreadable.collect()) == ["BAD/bars.csv"]


def test_no_files_give_no_rows(spark, scratch):
    assert land_vendor_files(spark, scratch).bars.count() == 0


def test_the_job_stores_rows_and_unreadable_files(spark, tmp_path):
    files, house = str(tmp_path / "files"), str(tmp_path / "house")
    _file(files, "0417", "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,0.5,1.5,1.25,10\n")
    _file(files, "BAD", "no header\n")
    assert [r["ticker"] for r in jobs.land_vendor_files(spark, files, house).collect()] == ["0417"]
    assert spark.read.parquet(f"{house}/raw/downloads").count() == 1
    bad = spark.read.parquet(f"{house}/reports/unreadable_files").collect()
    assert [r["path"].split("symbol=")[1] for r in bad] == ["BAD/bars.csv"]
