"""A small invoice export with the awkward cases, read from CSV and run through the jobs.

The rows are made up for the test: repeated lines, a quoted description with a comma
and doubled quotes, an accented name, a missing description, a cancellation, a guest
line, a zero quantity and zero prices.
"""

import pytest
from pyspark.sql import functions as F
from tillwise.operators.cleaning import cancelled_lines, clean_transactions
from tillwise.operators.rfm import customer_rfm
from tillwise.sources.csv_lines import read_transactions
from tillwise.sources.typed_lines import type_invoice_lines

EDGE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,2,2023-01-01 10:00:00,2.50,1.0,United Kingdom
1001,A1,RED MUG,2,2023-01-01 10:00:00,2.50,1.0,United Kingdom
1001,B2,"FRAME 7"" WIDE, OAK",1,2023-01-01 10:00:00,10.00,1.0,United Kingdom
1002,A1,RED MUG,8,2023-02-09 18:00:00,2.50,1.0,United Kingdom
1003,A1,RED MUG,3,2023-02-10 09:00:00,2.50,2.0,France
1003,C3,CAFÉ TIN,4,2023-02-10 09:00:00,1.25,2.0,France
1004,D4,,5,2023-01-15 12:00:00,1.00,3.0,France
1004,E5,LONE LAMP,1,2023-01-15 12:00:00,20.00,3.0,France
C1005,A1,RED MUG,-2,2023-02-11 08:00:00,2.50,1.0,United Kingdom
1006,A1,RED MUG,1,2023-02-12 08:00:00,2.50,,United Kingdom
1007,B2,"FRAME 7"" WIDE, OAK",0,2023-02-13 08:00:00,0.00,2.0,France
1008,C3,CAFÉ TIN,6,2023-02-14 08:00:00,0.00,4.0,Spain
"""
FRAME = 'FRAME 7" WIDE, OAK'


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "lines.csv"
    path.write_bytes(EDGE_CSV.encode("ISO-8859-1"))
    return type_invoice_lines(read_transactions(spark, str(path), "ISO-8859-1")).cache()


@pytest.fixture(scope="module")
def lines(typed):
    return clean_transactions(typed).cache()


def test_csv_reads_quotes_and_accents(typed):
    descriptions = {r[0] for r in typed.select("description").distinct().collect()}
    assert FRAME in descriptions and "CAFÉ TIN" in descriptions and None in descriptions
    assert typed.count() == 12


def test_rfm_offsets(lines):
    one = {r[0]: tuple(r[1:]) for r in customer_rfm(lines, 1).collect()}
    assert one == {"1": (1, 2, 40.0), "2": (1, 1, 12.5), "3": (26, 1, 25.0)}
    zero = {r[0]: r[1] for r in customer_rfm(lines, 0).collect()}
    assert zero == {"1": 0, "2": 0, "3": 25}
