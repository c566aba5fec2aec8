"""Clearing files built in the test.  All references, cards and merchants are made up."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.sources import clearing as clr

COLS_1 = ",".join(clr.LAYOUT_1)
COLS_2 = ",".join(clr.LAYOUT_2)


def _file(header, cols, lines, end):
    return "\n".join([header, cols, *lines, end]) + "\n"


def _feed(spark, files):
    rows = [(p, m, len(c), c if isinstance(c, bytes) else c.encode("utf-8")) for p, m, c in files]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


D1 = 'D,T1,2025-03-01,2025-03-01,visa,XX0000000001,400001******0001,5411,"Café, Ltd",CP,EUR,10.2500'
D2 = "D,T2,2025-03-01,2025-03-01,visa,XX0000000002,400001******0002,5411,Shop,CP,EUR,5.0000"
BAD_AMOUNT = "D,T3,2025-03-01,2025-03-01,visa,XX0000000003,400001******0003,5411,Shop,CP,EUR,5.0000EUR"
BAD_DATE = "D,T4,2025-13-01,2025-03-01,visa,XX0000000004,400001******0004,5411,Shop,CP,EUR,1.0000"
SHORT = "D,T5,2025-03-01,2025-03-01,visa,XX0000000005,400001******0005,5411,Shop,CP,EUR"
BLANK = "D,,2025-03-01,2025-03-01,visa,XX0000000006,400001******0006,5411,Shop,CP,EUR,1.0000"
TRAILER = "T,visa,EUR,2,15.2500"


def _files():
    h = "H,PROC1,2025-03-02,01,1,2025-03-02T05:00:00Z,1"
    good = _file(h, COLS_1, [D1, D2, TRAILER], "Z,2")
    dirty = _file("H,PROC1,2025-03-03,01,1,2025-03-03T05:00:00Z,1", COLS_1,
                  [BAD_AMOUNT, BAD_DATE, SHORT, BLANK, D2], "Z,5")
    t = datetime(2025, 3, 2, 5)
    return [
        ("inbound/clearing/2025-03-02/CLR_20250302_01_P000.csv", t, good),
        ("inbound/clearing/2025-03-02/CLR_20250302_01_P000_RESEND.csv", datetime(2025, 3, 2, 6), good),
        ("inbound/clearing/2025-03-02/CLR_20250302_01_P000_B.csv", datetime(2025, 3, 2, 7),
         good.replace("10.2500", "10.2600")),
        ("inbound/clearing/2025-03-03/CLR_20250303_01_P000.csv", datetime(2025, 3, 3, 5), dirty),
        ("inbound/clearing/2025-03-04/CLR_20250304_01_P000.csv", datetime(2025, 3, 4, 5), b"H,\xff\xfe broken"),
        ("inbound/clearing/2025-03-05/CLR_20250305_01_P000.csv", datetime(2025, 3, 5, 5),
         _file("H,PROC1,2025-03-05,01,1,2025-03-05T05:00:00Z,1", COLS_1, [D2], "Z,2")),
        ("inbound/clearing/2025-03-06/CLR_20250306_01_P000.csv", datetime(2025, 3, 6, 5),
         "H,PROC1,2025-03-06,01,1,2025-03-06T05:00:00Z,1\n" + COLS_1 + "\n" + D2 + "\n"),
        ("inbound/clearing/2025-03-07/CLR_20250307_01_P000.csv", datetime(2025, 3, 7, 5),
         _file("H,PROC1,2025-03-07,01,1,2025-03-07T05:00:00Z,1", COLS_1.replace("network,card_reference", "card_reference,network"), [D2], "Z,1")),
        ("inbound/clearing/2025-10-08/CLR_20251008_01_P000.csv", datetime(2025, 10, 8, 5),
         _file("H,PROC1,2025-10-08,01,1,2025-10-08T05:00:00Z,2", COLS_2 + ",extra",
               ["D,T9,2025-10-07,2025-10-07,visa,XX0000000009,400001******0009,,CNP,EUR,3.0000,x"], "Z,1")),
    ]


def test_file_verdicts(spark):
    v = clr.file_verdicts(clr.clearing_files(_feed(spark, _files())))
    got = {r.path.rsplit("/", 1)[1]: (r.outcome, r.reason) for r in v.collect()}
    assert got == {
        "CLR_20250302_01_P000.csv": ("new", None),
        "CLR_20250302_01_P000_RESEND.csv": ("duplicate_content", None),
        "CLR_20250302_01_P000_B.csv": ("refused", "declaration"),
        "CLR_20250303_01_P000.csv": ("new", None),
        "CLR_20250304_01_P000.csv": ("refused", "encoding"),
        "CLR_20250305_01_P000.csv": ("refused", "count"),
        "CLR_20250306_01_P000.csv": ("refused", "end"),
        "CLR_20250307_01_P000.csv": ("refused", "columns"),
        "CLR_20251008_01_P000.csv": ("new", None),
    }


def test_detail_records(spark):
    v = clr.file_verdicts(clr.clearing_files(_feed(spark, _files())))
    details = clr.detail_lines(v)
    reasons = {(r.path.rsplit("/", 1)[1], r.line_number): r.reason for r in details.collect()}
    dirty = "CLR_20250303_01_P000.csv"
    assert [reasons[(dirty, n)] for n in range(3, 8)] == ["amount", "date", "field_count", "blank", None]
    rows = clr.landed_records(details, "k").collect()
    landed = {r.transaction_reference: r for r in rows}
    assert landed["T1"].merchant_name == "Café, Ltd"
    assert landed["T1"].settlement_amount == Decimal("10.2500")
    assert landed["T9"].merchant_category_code is None and landed["T9"].network == "visa"
    assert sorted(r.transaction_reference for r in rows) == ["T1", "T2", "T2", "T9"]
    trailers = clr.trailers(v).collect()
    assert [(t.network, t.record_count, t.amount_total) for t in trailers] == [("visa", 2, Decimal("15.2500"))]


def test_tokenised_payloads(spark):
    v = clr.file_verdicts(clr.clearing_files(_feed(spark, _files())))
    payloads = {(r.path.rsplit("/", 1)[1], r.line_number): r.payload
                for r in clr.tokenised_payloads(clr.detail_lines(v), "k").collect()}
    first = payloads[("CLR_20250302_01_P000.csv", 3)]
    assert '"Café, Ltd"' in first and "XX0000000001" not in first
    short = payloads[("CLR_20250303_01_P000.csv", 5)]
    assert short.startswith("D,") and "T5" not in short and "XX0000000005" not in short
    assert all("XX00000000" not in p for p in payloads.values())


def test_substrings_of_payloads_are_never_broadcast(spark, tmp_path, capsys):
    rows = [(p, n, ["record_type", "card_reference", "merchant_name"], ["D", f"XX{p}{n}", shop])
            for p, n, shop in [("a", 3, "Shop"), ("a", 4, "Shop"), ("b", 3, "Shop XXb4"), ("b", 4, "Shop"), ("c", 3, "XXa3")]]
    made = spark.createDataFrame(rows, "path string, line_number int, columns array<string>, fields array<string>")
    made.write.parquet(f"{tmp_path}/details")
    payloads = clr.tokenised_payloads(spark.read.parquet(f"{tmp_path}/details"), "k")
    # File b names the card of one line in another line; file c names a card of file a only.
    assert sorted((r.path, r.line_number) for r in payloads.collect()) == [("a", 3), ("a", 4), ("c", 3)]
    payloads.explain()
    joins = [x for x in capsys.readouterr().out.splitlines() if "Join" in x]
    assert any("gram" in x for x in joins)
    assert not [x for x in joins if "Broadcast" in x and ("gram" in x or "line_number" in x)]


def test_header_drift(spark):
    d = clr.header_drift(clr.clearing_files(_feed(spark, _files()))).where(F.col("columns") != F.col("expected"))
    got = {r.path.rsplit("/", 1)[1]: (r.added, r.missing, r.reordered, r.breaking) for r in d.collect()}
    assert got["CLR_20250307_01_P000.csv"] == ([], [], True, True)
    assert got["CLR_20251008_01_P000.csv"] == (["extra"], [], False, False)


def test_csv_round_trip(spark):
    # Fields with commas, quotes and empty values survive join then split.
    fields = ["D", 'say "hi"', "a,b", "", "plain"]
    df = spark.createDataFrame([(fields,)], "f array<string>")
    out = df.select(clr.csv_fields(clr.csv_join(F.col("f"))).alias("g")).first().g
    assert out == fields
