"""Feed document shredding and text typing on small hand-written inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerfeed.functions import naming
from ledgerfeed.functions.parsing import base_id, parse_day, parse_feed_amount, parse_feed_time, trim_space
from ledgerfeed.operators.feed_quality import quarantine
from ledgerfeed.sources import feeds as feed_src


def shred_one(payload):
    rows = feed_src._Rows()
    feed_src.shred_document("f.xml", payload, rows, with_raw=True)
    return rows.frame()


def test_empty_list_has_no_records():
    out = shred_one("<LIST/>")
    assert list(out["kind"]) == ["file"]
    assert out["status"][0] == "ok" and out["records"][0] == 0


def test_missing_and_empty_elements_are_null_and_text_is_kept():
    out = shred_one(
        "<LIST><OPER><DOCNO>007</DOCNO><VALUEDATE/><TRANTYPE>  t  </TRANTYPE>"
        "<CREDITWALLETNO>a &amp; b &lt;c&gt;</CREDITWALLETNO></OPER></LIST>"
    )
    rec = out[out["kind"] == "record"].iloc[0]
    assert rec["doc_no"] == "007"
    assert rec["value_date"] is None and rec["credit_value"] is None and rec["debit_wallet_no"] is None
    assert rec["tran_type"] == "t"
    assert rec["credit_wallet_no"] == "a & b <c>"
    assert not rec["repeated"]


def test_repeated_element_is_flagged_and_nulled():
    out = shred_one("<LIST><OPER><DOCNO>1</DOCNO><DOCNO>2</DOCNO><TRANTYPE>x</TRANTYPE></OPER></LIST>")
    rec = out[out["kind"] == "record"].iloc[0]
    assert rec["repeated"] and rec["doc_no"] is None and rec["tran_type"] == "x"


def test_broken_files_are_rejected_whole():
    # Deliberately corrupted documents, made up for the test.
    cut = "<?xml version='1.0'?><LIST><OPER><DOCNO>1</DOCNO></OPER>"
    assert list(shred_one(cut)["status"]) == ["not_well_formed"]
    wrong = "<LST><OPER><DOCNO>1</DOCNO></OPER></LST>"
    assert list(shred_one(wrong)["status"]) == ["wrong_root"]
    assert list(shred_one(None)["status"]) == ["not_well_formed"]


def test_byte_order_mark_is_allowed_and_positions_count_opers_only():
    out = shred_one("﻿<?xml version=\"1.0\" encoding=\"UTF-8\"?><LIST><X/><OPER/><OPER><DOCNO>2</DOCNO></OPER></LIST>")
    recs = out[out["kind"] == "record"]
    assert list(recs["oper_no"]) == [1, 2]
    assert list(out[out["kind"] == "file"]["records"]) == [2]


def test_time_amount_and_id_typing(spark):
    df = spark.createDataFrame(
        [
            ("3.7.2017 1:02:03", "19", "4_1"),
            ("03.07.2017", ".5", "12_10"),
            ("31.02.2017", "-19.50", "007"),
            ("03.07.2017 24:00:00", "19.505", "5"),
            ("03.07.2017 10:00:60", "19,50", "x"),
            (None, "12345678901234567", None),
        ],
        "t string, a string, doc string",
    )
    got = df.select(
        parse_feed_time("t").alias("t"), parse_feed_amount("a").alias("a"), base_id("doc").alias("id"),
    ).collect()
    assert [r.t for r in got] == [dt.datetime(2017, 7, 3, 1, 2, 3), dt.datetime(2017, 7, 3), None, None, None, None]
    assert [r.a for r in got] == [Decimal("19.00"), Decimal("0.50"), Decimal("-19.50"), None, None, None]
    assert [r.id for r in got] == [4, None, 7, 5, None, None]


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029", "\n", "\r\n"])
def test_a_line_break_at_the_end_is_no_part_of_a_value(spark, end):
    name = "03_ophist_transport_14082017_235959_2017-08-15 10-23-22.xml"
    row = spark.createDataFrame([tuple(x + end for x in ("19.00", "01.07.2017 10:00:05", "1.7.2017", "7", name))], "a string, t string, d string, i string, n string")
    found = row.select(
        parse_feed_amount("a"), parse_feed_time("t"), parse_day("d"), base_id("i"), naming.name_cutoff("n"), trim_space(F.concat(F.lit(" x "), F.lit(end), F.lit("y "))),
    ).first()
    assert tuple(found) == (None, None, None, None, None, f"x {end}y")
    assert row.select(trim_space(F.concat(F.lit("x "), F.lit("\u0085")))).first()[0] == "x \u0085"


def test_quarantine_names_the_first_reason_and_the_position(spark):
    # Deliberately damaged records and files, made up for the test.
    def oper(doc="1", time="01.07.2017", amount="19.00", more=""):
        return f"<OPER><DOCNO>{doc}</DOCNO><VALUEDATE>{time}</VALUEDATE><CREDITVALUE>{amount}</CREDITVALUE>{more}</OPER>"

    opers = [
        oper(), oper(amount="19.00\u0085"), oper(time="01.07.2017\u2028"), oper(time="x", amount="y"), oper(doc="", amount="1,5"), oper(doc=""),
        oper(time="x", more="<DOCNO>2</DOCNO>"), oper(more="<X/>"),
    ]
    files = [("a", f"<LIST>{''.join(opers)}</LIST>"), ("b", "<LIST><OPER/>"), ("c", "<OPERS><OPER/></OPERS>"), ("d", "<LIST/>")]
    found = quarantine(feed_src.shred(spark.createDataFrame(files, "file_name string, payload string"), with_raw=True)).collect()
    assert sorted((r.file_name, r.oper_no or 0, r.reason) for r in found) == [
        ("a", 2, "bad_amount"), ("a", 3, "bad_date"), ("a", 4, "bad_date"), ("a", 5, "bad_amount"), ("a", 6, "missing_doc_no"), ("a", 7, "repeated_element"),
        ("b", 0, "not_well_formed"), ("c", 0, "wrong_root"),
    ]
    assert all(r.raw.startswith("<OPER>") for r in found if r.file_name == "a")


def test_request_days_parse_day_first(spark):
    df = spark.createDataFrame([("1.6.2017",), ("01.06.2017",), ("32.01.2017",), ("2017-06-01",)], "d string")
    got = [r.x for r in df.select(parse_day("d").alias("x")).collect()]
    assert got == [dt.datetime(2017, 6, 1), dt.datetime(2017, 6, 1), None, None]


def test_delivered_names(spark):
    names = [
        ("03_ophist_transport_14082017_235959_2017-08-15 10-23-22.xml",),
        ("03_ophist_transport_32082017_235959_2017-08-15 10-23-22.xml",),
        ("something.xml",),
    ]
    df = spark.createDataFrame(names, "n string").select(
        naming.name_kind("n").alias("kind"), naming.name_cutoff("n").alias("cut"),
        naming.name_exported_at("n").alias("exp"), naming.ophist_business_day("n").alias("day"),
    )
    a, b, c = df.collect()
    assert a.kind == "03_ophist" and a.cut == dt.datetime(2017, 8, 14, 23, 59, 59)
    assert a.exp == dt.datetime(2017, 8, 15, 10, 23, 22) and a.day == dt.date(2017, 8, 14)
    assert b.kind == "03_ophist" and b.cut is None and b.exp is not None and b.day is None
    assert c.kind is None and c.cut is None and c.exp is None and c.day is None


def test_export_file_name_of_run(spark):
    from ledgerfeed.plans.export import cutoff_for_run, feed_file_name

    cutoff = cutoff_for_run("2017-08-15")
    assert cutoff == "2017-08-14 23:59:59"
    assert feed_file_name("03_ophist", cutoff) == "03_ophist_transport_14082017_235959.xml"
    got = spark.range(1).select(naming.export_file_name("01_client", F.lit(cutoff).cast("timestamp_ntz"))).first()[0]
    assert got == "01_client_transport_14082017_235959.xml"


def test_records_across_piece_borders(monkeypatch):
    # Made-up documents: a long comment or a long note in the last record reaches over a border.
    for size in (7, 64, 1000):
        monkeypatch.setattr(feed_src, "_FEED_CHUNK", size)
        for inner in (f"<!--{'x' * 500}-->", f"<NOTE>{'y &amp; ' * 90}</NOTE>"):
            rows = feed_src._Rows()
            opers = "".join(f"<OPER><DOCNO>{i}</DOCNO></OPER>" for i in range(20))
            feed_src.shred_document("f", f"<LIST>{opers}<OPER><DOCNO>20</DOCNO>{inner}</OPER></LIST>", rows, with_raw=True)
            assert [d for d in rows.cols["doc_no"] if d] == [str(i) for i in range(21)]
            assert (rows.cols["status"][-1], rows.cols["records"][-1]) == ("ok", 21)
        for text, status in (("<LIST><OPER/>", "not_well_formed"), ("<X><OPER/></X>", "wrong_root"), ("", "not_well_formed")):
            rows = feed_src._Rows()
            feed_src.shred_document("f", text, rows, with_raw=False)
            assert (rows.size, rows.cols["status"]) == (1, [status])


def test_parse_tasks_grow_with_the_table(spark, monkeypatch):
    table = spark.range(1000).selectExpr("string(id) file_name", "repeat('x', 100) payload")
    few = feed_src.parse_partitions(table)
    monkeypatch.setattr(feed_src, "_STORED_BYTES_PER_TASK", 500)
    assert feed_src.parse_partitions(table) > few >= 8


def test_parse_tasks_follow_the_length_of_texts_that_compress_well(spark, scratch, monkeypatch):
    spark.range(1000).selectExpr("string(id) file_name", "repeat('x', 1000) payload").coalesce(1).write.parquet(f"{scratch}/feeds")
    monkeypatch.setattr(feed_src, "_STORED_BYTES_PER_TASK", 10_000)
    assert feed_src.parse_partitions(spark.read.parquet(f"{scratch}/feeds")) == 100


def test_large_documents_reach_the_parser_in_pieces(spark, monkeypatch):
    # Made-up documents; the second one breaks off at its end, the third has another root.
    opers = "".join(f"<OPER><DOCNO>ж{i}</DOCNO></OPER>" for i in range(50))
    files = [("a", f"﻿<LIST>{opers}</LIST>"), ("b", f"<LIST>{opers}"), ("c", f"<X>{opers}</X>"), ("d", None), ("e", ""), ("f", "<LIST><OPER/></LIST>")]
    table = spark.createDataFrame(files, "file_name string, payload string").coalesce(1)
    whole = feed_src.shred(table, with_raw=True).collect()
    monkeypatch.setattr(feed_src, "_PIECE_CHARS", 100)
    monkeypatch.setattr(feed_src, "_FLUSH_ROWS", 7)
    pieces = feed_src.in_pieces(table)
    assert pieces.selectExpr("max(length(text))").first()[0] == 100
    found = pa.Table.from_batches(feed_src._shred_batches(iter(pieces.toArrow().to_batches(max_chunksize=3)), True)).to_pylist()
    assert found == [r.asDict() for r in whole]
    assert [(r["file_name"], r["status"], r["records"]) for r in found if r["kind"] == "file"] == [
        ("a", "ok", 50), ("b", "not_well_formed", None), ("c", "wrong_root", None), ("d", "not_well_formed", None), ("e", "not_well_formed", None), ("f", "ok", 1),
    ]


def test_pieces_of_delivered_files_stay_in_order(spark, monkeypatch):
    monkeypatch.setattr(feed_src, "_PIECE_CHARS", 50)
    # Made-up files; every one was delivered twice.
    files = [(f"f{n}", f"<LIST>{''.join(f'<OPER><DOCNO>{n}-{i}</DOCNO></OPER>' for i in range(40))}</LIST>") for n in range(20)]
    table = spark.createDataFrame(files * 2, "file_name string, payload string").repartition(5)
    found = sorted((r.file_name, r.oper_no, r.doc_no) for r in feed_src.raw_records(feed_src.shred_feeds(table)).collect())
    assert found == sorted((f"f{n}", i + 1, f"{n}-{i}") for n in range(20) for i in range(40))


# Records made up for the test, in the usual layout and with everything that may differ from it.
RECORDS = [
    "\n  <OPER>\n    <DOCNO>1</DOCNO>\n    <VALUEDATE>01.06.2017</VALUEDATE>\n    <DEBITWALLETNO>  7 </DEBITWALLETNO>\n  </OPER>",
    "<OPER><DOCNO>Возврат</DOCNO></OPER>", "<OPER></OPER>", "<OPER> </OPER>", "<OPER/>", "<OPER><DOCNO></DOCNO><TRANTYPE/></OPER>",
    "<OPER><DOCNO>a &amp; b</DOCNO><NOTE>x > y</NOTE></OPER>", "<OPER><TRANTYPE>t</TRANTYPE><DOCNO>1</DOCNO><DOCNO>2</DOCNO></OPER>",
    "<OPER><DOCNO>a\r\nb</DOCNO></OPER>", "<OPER><DOCNO>]</DOCNO></OPER>", "<OPER><DOCNO>1<B>2</B>3</DOCNO></OPER>",
]
ODD = [
    "<!-- <OPER><DOCNO>no</DOCNO></OPER> -->", "<OPER><DOCNO><![CDATA[</OPER>]]></DOCNO></OPER>", "<OPER><OPER><DOCNO>in</DOCNO></OPER></OPER>",
    "<OPER a='1'><DOCNO>1</DOCNO></OPER>", "<OPER><?x </OPER>?><DOCNO>1</DOCNO></OPER >", "<X><OPER/></X>", "text",
]
BROKEN = ["<OPER><DOCNO>1</OPER>", "<OPER><DOCNO>\x01</DOCNO></OPER>", "<OPER><DOCNO>]]></DOCNO></OPER>", "<OPER>&nothing;</OPER>", "</LIST><LIST>", "<OPER>"]


@pytest.mark.parametrize("odd", ["", *ODD, *BROKEN])
def test_records_cut_from_the_text_are_those_that_the_parser_finds(odd):
    text = "<LIST>" + "".join(RECORDS) + odd + "".join(RECORDS) + "\n</LIST>\n"
    parsed = shred_one("<!-- left to the parser from here on -->" + text)
    assert list(parsed["status"])[-1] == ("not_well_formed" if odd in BROKEN else "ok")
    assert shred_one(text).equals(parsed)
    for size in (7, 50, 333):
        rows, document = feed_src._Rows(), feed_src._Document("f.xml", with_raw=True)
        for i in range(0, len(text), size):
            document.feed(text[i:i + size])
        document.end(rows)
        assert rows.frame().equals(parsed)


def test_records_in_the_usual_layout_need_no_tree(monkeypatch):
    monkeypatch.setattr(feed_src.ET, "tostring", None)
    out = shred_one("<LIST>" + RECORDS[0] * 3 + "</LIST>")
    assert list(out["raw"][:3]) == [RECORDS[0].strip()] * 3 and list(out["debit_wallet_no"][:3]) == ["7"] * 3
