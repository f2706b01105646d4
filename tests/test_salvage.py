"""Records recovered from damaged feeds. All documents are made up, most of them deliberately damaged."""

from __future__ import annotations

import collections

from ledgerfeed.plans import feeds
from ledgerfeed.sources.salvage import damaged_records, repaired_operations, unreadable
from tests.conftest import data_dir


def _oper(doc: str, amount: str = "19.00", more: str = "") -> str:
    return f"<OPER><DOCNO>{doc}</DOCNO><VALUEDATE>01.07.2017 10:00:00</VALUEDATE><CREDITVALUE>{amount}</CREDITVALUE>{more}</OPER>"


def test_repairs(spark):
    good = _oper("1")
    documents = {
        "good": f"<LIST>{good}</LIST>",
        "cut": f"<LIST>{good}{_oper('2', '7,50')}{good[:-9]}",
        "cut in a tag": f"<LIST>{good}<OP",
        "cut before the end tag": f"﻿<LIST>{good}",
        "other root": f"<LST>{good}<X>{good}</X>{_oper('2', 'x')}</LST>",
        "cut and other root": f"<LST>{good}",
        "records": "<LIST>" + good + _oper("2", "-7,50") + _oper("3", "7,5") + _oper("4", more="<DOCNO> 4\n</DOCNO>") + _oper("5", more="<DOCNO>6</DOCNO>")
        + _oper("7", "1,00", "<CREDITVALUE>1,00</CREDITVALUE>") + "</LIST>",
        "crossed": f"<LIST>{good}<OPER></LIST>",
        "two roots": f"<LIST>{good}</LIST><LIST/>",
        "empty": "",
    }
    table = spark.createDataFrame([(n, d) for n, d in documents.items() for _ in range(2)], "file_name string, payload string")
    damaged = damaged_records(table)
    found = collections.Counter((r.file_name, r.oper_no, r.doc_no, r.credit_value and str(r.credit_value), r.repair) for r in repaired_operations(damaged).collect())
    assert found == collections.Counter([
        ("cut", 1, "1", "19.00", "cut_file"), ("cut", 2, "2", "7.50", "cut_file"),
        ("cut in a tag", 1, "1", "19.00", "cut_file"), ("cut before the end tag", 1, "1", "19.00", "cut_file"),
        ("other root", 1, "1", "19.00", "wrong_root"), ("other root", 2, "2", None, "wrong_root"), ("cut and other root", 1, "1", "19.00", "cut_file"),
        ("records", 2, "2", "-7.50", "decimal_comma"), ("records", 4, "4", "19.00", "repeated_element"), ("records", 6, "7", "1.00", "repeated_element"),
    ])
    assert {tuple(r) for r in unreadable(damaged).collect()} == {
        ("crossed", None, "not_well_formed"), ("two roots", None, "not_well_formed"),
        ("records", 3, "no_amount"), ("records", 5, "repeated_element"), ("other root", 2, "no_amount"),
    }


def test_only_skipped_records_and_those_without_an_amount_are_repaired(spark, scratch):
    folder = data_dir("odd")
    repaired = feeds.feed_repair(spark, folder, f"{scratch}/unreadable").collect()
    keys = [(r.file_name, r.oper_no) for r in repaired]
    assert repaired and len(set(keys)) == len(keys)
    loaded = {(r.file_name, r.oper_no): r for r in feeds.xml_shred(spark, folder).collect()}
    for r in repaired:
        before = loaded.get((r.file_name, r.oper_no))
        assert (before is None) == (r.repair in ("cut_file", "wrong_root"))
        assert before is None or before.repeated or "," in before.credit_value
    assert spark.read.parquet(f"{scratch}/unreadable").columns == ["file_name", "oper_no", "reason"]
