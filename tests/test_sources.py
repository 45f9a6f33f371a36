"""Readers: CSV text kept byte for byte, JSON exports validated."""

import os
import tempfile

import pytest

from ticketlake.sources.exports import read_csv_export, read_kb_json


def _write(folder, name, content):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(content)
    return path


def test_csv_keeps_blanks_quotes_newlines_and_order(spark):
    folder = tempfile.mkdtemp(prefix="ticketlake-csv-")
    # Made-up export lines.
    path = _write(
        folder,
        "tickets.csv",
        'ticket_id,short_description,resolution_notes,extra\n'
        'I1,"line one\nline two",NA,x\n'
        'I2,"say ""hi""",,y\n'
        'I3,null,"  padded ",z\n',
    )
    df = read_csv_export(spark, path, ["ticket_id", "short_description", "resolution_notes"])
    rows = [tuple(r)[1:] for r in df.orderBy("src_line").collect()]
    assert rows == [
        ("I1", "line one\nline two", "NA"),
        ("I2", 'say "hi"', ""),
        ("I3", "null", "  padded "),
    ]
    with pytest.raises(ValueError):
        read_csv_export(spark, path, ["ticket_id", "missing_column"])


def test_kb_json_reads_articles_and_rejects_malformed_input(spark):
    folder = tempfile.mkdtemp(prefix="ticketlake-json-")
    good = _write(
        folder,
        "kb.json",
        '[{"kb_id": "KB1", "title": "T", "keywords": ["a", " b"]},\n {"kb_id": "KB2", "title": "U"}]',
    )
    rows = read_kb_json(spark, good).orderBy("src_line").collect()
    assert [(r.kb_id, r.keywords) for r in rows] == [("KB1", ["a", " b"]), ("KB2", None)]
    bad = _write(folder, "bad.json", '[{"kb_id": "KB1", "title": ')
    with pytest.raises(Exception):
        read_kb_json(spark, bad).collect()
