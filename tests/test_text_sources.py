"""Tests for reading XML and CSV directories. The malformed files are synthetic test data."""

import gzip

import pytest

from crosstown.operators.trips import RAW_COLUMNS
from crosstown.sources import xml
from crosstown.sources.trips_csv import read_trips_csv
from tests.brute_force.network import split_records
from tests.helpers import assert_rows, make_citation

XML_FILES = [
    "",
    '<MedlineCitationSet Kind="update"></MedlineCitationSet>',
    f'<MedlineCitationSet Kind="new">\r\n{make_citation("a", title="A\r\né")}\r\n{make_citation("b")}</MedlineCitationSet>',
    make_citation("ends with its end tag") * 2,
    f"<MedlineCitation>no attributes</MedlineCitation>{make_citation('c')}",
    f"{make_citation('cut')[:50]}{make_citation('swallowed')}",
    f"{make_citation('d')}{make_citation('e').removesuffix('</MedlineCitation>')}",
    f"﻿{make_citation('after a byte order mark')}",
    "".join(make_citation(f"topic {n}") for n in range(200))
    + make_citation("unfinished")[:-1],
]
HEADER = ",".join(["extra", *reversed(RAW_COLUMNS)])


@pytest.mark.parametrize("in_splits", [False, True])
def test_read_xml_records(spark, tmp_path, monkeypatch, request, in_splits):
    if in_splits:
        monkeypatch.setattr(xml, "WHOLE_FILE_BYTES", 100)
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1001)
        request.addfinalizer(
            lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes")
        )
    files = {
        f"{n}.{suffix}": text
        for n, text in enumerate(XML_FILES)
        for suffix in ("xml", "xml.gz")
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    actual_df = xml.read_xml_records(
        spark, str(tmp_path), "MedlineCitation"
    ).selectExpr("substring_index(file, '/', -1)", "record")
    assert_rows(
        actual_df,
        [
            (name, record)
            for name, text in files.items()
            for record in split_records(text)
        ],
    )


def test_explode_xml_records_with_custom_tag(spark):
    files_df = spark.createDataFrame(
        [("<a.b x='1'>1</aXb></a.b><a.bc y='2'>2</a.bc>",)], "text string"
    )
    assert_rows(
        xml.explode_xml_records(files_df, "text", "a.b"),
        [("<a.b x='1'>1</aXb></a.b>",)],
    )


def test_read_trips_csv_reads_columns_by_name_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f'{HEADER}\r\n"x,y", 7 ,"6,5","",,3,2,\\\r\n\r\nx,7\r\nx,7,6,5,4,3,2,1,surplus'.encode()
    )
    (tmp_path / "header_only.csv").write_text(HEADER)
    (tmp_path / "empty.csv").write_text("")
    expected = [
        ("\\", "2", "3", None, None, "6,5", " 7 "),
        (*[None] * 6, "7"),
        tuple("1234567"),
    ]
    assert_rows(read_trips_csv(spark, str(tmp_path)).select(RAW_COLUMNS), expected)


def test_read_trips_csv_reports_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("pickup_latitude", "latitude"))
    with pytest.raises(ValueError, match="lack the columns: pickup_latitude"):
        read_trips_csv(spark, str(tmp_path))


def test_read_trips_csv_with_only_empty_files(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert_rows(read_trips_csv(spark, str(tmp_path)).select(RAW_COLUMNS), [])
