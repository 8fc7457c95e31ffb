"""Decoding, repair and parsing jobs against a plain-Python model, document by document."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest

import model
from compare import normalise, same_bag, spark_rows
from conftest import data_dir
from gradebook import schemas
from gradebook.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def files(folder: str):
    rows = duckdb.sql(
        f"SELECT path, batch_id, content FROM read_parquet('{data_dir(folder)}/transcript_files.parquet')"
    ).fetchall()
    return [(p, b, bytes(c)) for p, b, c in rows if model.scanned(p)]


def norm(rows):
    return [tuple(normalise(v) for v in r) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,step", [("join_split_words", model.step1), ("split_conjunctions", model.step2),
                                       ("split_camel_case", model.step3), ("squeeze_whitespace", model.step4)])
def test_repair_steps(spark, folder, name, step):
    want = []
    for path, batch, content in files(folder):
        ps, err = model.pages(content)
        want += [(path, batch, i, step(p)) for i, p in enumerate(ps)]
    got = spark_rows(getattr(jobs, name)(spark, data_dir(folder)))
    assert same_bag(got, norm(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_assemble_document(spark, folder):
    want = [(p, b, model.document_text(c)) for p, b, c in files(folder)]
    assert same_bag(spark_rows(jobs.assemble_document(spark, data_dir(folder))), norm(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_pages(spark, folder):
    want = [(p, b, *model.pages(c)) for p, b, c in files(folder)]
    got = [(p, b, list(ps), e) for p, b, ps, e in jobs.extract_pages(spark, data_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


# Two invented transcripts and an unreadable file, with what each job must find in them.
GOOD = """NRP / Nama 1060240001 / Ayu Lestari
SKS Tempuh / SKS Lulus 10 / 7
Status Normal/Aktif
Tahap: Persiapan
IF100001 Kalkulus 3 2020/Gs/A A
Total Sks Tahap Persiapan : 3
IP Tahap Persiapan : 4.00
\fTahap: Sarjana
IF200002 Basis Data 4 2021/Gn/C C
Total Sks Tahap Sarjana : 4
IP Tahap Sarjana : 2.00
IPK 3.00
"""
NO_COURSES = """NRP / Nama 1060240002 / Budi
SKS Tempuh / SKS Lulus 0 / 0
Status Cuti
Tahap: Persiapan
IPK 0.00
"""


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    contents = {"a.pdf": GOOD.encode(), "b.PDF": NO_COURSES.encode(), "c.pdf": b"\xff\xfe", "notes.txt": b"x"}
    rows = [(f"source/{name}", 4, datetime(2025, 9, 1), len(data), data) for name, data in contents.items()]
    spark.createDataFrame(rows, schemas.TRANSCRIPT_FILES).write.parquet(f"{folder}/transcript_files.parquet")
    return folder


def found(df) -> list[tuple]:
    return sorted(tuple(str(v) for v in row) for row in df.collect())


def test_worked_headers_and_phases(spark, worked):
    assert found(jobs.extract_student(spark, worked)) == [
        ("source/a.pdf", "4", "1060240001", "Ayu Lestari", "Normal/Aktif", "3.00", "10", "7"),
        ("source/b.PDF", "4", "1060240002", "Budi", "Cuti", "0.00", "0", "0")]
    assert found(jobs.extract_phase_summary(spark, worked)) == [
        ("source/a.pdf", "4", "4.00", "3", "2.00", "4"), ("source/b.PDF", "4", "0.00", "0", "0.00", "0")]


def test_worked_course_rows(spark, worked):
    first = ("IF100001", "Kalkulus", "3", "2020", "Gasal", "A", "Persiapan")
    second = ("IF200002", "Basis Data", "4", "2021", "Genap", "C", "Sarjana")
    assert found(jobs.extract_courses(spark, worked)) == [("source/a.pdf", "4", "0", *first), ("source/a.pdf", "4", "1", *second)]
    assert found(jobs.decode_term(spark, worked)) == [("source/a.pdf", "4", "0", "2020", "Gasal"), ("source/a.pdf", "4", "1", "2021", "Genap")]
    assert found(jobs.assign_phase(spark, worked)) == [("source/a.pdf", "4", "0", "Persiapan"), ("source/a.pdf", "4", "1", "Sarjana")]
    assert found(jobs.parse_transcripts(spark, worked)) == [
        ("source/a.pdf", "4", "0", "1060240001", *first), ("source/a.pdf", "4", "1", "1060240001", *second)]


def test_worked_validation(spark, worked):
    assert found(jobs.validate_documents(spark, worked)) == [
        ("source/a.pdf", "4", "True", "None"), ("source/b.PDF", "4", "False", "no_courses"), ("source/c.pdf", "4", "False", "unreadable")]
    assert found(jobs.load_summary(spark, worked)) == [("4", "1", "2")]


def test_scan_documents_lists_direct_pdf_children(spark):
    want = [(p, b) for p, b, _ in files("odd")]
    got = [(r.path, r.batch_id) for r in jobs.scan_documents(spark, data_dir("odd")).collect()]
    assert sorted(got) == sorted(want)


def test_python_decoder_matches_the_built_in_one(spark):
    from gradebook.sources.files import extract_pages as pages_of, read_transcript_files, utf8_form_feed_decoder

    files = read_transcript_files(spark, f"{data_dir('odd')}/transcript_files.parquet")
    builtin = [(p, b, list(ps), e) for p, b, ps, e in pages_of(files).collect()]
    python = [(p, b, list(ps), e) for p, b, ps, e in pages_of(files, decoder=utf8_form_feed_decoder).collect()]
    assert sorted(builtin, key=str) == sorted(python, key=str)


def test_folder_listing_takes_direct_pdf_children(spark, tmp_path):
    from gradebook.sources.files import read_folder

    # Made-up file names and contents for the listing test.
    for name in ["a.pdf", "b.PDF", "c.Pdf", "notes.txt", "old.pdf.bak"]:
        (tmp_path / name).write_bytes(b"x")
    (tmp_path / "arsip").mkdir()
    (tmp_path / "arsip" / "d.pdf").write_bytes(b"x")
    rows = read_folder(spark, str(tmp_path), batch_id=3).collect()
    assert sorted(r.path.rsplit("/", 1)[-1] for r in rows) == ["a.pdf", "b.PDF", "c.Pdf"]
    assert {r.batch_id for r in rows} == {3}


def test_missing_folder_is_an_empty_load(spark, tmp_path):
    from gradebook.sources.files import read_folder

    assert read_folder(spark, str(tmp_path / "missing"), batch_id=1).count() == 0
