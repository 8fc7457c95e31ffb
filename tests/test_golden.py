"""Hand-worked examples: text repair, field extraction and a two-document warehouse."""

from __future__ import annotations

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions import text as repair
from gradebook.plans.incremental import WarehouseStore

# Two invented transcripts, in the printed layout: names and numbers are made up for the test.
DOC_A = """NRP / Nama 9000230001 / Sari Contoh
SKS Tempuh / SKS Lulus 18 / 14
Status Normal/Aktif
Tahap: Persiapan
XA100001 Matematika Dasar 3 2023/Gs/A A
XA100002 Algoritma dan Pemrograman 4 2023/Gs/D D
XA100002 Algoritma dan Pemrograman 4 2023/Gn/B B
Total Sks Tahap Persiapan : 7
IP Tahap Persiapan : 3.43
\fTahap: Sarjana
XA200001 Sistem Basis Data 3 2023/Gn/AB AB
XA200002 Administrasi Basis Data 3 2024/Gs/A A
XA200003 Etika 1 2024/Gs/BC BC
Total Sks Tahap Sarjana : 7
IP Tahap Sarjana : 3.57
IPK 3.50
"""

DOC_B = """NRP / Nama 9000240002 / Budi Uji
SKS Tempuh / SKS Lulus 18 / 10
Status Cuti
Tahap: Persiapan
XA100001 Matematika Dasar 3 2023/Gs/E E
XA100002 Algoritma dan Pemrograman 4 2023/Gs/E E
XA100001 Matematika Dasar 3 2023/Gn/B B
XA100002 Algoritma dan Pemrograman 4 2023/Gn/C C
XA200001 Sistem Basis Data 3 2024/Gs/C C
XA200009 Seminar 1 2024/Gs/T T
IPK 2.30
"""


@pytest.mark.parametrize("raw,want", [
    ("Sis tem BasisData", "Sistem Basis Data"),
    ("Algoritma dan Pemrograman", "Algoritma dan Pemrograman"),
    ("Analisis dan desain", "Analisisdandesain"),
    ("a b c", "ab c"),
    ("Peserta", "Pe serta"),
    ("Etika  profesi", "Etika profesi"),
    ("Data Mining\r\n", "Data Mining"),
    ("x\u001cy", "xy"),
    ("X\u001cY", "X Y"),
    ("A\u00a0\u00a0B", "A B"),
    ("   ", ""),
])
def test_text_repair(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "p string").select(repair.repair_page(F.col("p"))).first()[0]
    assert got == want


HEAD = "NRP / Nama 1 / N\nSKS Tempuh / SKS Lulus 1 / 1\nStatus S\nTahap: Persiapan\n"
ROW = "XA100001 Kimia 3 2023/Gs/A A\n"


def _files(spark, docs):
    rows = [(path, batch, datetime.datetime(2025, 9, 1), len(text.encode()), bytearray(text.encode()))
            for path, batch, text in docs]
    return spark.createDataFrame(rows, schemas.TRANSCRIPT_FILES)
