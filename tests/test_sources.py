"""Raw-file readers: one sheet of many workbooks, and CSV extracts in mixed
encodings and separators. The files are small ones written by the tests."""

import io
import os
import tempfile
import zipfile

import pytest

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(path, sheets, shared=(), styles=""):
    """A minimal .xlsx with the given {sheet name: sheetData XML} parts."""
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, start=1)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, data in enumerate(sheets.values(), start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
        if styles:
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
        if shared:
            items = "".join(f"<si>{s}</si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')


def test_hundredths_keep_decimals(spark):
    from finclose.functions.codes import hundredths
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("12.50",), ("1,234",), ("-",), (None,), ("-7",), ("x",)], "t string")
    got = [None if r[0] is None else float(r[0]) for r in rows.select(hundredths(F.col("t"))).collect()]
    assert got == [0.125, 12.34, 0.0, 0.0, -0.07, None]
