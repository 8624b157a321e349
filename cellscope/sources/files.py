"""Executor-side writers of single files (CSV with a byte-order mark and
minimal XLSX workbooks), used by the export jobs.

Files are opened through ``pyarrow.fs``, so the same code writes to a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import csv
import io
import sys
import uuid
import zipfile
from xml.sax.saxutils import escape

import pyarrow.fs as pafs
from pyspark import cloudpickle

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_whole(path: str, data: bytes) -> None:
    """Write a file that appears under its name only when it is complete."""
    fs, place = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    folder, name = place.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(draft) as out:
        out.write(data)
    fs.move(draft, place)


def csv_bytes(header: list[str], rows) -> bytes:
    """UTF-8 CSV text with a byte-order mark and one header line."""
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return "﻿".encode("utf-8") + buf.getvalue().encode("utf-8")


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        name = chr(65 + rem) + name
    return name


_ILLEGAL_XML = {c: None for c in range(32) if c not in (9, 10, 13)}


def _cell(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) and v == v and v not in (float("inf"), float("-inf")):
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    text = escape(str(v).translate(_ILLEGAL_XML))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def xlsx_bytes(header: list[str], rows) -> bytes:
    """A one-sheet workbook: a header row, then the rows in order."""
    lines = []
    for r_idx, row in enumerate([header] + [list(r) for r in rows], start=1):
        cells = "".join(_cell(f"{_col_name(c)}{r_idx}", v) for c, v in enumerate(row))
        lines.append(f'<row r="{r_idx}">{cells}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(lines)}</sheetData></worksheet>')
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            '</Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            '</Relationships>'),
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def read_xlsx_rows(data: bytes) -> list[list[str | None]]:
    """Values of the first sheet as text rows (header included).

    Reads shared and inline strings and plain numbers; styles, formulas
    and dates are not interpreted.
    """
    import xml.etree.ElementTree as ET
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")))
        names = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet"))
        root = ET.fromstring(z.read(names[0]))
    rows = []
    for row in root.iter(f"{{{ns['m']}}}row"):
        vals: dict[int, str | None] = {}
        for c in row.findall("m:c", ns):
            ref = c.get("r", "")
            letters = "".join(ch for ch in ref if ch.isalpha())
            col = 0
            for ch in letters:
                col = col * 26 + (ord(ch) - 64)
            t = c.get("t")
            if t == "inlineStr":
                v = "".join(x.text or "" for x in c.iter(f"{{{ns['m']}}}t"))
            else:
                ve = c.find("m:v", ns)
                v = ve.text if ve is not None else None
                if t == "s" and v is not None:
                    v = shared[int(v)]
            vals[col - 1] = v
        width = max(vals) + 1 if vals else 0
        rows.append([vals.get(i) for i in range(width)])
    return rows
