"""Spreadsheet workbooks (xlsx) for BI tools: a sharded writer and a parallel reader.

Spark has no Excel source, and the environment has no Excel library, so the
writer emits minimal SpreadsheetML (ECMA-376) with inline strings through the
standard ``zipfile`` module.

Writing is a Python data source (``format("quarry_xlsx")``): every task streams
its Arrow batches into workbooks of at most ``max_rows`` data rows, rolling
over to a new workbook at the limit. Tasks write under a staging folder with
attempt-specific names; the job commit publishes only the files reported by
committed tasks and removes the staging folder it created, so a retried or
speculative task never leaves duplicate rows. Files go through Arrow's
filesystem layer, so the target may be a local or mounted path, HDFS or an
object store (``s3://``, ``gs://``) that all executors can reach.

Reading is ``binaryFile`` plus ``mapInArrow``: each workbook's sheet is parsed
incrementally inside a task and its cells come out as strings, which are then
typed by JVM expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from quarry.session import filesystem, ship_package
from quarry.sources.csv import typed_from_strings

# Rows per sheet allowed by the file format, the header row included.
SHEET_ROW_LIMIT = 1_048_576
MAX_DATA_ROWS = SHEET_ROW_LIMIT - 1

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def column_letters(i: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _static_parts(sheet_name: str) -> dict[str, str]:
    return {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}"><sheets>'
            f'<sheet name="{escape(sheet_name, {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/>'
            '</sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>'),
    }


#: Characters that XML cannot hold or would change, and text that reads like an escape of one.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _xml_text(s: pd.Series) -> pd.Series:
    """Text for a cell; the file format writes a control character as ``_xHHHH_``."""
    s = s.str.replace(_UNSAFE, lambda m: f"_x{ord(m[0]):04X}_", regex=True)
    return (s.str.replace("&", "&amp;", regex=False).str.replace("<", "&lt;", regex=False)
            .str.replace(">", "&gt;", regex=False))


def _cell_text(parts: Iterator[ET.Element]) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in parts))


def _cells(col: pa.ChunkedArray | pa.Array, letter: str, rows: pd.Series) -> pd.Series:
    """Cell XML for one column of a batch; empty text for NULL and NaN cells.

    Integers and decimals keep all their digits. An infinite number becomes text,
    since a number cell cannot hold it.
    """
    t = col.type
    exact = pa.types.is_integer(t) or pa.types.is_decimal(t)
    s = (col.cast(pa.string()) if exact else col).to_pandas()
    ref = letter + rows
    if pa.types.is_timestamp(t) or pa.types.is_date(t):
        fmt = "%Y-%m-%d %H:%M:%S.%f" if pa.types.is_timestamp(t) else "%Y-%m-%d"
        valid = s.notna()
        text = pd.Series("", index=s.index, dtype=object)
        text[valid] = pd.to_datetime(s[valid]).dt.strftime(fmt)
        out = '<c r="' + ref + '" t="inlineStr"><is><t>' + text + "</t></is></c>"
    elif pa.types.is_boolean(t):
        valid = s.notna()
        text = s.map({True: "1", False: "0"}).fillna("")
        out = '<c r="' + ref + '" t="b"><v>' + text + "</v></c>"
    elif exact:
        valid = s.notna()
        out = '<c r="' + ref + '"><v>' + s.fillna("").astype(str) + "</v></c>"
    elif pa.types.is_floating(t):
        num = s.astype(float)
        valid = num.notna()
        out = '<c r="' + ref + '"><v>' + num.map(repr) + "</v></c>"
        text = '<c r="' + ref + '" t="inlineStr"><is><t>' + num.map({np.inf: "Infinity", -np.inf: "-Infinity"})
        out = out.where(~np.isinf(num), text + "</t></is></c>")
    else:
        valid = s.notna()
        text = _xml_text(s.fillna("").astype(str))
        out = '<c r="' + ref + '" t="inlineStr"><is><t xml:space="preserve">' + text + "</t></is></c>"
    return out.where(valid, "")


class _Book:
    """One workbook being written: the sheet is streamed, the other parts follow on close."""

    def __init__(self, fs: pafs.FileSystem, path: str, names: list[str], sheet_name: str):
        self.path = path
        self.sheet_name = sheet_name
        self.rows = 0
        self.stream = fs.open_output_stream(path)
        self.zf = zipfile.ZipFile(self.stream, "w", compression=zipfile.ZIP_DEFLATED)
        self.sheet = self.zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        header = "".join(f'<c r="{column_letters(i)}1" t="inlineStr"><is><t>{escape(n)}</t></is></c>'
                         for i, n in enumerate(names))
        self.sheet.write((f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}">'
                          f'<sheetData><row r="1">{header}</row>').encode("utf-8"))

    def write(self, batch: pa.RecordBatch) -> None:
        n = batch.num_rows
        rows = pd.Series(range(self.rows + 2, self.rows + 2 + n)).astype(str)
        body = pd.Series("", index=rows.index, dtype=object)
        for i in range(batch.num_columns):
            body = body + _cells(batch.column(i), column_letters(i), rows).values
        xml = ('<row r="' + rows + '">' + body + "</row>").str.cat()
        self.sheet.write(xml.encode("utf-8"))
        self.rows += n

    def close(self) -> None:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        for name, text in _static_parts(self.sheet_name).items():
            self.zf.writestr(name, text)
        self.zf.close()
        self.stream.close()


@dataclass
class WorkbookCommit(WriterCommitMessage):
    files: list[tuple[str, str]] = field(default_factory=list)


class WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, schema: T.StructType):
        self.uri = options["path"]
        self.sheet_name = options.get("sheet_name", "Data")
        self.max_rows = int(options.get("max_rows", MAX_DATA_ROWS))
        self.names = [f.name for f in schema.fields]
        self.job = uuid.uuid4().hex

    def _paths(self) -> tuple[pafs.FileSystem, str, str]:
        fs, root = filesystem(self.uri)
        return fs, root, posixpath.join(root, f"_staging-{self.job}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WorkbookCommit:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, root, staging = self._paths()
        fs.create_dir(staging, recursive=True)
        files: list[tuple[str, str]] = []
        book: _Book | None = None
        for batch in iterator:
            start = 0
            while start < batch.num_rows:
                if book is None:
                    name = f"part-{part:05d}-{len(files):04d}"
                    book = _Book(fs, posixpath.join(staging, f"{name}.attempt-{attempt}.xlsx"), self.names,
                                 self.sheet_name)
                    files.append((book.path, posixpath.join(root, f"{name}-{self.job}.xlsx")))
                take = min(batch.num_rows - start, self.max_rows - book.rows)
                book.write(batch.slice(start, take))
                start += take
                if book.rows >= self.max_rows:
                    book.close()
                    book = None
        if book is not None:
            book.close()
        return WorkbookCommit(files=files)

    def commit(self, messages) -> None:
        fs, _, staging = self._paths()
        for m in messages:
            for staged, final in (m.files if m else []):
                fs.move(staged, final)
        self._drop_staging(fs, staging)

    def abort(self, messages) -> None:
        fs, _, staging = self._paths()
        self._drop_staging(fs, staging)

    @staticmethod
    def _drop_staging(fs: pafs.FileSystem, staging: str) -> None:
        """Remove this job's own staging folder (attempt files of failed or duplicate tasks)."""
        if fs.get_file_info(staging).type != pafs.FileType.NotFound:
            fs.delete_dir(staging)


class WorkbookDataSource(DataSource):
    """``df.write.format("quarry_xlsx").option("path", folder).mode("append").save()``."""

    @classmethod
    def name(cls) -> str:
        return "quarry_xlsx"

    def writer(self, schema: T.StructType, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(dict(self.options), schema)


def write_workbooks(df: DataFrame, path: str, sheet_name: str = "Data", max_rows: int = MAX_DATA_ROWS) -> None:
    """Write ``df`` as xlsx workbooks (one sheet ``sheet_name``, header row) into the folder ``path``.

    Each workbook holds at most ``max_rows`` data rows. Files are added to the
    folder with job-unique names; nothing in it is replaced or removed.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.dataSource.register(WorkbookDataSource)
    fs, root = filesystem(path)
    fs.create_dir(root, recursive=True)
    (df.write.format("quarry_xlsx").mode("append").option("path", path)
     .option("sheet_name", sheet_name).option("max_rows", str(max_rows)).save())


# ---------------------------------------------------------------- reading

def _sheet_member(archive: zipfile.ZipFile, sheet_name: str) -> str:
    wb = ET.fromstring(archive.read("xl/workbook.xml"))
    rid = None
    for sheet in wb.iter(f"{{{_NS}}}sheet"):
        if sheet.get("name") == sheet_name:
            rid = sheet.get(f"{{{_REL_NS}}}id")
    if rid is None:
        raise ValueError(f"no sheet named {sheet_name!r}")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError(f"sheet {sheet_name!r} has no part")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_cell_text(si.iter(f"{{{_NS}}}t")) for si in root.iter(f"{{{_NS}}}si")]


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _sheet_rows(data: bytes, sheet_name: str) -> Iterator[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_sheet_member(archive, sheet_name)) as sheet:
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != f"{{{_NS}}}row":
                    continue
                values: list[str | None] = []
                for pos, c in enumerate(elem.iter(f"{{{_NS}}}c")):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _cell_text(c.iter(f"{{{_NS}}}t"))
                    else:
                        v = c.find(f"{{{_NS}}}v")
                        value = None if v is None else (v.text or "")
                        if value is not None and kind == "s":
                            value = shared[int(value)]
                    values.extend([None] * (idx + 1 - len(values)))
                    values[idx] = value
                elem.clear()
                yield values


def _reader(names: list[str], sheet_name: str, batch_rows: int = 50_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content").to_pylist():
                rows = _sheet_rows(data, sheet_name)
                header = next(rows, None)
                if header is None:
                    continue
                pos = {h: i for i, h in enumerate(header) if h is not None}
                take = [pos.get(n) for n in names]
                buf: list[list[str | None]] = [[] for _ in names]
                for r in rows:
                    for j, i in enumerate(take):
                        buf[j].append(r[i] if i is not None and i < len(r) else None)
                    if len(buf[0]) >= batch_rows:
                        yield pa.RecordBatch.from_arrays([pa.array(b, pa.string()) for b in buf], names=names)
                        buf = [[] for _ in names]
                if buf[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(b, pa.string()) for b in buf], names=names)
    return run


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, sheet_name: str = "Data") -> DataFrame:
    """Rows of sheet ``sheet_name`` of every workbook under ``path``, matched to ``schema`` by header name.

    Empty cells read as NULL.
    """
    ship_package(spark)
    books = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("content"))
    names = [f.name for f in schema.fields]
    raw = books.mapInArrow(_reader(names, sheet_name), ", ".join(f"`{n}` string" for n in names))
    return typed_from_strings(raw, schema, ("",))
