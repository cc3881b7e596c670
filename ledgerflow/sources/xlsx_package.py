"""Package rendered sheet XML into XLSX files and save them. Runs on executors."""

import io
import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem

# The static parts of a single-sheet workbook, as specified by ECMA-376.
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_ONE_LINK = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_LINKS}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_SHEET_PART = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _ONE_LINK.format(kind="officeDocument", target="xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _ONE_LINK.format(
        kind="worksheet", target=f"/{_SHEET_PART}"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}


def pack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert (source_file, row_xml), sorted by file and row, into (source_file, file_bytes)."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for name, file_rows in groupby(rows, key=itemgetter(0)):
        content = _build_workbook(map(itemgetter(1), file_rows))
        yield pa.record_batch({"source_file": [name], "file_bytes": [content]})


def save_files(files: Iterable[tuple[str, bytes]], folder_uri: str) -> None:
    """Write each file to its relative path under `folder_uri`. Task retries are idempotent."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for name, content in files:
        if {"", ".", ".."} & set(name.replace("\\", "/").split("/")):
            raise ValueError(f"{name!r} is no plain relative path")
        path = posixpath.join(folder, name)
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(path, compression=None) as stream:
            stream.write(content)


def _build_workbook(row_xml: Iterable[str]) -> bytes:
    """Stream rows into an XLSX archive. Entries have no timestamp, so output is deterministic."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in _FIXED_PARTS.items():
            with archive.open(name, "w") as part:
                part.write(xml.encode())
        with archive.open(_SHEET_PART, "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            sheet.writelines(row.encode() for row in row_xml)
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()
