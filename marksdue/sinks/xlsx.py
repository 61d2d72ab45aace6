"""Serialize rendered rows into ``.xlsx`` workbooks inside Spark tasks."""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa

ROWS_PER_CHUNK = 1_000

# Namespaces and media types of the Office Open XML standard.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_PART_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
# Cell style 0 is the default; style 1 formats a number as a date.
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font/></fonts><fills>'
    '<fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="15" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
# Matches characters that XML cannot preserve and literal text that looks like an escape sequence.
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def build_workbook(
    sheets: Sequence[str], sheet_chunks: Iterable[Iterable[str]]
) -> bytes:
    """Build a workbook from sheet names and each sheet's XML, given in chunks of complete rows.

    Chunks are compressed incrementally. The output is byte-for-byte deterministic.
    """
    members = [f"sheet{number}.xml" for number in range(1, len(sheets) + 1)]
    part_types = {**dict.fromkeys(members, "worksheet"), "styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="r{number}"/>'
        for number, name in enumerate(sheets, 1)
    )
    parts = {
        "[Content_Types].xml": _content_types_xml(
            {"workbook.xml": "sheet.main", **part_types}
        ),
        "_rels/.rels": _relationships_xml([("xl/workbook.xml", "officeDocument")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(part_types.items()),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/styles.xml": _STYLES_XML,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in parts.items():
            _write(archive, name, [xml])
        for member, chunks in zip(members, sheet_chunks, strict=True):
            _write(archive, f"xl/{member}", _iter_sheet_xml(chunks))
    return buffer.getvalue()


def pack_volumes(
    sheets: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine row ``xml`` into one workbook (``content``) per ``snapshot_date`` and ``volume``.

    Input must be sorted by those two columns and ``sheet``, with at least a header row per sheet.
    """
    for (snapshot, volume), chunks in groupby(
        _iter_row_chunks(batches), itemgetter(0, 1)
    ):
        sheet_chunks = (
            map(itemgetter(3), group) for _, group in groupby(chunks, itemgetter(2))
        )
        yield pa.record_batch(
            {
                "snapshot_date": [snapshot],
                "volume": [volume],
                "content": [build_workbook(sheets, sheet_chunks)],
            }
        )


def _iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(snapshot_date, volume, sheet, xml)`` for each chunk of rows within a sheet."""
    for batch in batches:
        keys = batch.select(["snapshot_date", "volume", "sheet"]).columns
        is_start = np.arange(len(batch)) % ROWS_PER_CHUNK == 0
        for values in (key.to_numpy(zero_copy_only=False) for key in keys):
            is_start[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(is_start).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            xml = "".join(batch["xml"][start:end].to_pylist())
            yield *(key[start].as_py() for key in keys), xml


def _write(archive: zipfile.ZipFile, name: str, chunks: Iterable[str]) -> None:
    with archive.open(name, "w") as member:
        for chunk in chunks:
            member.write(chunk.encode())


def _iter_sheet_xml(chunks: Iterable[str]) -> Iterator[str]:
    yield f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'
    for chunk in chunks:
        yield _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", chunk)
    yield "</sheetData></worksheet>"


def _relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, (target, rel_type) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _content_types_xml(part_types: Mapping[str, str]) -> str:
    types_xml = (
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
        + "".join(
            f'<Override PartName="/xl/{member}" ContentType="{_PART_CONTENT_TYPE.format(part_type)}"/>'
            for member, part_type in part_types.items()
        )
    )
    return f'<Types xmlns="{_PACKAGE_NS}/content-types">{types_xml}</Types>'
