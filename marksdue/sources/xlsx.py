"""Read cell values from Excel workbooks inside Spark tasks."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from xml.etree import ElementTree

import pyarrow as pa

# Epoch of Excel serial dates.
SERIAL_EPOCH = date(1899, 12, 30)
# Magic bytes of the legacy binary .xls format.
XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"
XLRD_REQUIRED_MESSAGE = (
    "there are .xls workbooks, so the package xlrd must be installed on the executors"
)
ROWS_PER_BATCH = 10_000

_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class NumericText(str):
    """The raw string value of a numeric cell."""


def date_text(cell: str) -> str:
    """Format a serial date as ``yyyy-MM-dd``, leaving text and out-of-range numbers unchanged."""
    if not isinstance(cell, NumericText):
        return cell
    try:
        return (SERIAL_EPOCH + timedelta(days=int(float(cell)))).isoformat()
    except (OverflowError, ValueError):
        return str(cell)


def whole_number(cell: str) -> int | None:
    """Return the value of a numeric cell holding a 32-bit integer, otherwise ``None``."""
    try:
        value = float(cell)
    except ValueError:
        return None
    is_int32 = value.is_integer() and -(2**31) <= value < 2**31
    return int(value) if is_int32 and isinstance(cell, NumericText) else None


class Workbook:
    """Reader for ``.xlsx`` files. ``sheets`` maps sheet names to archive members, in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        members, self._shared = {}, []
        for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship"):
            member = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            members[rel.get("Id")] = member
            if rel.get("Type", "").endswith("/sharedStrings"):
                self._shared = [
                    _extract_text(item) for item in self._elements(member, "si")
                ]
        self.sheets = {
            sheet.attrib["name"]: members[rel_id]
            for sheet in self._elements("xl/workbook.xml", "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and its non-empty cells, keyed by column number."""
        row_no = 0
        for row in self._elements(self.sheets[sheet], "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, column_no = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                column_no = _parse_column_number(letters) if letters else column_no + 1
                if value := self._value(cell):
                    cells[column_no] = value
            yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        for child in cell:
            if child.tag.endswith("}is"):
                return _extract_text(child)
            if child.tag.endswith("}v") and child.text:
                if cell_type == "s":
                    return self._shared[int(child.text)]
                return NumericText(child.text) if cell_type == "n" else child.text
        return None

    def _elements(self, member: str, tag: str) -> Iterator[ElementTree.Element]:
        suffix = "}" + tag
        with self._archive.open(member) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()


class BinaryWorkbook:
    """Reader for ``.xls`` files.

    Requires the optional ``xlrd`` package. A missing package is not treated as a corrupt file.
    """

    def __init__(self, content: bytes):
        try:
            import xlrd
        except ImportError as error:
            raise ImportError(XLRD_REQUIRED_MESSAGE) from error
        try:
            book = xlrd.open_workbook(file_contents=content, logfile=io.StringIO())
        except Exception as error:
            # The exceptions xlrd raises for corrupt files share no narrower base class.
            raise ValueError(f"cannot read the .xls format: {error}") from error
        self.sheets = {sheet.name: sheet for sheet in book.sheets()}

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield rows in the same format as ``Workbook.rows``."""
        for row_no, row in enumerate(self.sheets[sheet].get_rows(), 1):
            texts = [_to_cell_text(cell.value) for cell in row]
            yield row_no, {
                column_no: text for column_no, text in enumerate(texts, 1) if text
            }


def _to_cell_text(value: str | float) -> str:
    return (
        value if isinstance(value, str) else NumericText(str(value).removesuffix(".0"))
    )


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain text and rich text runs, skipping phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


@dataclass(frozen=True)
class SheetLayout:
    """The sheets and columns to read from a workbook.

    ``columns`` maps each selected header to its cell converter. ``sheet_names`` is a regex that
    must match the full name of each sheet to read; if omitted, only the first sheet is read.
    With ``hand_kept``, every header is required, and headers are normalized before matching
    (``Alias Name`` matches ``alias_name``).
    """

    columns: Mapping[str, Callable[[str], object]]
    header_row: int
    sheet_names: str | None = None
    hand_kept: bool = False

    def lines(self, content: bytes) -> Iterator[tuple]:
        """Yield sheet name, line number and values for each row with data in a selected column."""
        reader_cls = BinaryWorkbook if content.startswith(XLS_SIGNATURE) else Workbook
        workbook = reader_cls(content)
        if self.sheet_names is None:
            sheets = list(workbook.sheets)[:1]
        else:
            sheets = [
                name for name in workbook.sheets if re.fullmatch(self.sheet_names, name)
            ]
        for sheet in sheets:
            for line_no, values in enumerate(self._values(workbook, sheet), 1):
                yield sheet, line_no, *values

    def _values(
        self, workbook: Workbook | BinaryWorkbook, sheet: str
    ) -> Iterator[list]:
        converters = None
        for row_no, cells in workbook.rows(sheet):
            if row_no == self.header_row:
                converters = self._locate(cells)
            elif row_no > self.header_row:
                converters = converters or self._locate({})
                values = [
                    convert(cells[idx]) if idx in cells else None
                    for idx, convert in converters
                ]
                if values.count(None) < len(values):
                    yield values

    def _locate(self, headers: dict[int, str]) -> list[tuple[int | None, Callable]]:
        """Return the column number (``None`` if missing) and converter for each selected column."""
        if self.hand_kept:
            headers = {
                idx: header.lower().replace(" ", "_") for idx, header in headers.items()
            }
            if missing := [
                name for name in self.columns if name not in headers.values()
            ]:
                raise LookupError(f"it lacks the columns {missing}")
        first_index = {
            header: idx for idx, header in sorted(headers.items(), reverse=True)
        }
        return [
            (first_index.get(header), convert)
            for header, convert in self.columns.items()
        ]


class HeaderLayout(SheetLayout):
    """A layout that yields only the header row, if any, with null for each missing header."""

    def _values(
        self, workbook: Workbook | BinaryWorkbook, sheet: str
    ) -> Iterator[list]:
        # Read the entire sheet to detect corruption after the header row.
        for row_no, cells in workbook.rows(sheet):
            if row_no == self.header_row:
                yield [
                    header if header in cells.values() else None
                    for header in self.columns
                ]


def decode(
    layout: SheetLayout, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode rows of (keys, bytes) into rows of (keys, error, sheet, line number, values).

    Each workbook is fully parsed before any of its rows are emitted, so a corrupt file
    produces a single row containing the error message.
    """
    buffer = []
    for batch in batches:
        for file_row in zip(*batch.columns):
            *keys, content = (value.as_py() for value in file_row)
            try:
                buffer += [(*keys, None, *line) for line in layout.lines(content)]
            except _CORRUPT_FILE_ERRORS as error:
                null_padding = [None] * (len(schema) - len(keys) - 1)
                buffer.append(
                    (*keys, f"{type(error).__name__}: {error}", *null_padding)
                )
            if len(buffer) >= ROWS_PER_BATCH:
                yield from _iter_record_batches(buffer, schema)
                buffer = []
    yield from _iter_record_batches(buffer, schema)


def _iter_record_batches(
    rows: list[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), ROWS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*rows[start : start + ROWS_PER_BATCH])), schema=schema
        )
