"""Parse the cell values of an XLSX file as strings. Runs on executors and uses only the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions that a truncated, corrupt or non-XLSX file can raise.
PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in XLSX number format IDs for dates and for time-only values.
DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
TIME_FORMAT_IDS = {18, 19, 20, 21, 45, 46, 47}

# Matches quoted text, escaped characters, colours and locales in a number format, but not elapsed time like `[h]`.
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')

# XLSX escapes control characters and underscores, e.g. `_x000D_` for a carriage return.
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# Matches the opening `sheetData` tag that precedes the rows, and captures its namespace prefix.
SHEET_DATA_START_PATTERN = re.compile(rb"<((?:\w+:)?)sheetData\s*>")

# Approximate size of the XML chunks in which a sheet is parsed.
CHUNK_BYTES = 250_000


class Cell(NamedTuple):
    """A cell's zero-based column index, its string value, and whether it is stored as a number."""

    column: int
    text: str
    numeric: bool


class Workbook:
    """An open XLSX file. Multiple tasks can decode it in parallel, each reading one shard of its rows."""

    def __init__(self, content: bytes, shard_index: int = 0, num_shards: int = 1):
        self.share, self.shares = shard_index, num_shards
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = self._xml("xl/_rels/workbook.xml.rels")
        path_by_id = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in relationships
        }
        path_by_type = {
            rel.attrib["Type"].rpartition("/")[2]: path_by_id[rel.attrib["Id"]]
            for rel in relationships
        }
        workbook_xml = self._xml("xl/workbook.xml")
        sheet_elements = workbook_xml.iterfind("{*}sheets/{*}sheet")
        self.sheets = [
            path_by_id[rel_id]
            for sheet in sheet_elements
            for name, rel_id in sheet.items()
            if name.endswith("}id")
        ]
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook_xml.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings = (
            list(self._shared_strings(path_by_type["sharedStrings"]))
            if "sharedStrings" in path_by_type
            else []
        )
        self._styles = (
            _parse_datetime_styles(self._xml(path_by_type["styles"]))
            if "styles" in path_by_type
            else {}
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield (row number, non-empty cells) for row 1 and this shard's other rows. `sheet` is one of `sheets`."""
        row_no = 0
        for chunk_index, (chunk, row_count) in enumerate(self._pieces(sheet)):
            in_shard = chunk_index % self.shares == self.share
            if chunk_index and not in_shard:
                row_no += row_count
                continue
            for row in ElementTree.fromstring(chunk).iterfind("{*}sheetData/{*}row"):
                row_no = int(row.get("r", row_no + 1))
                if in_shard or row_no == 1:
                    yield row_no, self._cells(row)

    def _pieces(self, sheet: str) -> Iterator[tuple[bytes, int]]:
        """Split a sheet at row boundaries into well-formed XML chunks, each with its row count (0 for the last).

        Splitting is cheap compared with parsing, which lets shards process the same sheet in parallel.
        """
        with self._archive.open(sheet) as stream:
            buffer = stream.read(CHUNK_BYTES)
            if start_match := SHEET_DATA_START_PATTERN.search(buffer):
                opening_xml = buffer[: start_match.end()]
                prefix = start_match[1]
                closing_xml = b"</%bsheetData></%bworksheet>" % (prefix, prefix)
                while next_block := stream.read(CHUNK_BYTES):
                    rows_xml, row_end_tag, remainder = buffer.rpartition(
                        b"</%brow>" % prefix
                    )
                    if row_end_tag:
                        yield rows_xml + row_end_tag + closing_xml, rows_xml.count(
                            b"<%brow" % prefix
                        )
                    buffer = (
                        (opening_xml if row_end_tag else b"") + remainder + next_block
                    )
            yield buffer + stream.read(), 0

    def _cells(self, row: ElementTree.Element) -> list[Cell]:
        cells, column = [], -1
        for element in row:
            address = element.get("r")
            column = _parse_column_index(address) if address else column + 1
            text, is_numeric = self._value(element)
            if text:
                cells.append(Cell(column, text, is_numeric))
        return cells

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, bool]:
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is"))), False
        raw_value = cell.findtext(namespace + "v")
        if not raw_value or cell_type == "e":
            return None, False
        if cell_type == "s":
            return self._strings[int(raw_value)], False
        if cell_type == "n":
            return self._number(raw_value, self._styles.get(cell.get("s", "0"))), True
        if cell_type == "d":
            return raw_value.replace("T", " ").strip()[:19], True
        return (str(raw_value == "1") if cell_type == "b" else raw_value), False

    def _number(self, raw_value: str, style: str | None) -> str:
        if style is None:
            return raw_value
        try:
            timestamp = self._epoch + timedelta(
                seconds=round(float(raw_value) * 86_400)
            )
        except (OverflowError, ValueError):
            return raw_value
        return (
            timestamp.isoformat(" ")
            if style == "date"
            else timestamp.time().isoformat()
        )

    def _xml(self, part_path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part_path))

    def _shared_strings(self, part_path: str) -> Iterator[str]:
        with self._archive.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith("}si"):
                    yield _parse_rich_text(element)
                    element.clear()


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate and unescape the text runs of a string item, ignoring phonetic hints."""
    namespace = item.tag[:-2]
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )
    return (
        ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_index(address: str) -> int:
    column = 0
    for letter in address.rstrip("0123456789"):
        column = column * 26 + ord(letter) - ord("A") + 1
    return column - 1


def _parse_datetime_styles(styles: ElementTree.Element) -> dict[str, str | None]:
    """Map each cell style index to `date`, `time`, or None for a plain number."""
    type_by_format_id = dict.fromkeys(DATE_FORMAT_IDS, "date") | dict.fromkeys(
        TIME_FORMAT_IDS, "time"
    )
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = set(
            FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", "").lower())
        ) & set("dmyhs")
        is_date = bool(tokens & set("dy")) or tokens == {"m"}
        type_by_format_id[int(custom_format.attrib["numFmtId"])] = (
            "date" if is_date else "time" if tokens else None
        )
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index): type_by_format_id.get(int(cell_format.get("numFmtId", 0)))
        for index, cell_format in enumerate(cell_formats)
    }
