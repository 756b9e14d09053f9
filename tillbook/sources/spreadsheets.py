"""Parse CSV files and Excel workbooks into rows of strings on a Python worker.

Spark has no built-in Excel reader. This module is shipped to the workers with the task, so it
imports nothing else from this package.
"""

import csv
import io
import posixpath
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import IO
from xml.etree import ElementTree

Cells = dict[int, str]

# Exceptions the parsers raise on truncated or corrupt input.
_READ_ERRORS = (
    csv.Error,
    ElementTree.ParseError,
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _iter_csv_rows(content: bytes) -> Iterator[Cells]:
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    for row in csv.reader(
        io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    ):
        yield dict(enumerate(row))


def _text(element: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in filter(str.isalpha, cell_ref.upper()):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_cells(row: ElementTree.Element, shared_strings: Sequence[str]) -> Cells:
    cells, index = {}, -1
    for cell in row.findall("{*}c"):
        index = _column_index(cell.get("r")) if cell.get("r") else index + 1
        value = cell.findtext("{*}v", "")
        inline_string = cell.find("{*}is")
        if inline_string is not None:
            value = _text(inline_string)
        elif value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        cells[index] = value
    return cells


def _iter_elements(xml: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """Yield each fully parsed ``name`` element, removing it from the tree when iteration resumes."""
    parents = []
    for event, element in ElementTree.iterparse(xml, ("start", "end")):
        if event == "start":
            parents.append(element)
        elif parents.pop().tag.rpartition("}")[2] == name:
            yield element
            parents[-1].remove(element)


def _iter_workbook_rows(content: bytes) -> Iterator[Cells]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def open_part(target: str) -> IO[bytes]:
            return archive.open(
                posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            )

        relationships = ElementTree.parse(
            open_part("_rels/workbook.xml.rels")
        ).getroot()
        shared_strings = [
            _text(item)
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in _iter_elements(open_part(rel.attrib["Target"]), "si")
        ]
        first_sheet = ElementTree.parse(open_part("workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )[0]
        rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][
            0
        ]
        sheet_path = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}[
            rel_id
        ]
        for row in _iter_elements(open_part(sheet_path), "row"):
            yield _parse_cells(row, shared_strings)


_READERS = {"csv": _iter_csv_rows, "xlsx": _iter_workbook_rows}


def read_sheet(
    file_name: str,
    content: bytes | None,
    columns: Sequence[str],
    required: Sequence[str],
) -> tuple[str, Iterable[list[str | None]]]:
    """Return the file's status and, if it is ``ok``, the selected columns of its non-empty rows.

    Corruption anywhere rejects the whole file. It is therefore read twice, once to validate it and
    once to stream its rows, so that they never have to be held in memory all at once.
    """
    _, dot, extension = file_name.lower().rpartition(".")
    if not dot or extension not in _READERS:
        return "unsupported_format", ()
    if content is None:
        return "unreadable", ()
    try:
        deque(_READERS[extension](content), maxlen=0)
    except _READ_ERRORS:
        return "unreadable", ()
    rows = _READERS[extension](content)
    index_by_header = {
        header: index for index, header in reversed(next(rows, {}).items())
    }
    if not index_by_header.keys() >= set(required):
        return "missing_column", ()
    indices = [index_by_header.get(header) for header in columns]
    return "ok", (
        [row.get(i) or None for i in indices] for row in rows if any(row.values())
    )
