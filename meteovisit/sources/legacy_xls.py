"""Cell values of legacy binary workbooks (BIFF8 records in an OLE2 container)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from struct import iter_unpack, unpack, unpack_from

from pyspark import cloudpickle

END_OF_CHAIN = 0xFFFFFFFA  # this and higher sector numbers are marks
BOUNDSHEET, SST, CONTINUE, XF, FORMAT, BOF, EOF = 0x85, 0xFC, 0x3C, 0xE0, 0x41E, 0x809, 0x0A
NUMBER, RK, MULRK, LABELSST, LABEL, RICH_LABEL, FORMULA, STRING, BOOLERR = 0x203, 0x27E, 0xBD, 0xFD, 0x204, 0xD6, 0x06, 0x207, 0x205


def workbook_stream(data: bytes) -> bytes:
    """The stream named ``Workbook`` of an OLE2 file."""
    size, small_size = 1 << unpack_from("<H", data, 30)[0], 1 << unpack_from("<H", data, 32)[0]
    sector = lambda i: data[(i + 1) * size : (i + 2) * size]
    numbers = lambda raw: [n for (n,) in iter_unpack("<I", raw)]
    first_directory, cutoff, first_small, _, more, _ = unpack_from("<I4xIIIII", data, 48)
    listed = numbers(data[76:512])
    while more < END_OF_CHAIN:
        *part, more = numbers(sector(more))
        listed += part
    table = [n for i in listed if i < END_OF_CHAIN for n in numbers(sector(i))]

    def chain(start: int, following: list[int]) -> Iterator[int]:
        for _ in following:  # a damaged chain may be a circle
            if start >= END_OF_CHAIN:
                return
            yield start
            start = following[start]

    read = lambda start: b"".join(map(sector, chain(start, table)))
    directory = read(first_directory)
    entries = {}
    for at in range(0, len(directory), 128):
        length = unpack_from("<H", directory, at + 64)[0]
        entries[directory[at : at + max(length - 2, 0)].decode("utf-16-le")] = unpack_from("<II", directory, at + 116)
    start, length = entries["Workbook"]
    if length >= cutoff:
        return read(start)[:length]
    small, following = read(entries["Root Entry"][0]), numbers(read(first_small))
    return b"".join(small[i * small_size : (i + 1) * small_size] for i in chain(start, following))[:length]


def _records(stream: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    """Records of the substream that begins at ``at``; substreams inside it, such as charts, are left out."""
    depth = 0
    while at + 4 <= len(stream):
        kind, length = unpack_from("<HH", stream, at)
        depth += (kind == BOF) - (kind == EOF)
        if depth == 0:
            return
        if depth == 1:
            yield kind, stream[at + 4 : at + 4 + length]
        at += 4 + length
    raise ValueError("the workbook ends in the middle of a sheet")


def _strings(chunks: list[bytes], count: int | None = None, at: int = 0) -> Iterator[str]:
    """Strings that may run on into the next chunk, which then tells its character width anew."""
    chunk = 0

    def take(n: int) -> bytes:
        nonlocal chunk, at
        taken = b""
        while len(taken) < n:
            if at == len(chunks[chunk]):
                chunk, at = chunk + 1, 0
            part = chunks[chunk][at : at + n - len(taken)]
            taken, at = taken + part, at + len(part)
        return taken

    for _ in range(count or 1):
        left, flags = unpack("<HB", take(3))
        runs = unpack("<H", take(2))[0] if flags & 8 else 0
        extra = unpack("<I", take(4))[0] if flags & 4 else 0
        wide, text = flags & 1, b""
        while left:
            if at == len(chunks[chunk]):
                chunk, at = chunk + 1, 1
                wide = chunks[chunk][0] & 1
            part = chunks[chunk][at : at + left * (1 + wide)]
            text += part if wide else part.decode("latin-1").encode("utf-16-le")
            left, at = left - len(part) // (1 + wide), at + len(part)
        take(4 * runs + extra)
        yield text.decode("utf-16-le")


def _packed_number(raw: int) -> float:
    """A number in 30 bits: an integer or the upper half of a double, perhaps times 100."""
    value = (raw - (1 << 32) if raw >> 31 else raw) >> 2 if raw & 2 else unpack("<d", bytes(4) + (raw & ~3).to_bytes(4, "little"))[0]
    return value / 100 if raw & 1 else float(value)


def read_rows(data: bytes) -> Iterator[tuple[int, int, dict[int, str | tuple[float, int | str]]]]:
    """``(sheet_idx, row_idx, {column: value})`` of every row that holds a value.

    A value is a text, or a number with its format: a built-in format's id
    or a custom format's code.  Formulas give their stored results.
    """
    stream = workbook_stream(data)
    sheets, formats, styles, shared, last = [], {}, [], [], None
    for kind, body in _records(stream):
        if kind == BOUNDSHEET and body[5] == 0:
            sheets.append(unpack_from("<I", body)[0])
        elif kind == FORMAT:
            formats[unpack_from("<H", body)[0]] = next(_strings([body], at=2))
        elif kind == XF:
            styles.append(unpack_from("<H", body, 2)[0])
        elif kind == SST or (kind == CONTINUE and last == SST):
            shared.append(body)
            kind = SST
        last = kind
    count = unpack_from("<I", shared[0], 4)[0] if shared else 0
    texts = list(_strings(shared, count, at=8)) if count else []
    for sheet_idx, start in enumerate(sheets):
        rows: dict[int, dict] = {}
        waiting = None
        for kind, body in _records(stream, start):
            if kind == STRING and waiting:
                rows.setdefault(waiting[0], {})[waiting[1]] = next(_strings([body]))
            if kind not in (NUMBER, RK, MULRK, LABELSST, LABEL, RICH_LABEL, FORMULA, BOOLERR):
                continue
            row, column, style = unpack_from("<HHH", body)
            cells, number = rows.setdefault(row, {}), lambda value, xf: (value, formats.get(styles[xf], styles[xf]))
            if kind == NUMBER:
                cells[column] = number(unpack_from("<d", body, 6)[0], style)
            elif kind == RK:
                cells[column] = number(_packed_number(unpack_from("<I", body, 6)[0]), style)
            elif kind == MULRK:
                for i, (xf, raw) in enumerate(iter_unpack("<HI", body[4:-2])):
                    cells[column + i] = number(_packed_number(raw), xf)
            elif kind == LABELSST:
                cells[column] = texts[unpack_from("<I", body, 6)[0]]
            elif kind in (LABEL, RICH_LABEL):
                cells[column] = next(_strings([body], at=6))
            elif kind == BOOLERR:
                cells[column] = "#ERROR" if body[7] else "TRUE" if body[6] else "FALSE"
            elif body[12:14] != b"\xff\xff":
                cells[column] = number(unpack_from("<d", body, 6)[0], style)
            elif body[6] == 0:
                waiting = row, column  # the text follows in a record of its own
            elif body[6] == 1:
                cells[column] = "TRUE" if body[8] else "FALSE"
        yield from ((sheet_idx, row, cells) for row, cells in sorted(rows.items()) if cells)


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
