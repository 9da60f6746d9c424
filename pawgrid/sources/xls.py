"""Cells of Excel 97-2003 workbooks (.xls).

Such a file is a compound file: sectors chained by an allocation table, with the
workbook as one of its streams. The stream is a list of records; only those that
name sheets, hold shared strings or hold text and number cells are read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"

# Record types.
END, CONTINUE, MANY_RK, SHEET, STRINGS, TEXT, NUMBER, RK = 0x0A, 0x3C, 0xBD, 0x85, 0xFC, 0xFD, 0x203, 0x27E
# Sector numbers from here on end a chain.
NO_SECTOR = 0xFFFFFFFA


def _numbers(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data[: len(data) // 4 * 4])


def _chain(data: bytes, table: list[int], at: int, size: int, offset: int) -> bytes:
    """The sectors from ``at`` on, joined."""
    out, seen = [], 0
    while at < NO_SECTOR:
        out.append(data[offset + at * size: offset + (at + 1) * size])
        at, seen = table[at], seen + 1
        if seen > len(table):
            raise ValueError("sectors run in a circle")
    return b"".join(out)


def workbook_stream(content: bytes) -> bytes:
    """The workbook's records from a compound file."""
    size, small = 1 << struct.unpack_from("<H", content, 30)[0], 1 << struct.unpack_from("<H", content, 32)[0]
    directory, _, cutoff, small_table, _, more, _ = struct.unpack_from("<7I", content, 48)

    def sector(i: int) -> bytes:
        return content[(i + 1) * size: (i + 2) * size]

    tables = list(_numbers(content[76:512]))
    while more < NO_SECTOR:  # long files name the sectors of their table in further sectors
        *entries, more = _numbers(sector(more))
        tables += entries
    table = [n for i in tables if i < NO_SECTOR for n in _numbers(sector(i))]
    entries = _chain(content, table, directory, size, size)
    root = None
    for i in range(0, len(entries), 128):
        length = struct.unpack_from("<H", entries, i + 64)[0]
        name = entries[i: i + max(length - 2, 0)].decode("utf-16le")
        start, total = struct.unpack_from("<2I", entries, i + 116)
        if root is None:
            root = start
        if name in ("Workbook", "Book"):
            if total >= cutoff:
                return _chain(content, table, start, size, size)[:total]
            inner = _chain(content, table, root, size, size)
            chains = list(_numbers(_chain(content, table, small_table, size, size)))
            return _chain(inner, chains, start, small, 0)[:total]
    raise ValueError("there is no workbook in the file")


def _records(stream: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    while at + 4 <= len(stream):
        kind, length = struct.unpack_from("<2H", stream, at)
        yield kind, stream[at + 4: at + 4 + length]
        at += 4 + length


def _shared_strings(parts: list[bytes]) -> list[str]:
    """Strings of the shared table, which may run on over several records.

    Where the characters of a string are split, the next record says anew
    whether they take one byte or two.
    """
    part, at = 0, 8

    def take(n: int) -> bytes:
        nonlocal part, at
        out = b""
        while len(out) < n:
            if at >= len(parts[part]):
                part, at = part + 1, 0
            piece = parts[part][at: at + n - len(out)]
            out, at = out + piece, at + len(piece)
        return out

    out = []
    for _ in range(struct.unpack_from("<I", parts[0], 4)[0]):
        length, flags = struct.unpack("<HB", take(3))
        runs = struct.unpack("<H", take(2))[0] if flags & 8 else 0
        extra = struct.unpack("<I", take(4))[0] if flags & 4 else 0
        text = ""
        while len(text) < length:
            if at >= len(parts[part]):
                part, at = part + 1, 1
                flags = parts[part][0]
            wide = flags & 1
            piece = take(min((length - len(text)) << wide, len(parts[part]) - at))
            # Surrogates count as two characters, so both halves are kept apart until the end.
            text += "".join(map(chr, struct.unpack(f"<{len(piece) // 2}H", piece) if wide else piece))
        out.append(text.encode("utf-16le", "surrogatepass").decode("utf-16le", "replace"))
        take(4 * runs + extra)
    return out


def _compact_number(value: int) -> float:
    """A number in four bytes: a whole number or the upper half of a double, either perhaps in hundredths."""
    if value & 2:
        number = float(struct.unpack("<i", struct.pack("<I", value))[0] >> 2)
    else:
        number = struct.unpack("<d", struct.pack("<II", 0, value & ~3))[0]
    return number / 100 if value & 1 else number


def _number_text(number: float) -> str:
    return str(int(number)) if number.is_integer() else repr(number)


def cells(content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, column, text) of every text and number cell, rows and columns from 0."""
    stream = workbook_stream(content)
    sheets, strings, previous = [], [], None
    for kind, data in _records(stream):
        if kind == SHEET:
            start, length, wide = struct.unpack_from("<I2xBB", data)
            sheets.append((start, data[8: 8 + (length << (wide & 1))].decode("utf-16le" if wide & 1 else "latin-1")))
        elif kind == STRINGS or (kind == CONTINUE and previous == STRINGS):
            strings.append(data)
        previous = STRINGS if kind == CONTINUE and previous == STRINGS else kind
        if kind == END:
            break
    shared = _shared_strings(strings) if strings else []
    for start, sheet in sheets:
        for kind, data in _records(stream, start):
            if kind == END:
                break
            if kind not in (TEXT, NUMBER, RK, MANY_RK):
                continue
            row, column = struct.unpack_from("<2H", data)
            if kind == TEXT:
                yield sheet, row, column, shared[struct.unpack_from("<I", data, 6)[0]]
            elif kind == NUMBER:
                yield sheet, row, column, _number_text(struct.unpack_from("<d", data, 6)[0])
            elif kind == RK:
                yield sheet, row, column, _number_text(_compact_number(struct.unpack_from("<I", data, 6)[0]))
            else:
                for i in range((len(data) - 6) // 6):
                    value = _compact_number(struct.unpack_from("<I", data, 6 + 6 * i)[0])
                    yield sheet, row, column + i, _number_text(value)
