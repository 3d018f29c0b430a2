"""Secrets in texts, also where they are encoded, several times over if need be.

A text is searched as it stands. Then every layer found in it goes on a list of work: the text
with its URL escapes resolved, the text with its Unicode escapes resolved, and what base64 runs
decode to, unpacked if compressed. A run may go on over several lines, and what is encoded may begin
anywhere in it, as in a link. Each layer is searched and unwrapped like the text itself until
nothing new turns up; a layer that was seen before is not opened again. A secret is reported where
its encoded form stands in the original text.

Compressed data is unpacked and searched in windows that overlap, so a small text that unpacks to a very
large one takes time but little memory.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Generator, Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.storage import documents

KINDS = ("assign", "access", "hex")
#: Unpacked data is searched in windows of this size, each beginning with the end of the one before.
WINDOW_BYTES = 8 << 20
OVERLAP_BYTES = 64 << 10

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_URL_SAFE = str.maketrans("-_", "+/")
#: How gzip and zlib data begin.
_PACKED = re.compile(
    b"|".join(
        [rb"\x1f\x8b\x08"]
        + [re.escape(bytes([a, b])) for a in range(0x08, 0x80, 16) for b in range(256) if (a << 8 | b) % 31 == 0 and not b & 32]
    )
)
#: Every secret, and every encoded form of one, has so many of these characters in a row.
_READABLE = re.compile(rb"[\x20-\x7e]{16}")

Span = tuple[int, int]
Place = Callable[[int, int], Span]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the secrets that stand in ``text`` itself."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def _url(match: re.Match) -> str | None:
    try:
        return bytes.fromhex(match[0].replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def _unicode(match: re.Match) -> str | None:
    digits = re.findall(r"[0-9A-Fa-f]{4}", match[0]) if match[0][:2] == "\\u" and match[0][2] != "{" else None
    try:
        if digits:
            return bytes.fromhex("".join(digits)).decode("utf-16-be")
        return chr(int(match[0][2:].strip("{}"), 16)).encode().decode()
    except (UnicodeDecodeError, UnicodeEncodeError, ValueError, OverflowError):
        return None


def _replaced(text: str, pattern: re.Pattern, decode: Callable[[re.Match], str | None]) -> tuple[str, Place] | None:
    """``text`` with all matches decoded, and where ranges of the result stand in ``text``."""
    parts, at, made = [], 0, 0
    new, old, plain = [0], [0], [True]  # from new[i] on, characters come from old[i]
    for match in pattern.finditer(text):
        said = decode(match)
        if said is None:
            continue
        parts += [text[at : match.start()], said]
        made += match.start() - at
        new += [made, made + len(said)]
        old += [match.start(), match.end()]
        plain += [False, True]
        made, at = made + len(said), match.end()
    if not at:
        return None
    old.append(len(text))

    def place(start: int, end: int) -> Span:
        first, last = bisect_right(new, start) - 1, bisect_right(new, end - 1) - 1
        return (
            old[first] + (start - new[first] if plain[first] else 0),
            old[last] + (end - new[last]) if plain[last] else old[last + 1],
        )

    return "".join([*parts, text[at:]]), place


def _inflated(pieces: Iterable[bytes]) -> Generator[bytes, None, int | None]:
    """A gzip or zlib stream piece by piece. Returns the bytes left behind its end, or None if it is broken."""
    opener = zlib.decompressobj(47)
    for piece in pieces:
        while piece:
            try:
                yield opener.decompress(piece, WINDOW_BYTES)
            except zlib.error:
                return None
            if opener.eof:
                return len(opener.unused_data)
            piece = opener.unconsumed_tail
    while more := opener.decompress(b"", WINDOW_BYTES):
        yield more
    return len(opener.unused_data) if opener.eof else None


def _rest_behind(pieces: Iterable[bytes]) -> int | None:
    """What ``_inflated`` returns for a stream, of which nothing is kept."""
    stream = _inflated(pieces)
    while True:
        try:
            next(stream)
        except StopIteration as end:
            return end.value


def _windows(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The pieces joined to windows, each but the first beginning with the end of the one before."""
    window, fresh = b"", False
    for piece in pieces:
        window, fresh = window + piece, fresh or bool(piece)
        if len(window) >= WINDOW_BYTES:
            yield window
            window, fresh = window[-OVERLAP_BYTES:], False
    if fresh:
        yield window


def _contents(data: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Compressed streams in ``data``, unpacked as often as they are packed, in windows; and where each stands."""
    at = 0
    while header := _PACKED.search(data, at):
        begin = at = header.start()
        at += 1
        rest = _rest_behind([data[begin:]])
        if rest is None:
            continue
        at = len(data) - rest
        depth = 1

        def unpacked(times: int, begin=begin) -> Iterable[bytes]:
            pieces: Iterable[bytes] = [data[begin:]]
            for _ in range(times):
                pieces = _inflated(pieces)
            return pieces

        while _PACKED.match(next(filter(None, unpacked(depth)), b"")) and _rest_behind(unpacked(depth)) is not None:
            depth += 1
        for window in _windows(unpacked(depth)):
            yield window, begin, at


def _base64_runs(text: str) -> Iterator[list[Span]]:
    """The lines of each base64 run. Those of several lines come as a whole and line by line, as
    lines that follow each other may also be encoded one by one."""
    for match in _BASE64.finditer(text):
        lines = [line.span() for line in _BASE64_LINE.finditer(text, *match.span())]
        if len(lines) > 1:
            yield lines
        yield from ([line] for line in lines if line[1] - line[0] >= 16)


def _base64_layers(text: str) -> Iterator[tuple[str, Place]]:
    """Texts in the base64 runs of ``text``.

    Four characters stand for three bytes, so each run is decoded from its first four characters
    on. Bytes that are no text, such as those before the encoded part, become lone surrogates.
    """
    for lines in _base64_runs(text):
        run = "".join(text[start:end] for start, end in lines).translate(_URL_SAFE)
        before = [0, *accumulate(end - start for start, end in lines)]
        for shift in range(4):
            size = len(run) - shift
            size -= size % 4 == 1
            data = binascii.a2b_base64(run[shift : shift + size] + "=" * (-size % 4))

            def bytes_at(first: int, last: int, lines=lines, before=before, shift=shift) -> Span:
                begin, end = shift + first * 4 // 3, min(before[-1], shift - (-last * 4 // 3)) - 1
                one, other = bisect_right(before, begin) - 1, bisect_right(before, end) - 1
                return lines[one][0] + begin - before[one], lines[other][0] + end - before[other] + 1

            for window, first, last in _contents(data):
                if _READABLE.search(window):
                    span = bytes_at(first, last)
                    yield window.decode(errors="surrogateescape"), lambda start, end, span=span: span
            if _READABLE.search(data):
                said = data.decode(errors="surrogateescape")

                def place(start: int, end: int, said=said, bytes_at=bytes_at) -> Span:
                    return bytes_at(*(len(said[:at].encode(errors="surrogateescape")) for at in (start, end)))

                yield said, place


def _layers(text: str, outer: Place) -> Iterator[tuple[str, Place]]:
    """What ``text`` becomes with one kind of encoding undone, and where that stands in the original text."""
    escaped = [("%", _URL, _url), ("\\", _UNICODE, _unicode)]
    undone = (_replaced(text, pattern, decode) for mark, pattern, decode in escaped if mark in text)
    for said, place in chain(filter(None, undone), _base64_layers(text)):
        yield said, lambda start, end, place=place: outer(*place(start, end))


def hidden_spans(text: str) -> set[tuple[int, int, str]]:
    """Secrets in the encoded layers of ``text``, as spans of ``text``."""
    found, seen = set(), {sha256(text.encode("utf-8", "surrogatepass")).digest()}
    # The layers that are being unwrapped, one within the other; each makes the next one when it is asked.
    work = [_layers(text, lambda start, end: (start, end))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        said, place = layer
        digest = sha256(said.encode("utf-8", "surrogatepass")).digest()
        mark = digest + repr(place(0, len(said))).encode()
        if mark in seen or digest in seen:
            continue
        seen.add(mark)
        found.update((*place(start, end), kind) for start, end, kind in base_spans(said))
        work.append(_layers(said, place))
    return found


def _listed(spans: Iterable[tuple[int, int, str]]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_hidden`` per row.

    Counts and digest are of the secrets that stand in the text as it is; ``spans`` also lists
    those in encoded layers, each as ``kind:start:end`` in code points, by start. NULL text counts
    as empty, and an empty text has no spans. Only ``doc_id`` and ``text`` are read.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_hidden long"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                hidden = hidden_spans(text)
                counts = [sum(kind == k for _, _, kind in base) for k in KINDS]
                hidden -= set(base)
                digest = sha256(_listed(base).encode()).hexdigest()
                rows.append((*counts, digest, _listed([*base, *hidden]), len(hidden)))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            names = [part.split()[0] for part in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(documents(spark, folder))
