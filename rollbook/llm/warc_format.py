"""Parse and serialize WARC records (ISO 28500). Headers are parsed before the content is read.

A record consists of a version line, header fields, a blank line, a content block and two CRLFs. In a
``.warc.gz`` file each record is a separate gzip member.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import Any, BinaryIO
from urllib.parse import quote

# Maps column names to WARC header field names.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

_MAX_LINE_BYTES = 1 << 24
_SKIP_CHUNK_BYTES = 1 << 20
_LINE_END = b"\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_LINE_BREAKS = re.compile(r"[\r\n]")


class MalformedArchive(ValueError):
    pass


class Record:
    """A WARC record with parsed headers and a content block that is read from the stream on demand."""

    def __init__(self, stream: BinaryIO, headers: dict[str, str]):
        self.columns: dict[str, Any] = {
            column: headers.pop(name.lower(), None) for column, name in FIELDS.items()
        }
        if not (self.columns["content_length"] or "").isdecimal():
            raise MalformedArchive("A record has no valid Content-Length.")
        self._stream, self._unread = stream, int(self.columns["content_length"])
        self.columns.update(
            content_length=self._unread,
            date=_parse_date(self.columns["date"]),
            headers=headers,
        )

    def read_block(self) -> None:
        """Read the content block into the ``payload`` column, splitting off ``http_head`` for HTTP messages."""
        block, head = self._read(self._unread), None
        if (self.columns["content_type"] or "").lower().startswith("application/http"):
            head, block = (*_END_OF_HTTP_HEAD.split(block, maxsplit=1), b"")[:2]
        self.columns.update(
            http_head=head if head is None else head.decode(errors="replace"),
            payload=block,
        )

    def skip_block(self) -> None:
        """Skip the rest of the block. Seeking past EOF does not fail, so read the last byte to detect truncation."""
        if self._unread > 1 and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, _SKIP_CHUNK_BYTES))

    def _read(self, size: int) -> bytes:
        if len(data := self._stream.read(size)) < size:
            raise MalformedArchive("The last record is cut short.")
        self._unread -= size
        return data


def records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed or decompressing stream, skipping unread content only when advancing."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = Record(stream, _read_fields(stream))
            yield record
            record.skip_block()
        elif line.strip():
            raise MalformedArchive(
                f"Expected the start of a record, but found {line[:40]!r}."
            )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, joining folded lines and repeated fields."""
    fields, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        elif ":" in line and line.endswith("\n"):
            name, value = (part.strip(" \t\r\n") for part in line.split(":", 1))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            raise MalformedArchive(f"Expected a field, but found {line[:40]!r}.")
    return fields


def _parse_date(text: str | None) -> datetime | None:
    try:
        date = datetime.fromisoformat((text or "").replace("Z", "+00:00"))
    except ValueError:
        return None
    return date if date.tzinfo else date.replace(tzinfo=timezone.utc)


def encode_record(columns: Mapping[str, Any]) -> bytes:
    """Serialize one record, omitting null fields and percent-encoding line breaks in header fields."""
    block = columns.get("payload") or b""
    if columns.get("http_head") is not None:
        block = columns["http_head"].encode() + 2 * _LINE_END + block
    date = columns["date"].astimezone(timezone.utc).isoformat().replace("+00:00", "Z")
    values = {**columns, "date": date, "content_length": len(block)}
    fields = {
        **{name: values.get(column) for column, name in FIELDS.items()},
        **dict(columns.get("headers") or ()),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = _LINE_END.join(
        _LINE_BREAKS.sub(lambda match: quote(match[0]), line).encode() for line in lines
    )
    return header + 2 * _LINE_END + block + 2 * _LINE_END
