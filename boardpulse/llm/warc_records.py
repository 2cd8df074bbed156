"""Serialization and parsing of WARC 1.1 (ISO 28500) records."""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so null URLs use this placeholder.
_PLACEHOLDER_TARGET_URI = "about:invalid"
_DOUBLE_CRLF = b"\r\n\r\n"
_UNSAFE_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Capture:
    """Identifies a captured page in a record. ``digest`` is the hex SHA-256 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id} {self.digest} {self.target}")

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded, since they would break the header."""
        return (
            _PLACEHOLDER_TARGET_URI
            if self.url is None
            else _UNSAFE_CHAR_PATTERN.sub(lambda match: quote(match[0]), self.url)
        )


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def file_info(cls, name: str, date: str) -> "Record":
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(name),
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        return cls(
            fields | {"Content-Type": "application/warc-fields"},
            b"format: WARC File Format 1.1\r\n",
        )

    @classmethod
    def of_page(
        cls,
        capture: Capture,
        payload: bytes,
        date: str,
        original: Capture | None = None,
    ) -> "Record":
        """Build a response record or, if ``original`` is given, a revisit with the HTTP header but no payload."""
        fields = {
            "WARC-Type": REVISIT if original else RESPONSE,
            "WARC-Record-ID": capture.record_id,
            "WARC-Date": date,
            "WARC-Target-URI": capture.target,
            "WARC-Payload-Digest": f"sha256:{capture.digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        if capture.page_id is not None:
            fields["Page-ID"] = str(capture.page_id)
        if original:
            fields["WARC-Profile"], fields["WARC-Refers-To"] = (
                _REVISIT_PROFILE,
                original.record_id,
            )
            fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
                original.target,
                date,
            )
        header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
        return cls(
            fields, header.encode() + _DOUBLE_CRLF + (b"" if original else payload)
        )

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        header, _, body = data.partition(_DOUBLE_CRLF)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if not version.startswith("WARC/") or len(body) != int(
            fields.get("Content-Length", -1)
        ) + len(_DOUBLE_CRLF):
            raise ValueError("not a whole WARC record")
        return cls(fields, body[: -len(_DOUBLE_CRLF)])

    def to_bytes(self) -> bytes:
        lines = (
            f"{name}: {value}"
            for name, value in (
                self.fields | {"Content-Length": len(self.block)}
            ).items()
        )
        return b"".join(
            [
                "\r\n".join(["WARC/1.1", *lines]).encode(),
                _DOUBLE_CRLF,
                self.block,
                _DOUBLE_CRLF,
            ]
        )

    @property
    def kind(self) -> str:
        return self.fields["WARC-Type"]

    @property
    def page_id(self) -> int | None:
        return int(self.fields["Page-ID"]) if "Page-ID" in self.fields else None

    @property
    def url(self) -> str | None:
        return (
            None
            if self.fields["WARC-Target-URI"] == _PLACEHOLDER_TARGET_URI
            else self.fields["WARC-Target-URI"]
        )

    @property
    def payload(self) -> bytes:
        return self.block.partition(_DOUBLE_CRLF)[2]


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
