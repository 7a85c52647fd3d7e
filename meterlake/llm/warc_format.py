"""Executor-side reader and writer for Zstandard-compressed WARC files.

Each file starts with a skippable frame containing its compression dictionary. Each record is a
separate frame to allow random access; the dictionary offsets the poor compression of small frames.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard

from meterlake.llm.word_arrays import Batches
from meterlake.sources.parquet_tasks import resolve_arrow_file_system

# Dictionary frame magic number and revisit profile URI, as defined by the WARC specifications.
DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = "<II"
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_END_OF_RECORD = b"\r\n\r\n"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"
_DEFAULT_TARGET_URI = "about:blank"
_MIN_TRAINING_SAMPLES = 16
_BATCH_BYTES = 2**23

MANIFEST_SCHEMA = pa.schema(
    [("path", pa.string()), ("records", pa.int64()), ("file_bytes", pa.int64())]
)
RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Payloads smaller than ``min_revisit_bytes`` are stored in full rather than deduplicated. The
    writer rolls over to a new file at ``file_bytes``. Each file's dictionary is trained on its
    first ``training_bytes`` of whole records, split into samples of at most ``sample_bytes``.
    Pages have no timestamp, so every record uses ``date``.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 2**30
    dictionary_bytes: int = 2**16
    training_bytes: int = 2**22
    sample_bytes: int = 2**15
    level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_CHARACTERS) if url else _DEFAULT_TARGET_URI


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def serialise_record(page: dict, date: str) -> bytes:
    """Serialise a page as a WARC record. Revisits keep the HTTP header with the payload length."""
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _END_OF_RECORD


def _train_dictionary(
    records: list[bytes], settings: ArchiveConfig
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary, repeating samples if there are too few for the trainer."""
    step = settings.sample_bytes
    samples = [
        record[start : start + step]
        for record in records
        for start in range(0, len(record), step)
    ]
    dictionary_size = min(
        settings.dictionary_bytes, max(sum(map(len, samples)) // 16, 1024)
    )
    samples *= -(-_MIN_TRAINING_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dictionary_size, samples, k=256, d=8, steps=1, level=settings.level
    )


def _take_records(records: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    buffered_records = []
    while remaining_bytes > 0 and (record := next(records, None)):
        buffered_records.append(record)
        remaining_bytes -= len(record)
    return buffered_records


def write_files(folder: str, settings: ArchiveConfig, batches: Batches) -> Batches:
    """Write pages to new WARC files in ``folder`` and yield one manifest row per file.

    File names are unique across task attempts, so no attempt can overwrite another's output.
    """
    file_system, location = resolve_arrow_file_system(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    records = (serialise_record(page, settings.date) for page in pages)
    while training_records := _take_records(records, settings.training_bytes):
        dictionary = _train_dictionary(training_records, settings)
        file_name = f"{uuid.uuid4().hex}.warc.zst"
        compressor = zstandard.ZstdCompressor(
            settings.level, dictionary, write_checksum=True
        )
        compressed_dict = zstandard.compress(dictionary.as_bytes(), settings.level)
        with file_system.open_output_stream(
            f"{location}/{file_name}", None, 2**20
        ) as file:
            bytes_written = file.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
            for count, record in enumerate(chain(training_records, records), 1):
                bytes_written += file.write(compressor.compress(record))
                if bytes_written >= settings.file_bytes and count >= len(
                    training_records
                ):
                    break
        entry = {
            "path": f"{folder}/{file_name}",
            "records": count,
            "file_bytes": bytes_written,
        }
        yield pa.RecordBatch.from_pylist([entry], MANIFEST_SCHEMA)


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    magic, length = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The archive doesn't open with a dictionary.")
    frame_data = file.read(length)
    dict_data = (
        zstandard.decompress(frame_data)
        if frame_data.startswith(_ZSTD_MAGIC)
        else frame_data
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))
    return io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True), 2**16
    )


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Skip the start line and parse the header fields. Return None at the end of the stream."""
    if not stream.readline():
        return None
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while fields := _read_header(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(f"The record {fields['WARC-Record-ID']} is cut off.")
        http_headers = _read_header(block)
        payload = block.read()
        digest = fields["WARC-Payload-Digest"][5:]
        has_payload = fields["WARC-Type"] == "response"
        if has_payload and payload_digest(payload) != digest:
            raise ValueError(
                f"The record {fields['WARC-Record-ID']} doesn't match its digest."
            )
        page_id, refers_to = (
            fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "url": fields["WARC-Target-URI"],
            "payload": payload if has_payload else None,
        }


def read_files(with_payloads: bool, batches: Batches) -> Batches:
    """Stream records from the files listed in the manifest, in batches of a few megabytes."""
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_system, location = resolve_arrow_file_system(entry["path"])
        rows, buffered_bytes, count = [], 0, 0
        with file_system.open_input_stream(location, None) as file:
            for count, record in enumerate(_parse_records(_open_decompressed(file)), 1):
                rows.append(record if with_payloads else record | {"payload": None})
                buffered_bytes += (
                    len(record["url"]) + len(record["payload"] or b"") + 100
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if count != entry["records"]:
            raise ValueError(
                f"{entry['path']} has {count} of its {entry['records']} records."
            )
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
