"""WARC 1.1 records and ``.warc.zst`` files, following the IIPC's "Zstandard Compression for WARC".

A file starts with a skippable frame that holds its dictionary. Each record is compressed as a
separate frame to allow random access by offset, and the dictionary keeps these small frames compact.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence

import zstandard

# Skippable frame header layout, and the magic number that identifies a dictionary frame.
_HEADER_FORMAT = "<II"
_HEADER_BYTES = 8
_DICTIONARY_MAGIC = 0x184D2A5D

_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 16
_READ_CHUNK_BYTES = 16_384


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    return (
        serialize_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    fields, body = split_headers(record)
    block = body.removesuffix(_BLANK_LINE)
    if not record.startswith(b"WARC/") or str(len(block)) != fields.get(
        "content-length"
    ):
        raise ValueError("Not a whole WARC record")
    return fields, block


def train_compressor(
    samples: Sequence[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return its frame and a compressor that uses it."""
    # Cap the dictionary size so it doesn't dominate a small file, and repeat the samples as needed
    # because the trainer requires several.
    size = min(dictionary_bytes, max(sum(map(len, samples)) // 20, 512))
    training_samples = list(samples) * -(-_MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        size, training_samples, k=256, d=8, level=level
    )
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return (
        struct.pack(_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed)) + compressed,
        compressor,
    )


def read_records(blocks: Iterable[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's frame offset, frame length and bytes. Raise an error on corrupt input."""
    chunks = (
        b[i : i + _READ_CHUNK_BYTES]
        for b in blocks
        for i in range(0, len(b), _READ_CHUNK_BYTES)
    )

    def read_chunk() -> bytes:
        if chunk := next(chunks, b""):
            return chunk
        raise ValueError("The archive is cut short")

    buffer = bytearray()
    while len(buffer) < _HEADER_BYTES:
        buffer += read_chunk()
    magic, size = struct.unpack_from(_HEADER_FORMAT, buffer)
    offset, dictionary = 0, None
    if magic == _DICTIONARY_MAGIC:
        offset = _HEADER_BYTES + size
        while len(buffer) < offset:
            buffer += read_chunk()
        content = bytes(buffer[_HEADER_BYTES:offset])
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)

    decompressor = zstandard.ZstdDecompressor(dictionary)
    chunk = bytes(buffer[offset:])
    while chunk := chunk or next(chunks, b""):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(chunk)]
        length = len(chunk)
        while not frame_decoder.eof:
            parts.append(frame_decoder.decompress(chunk := read_chunk()))
            length += len(chunk)
        chunk = frame_decoder.unused_data
        yield offset, length - len(chunk), b"".join(parts)
        offset += length - len(chunk)
