"""Store provenance in an extended attribute (xattr) small enough to fit in the file's inode.

An ext4 inode fits a 68-byte value with a four-character name. Anything longer requires a separate
block, which doubles the disk usage of a small document.
"""

import json
import os
import zlib
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from filingferry.stores.base import Provenance

_XATTR_NAME = "user.prov"
# Earlier versions wrote plain JSON under this name.
_JSON_XATTR_NAME = "user.provenance"

# Preset deflate dictionary. It is part of the format: changing it requires a new attribute name.
_COMPRESSION_DICTIONARY = (
    b'["application/json","gs://["application/xml","s3://["text/html","http://www.'
    b'["text/plain; charset=utf-8","file:///.sgml"]["application/octet-stream","https://'
)
_WINDOW_BITS = -10
_TIMESTAMP_BYTES = 8
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def write_attribute(fd: int, provenance: Provenance) -> bool:
    """Set the provenance xattr on an open file. Return ``False`` if the file system rejects it."""
    try:
        os.setxattr(fd, _XATTR_NAME, _serialize_provenance(provenance))
    except (AttributeError, OSError):
        return False
    return True


def has_attribute(path: str) -> bool:
    """Return whether a file has the xattr set by :func:`write_attribute`."""
    with suppress(AttributeError, OSError):
        return bool(os.getxattr(path, _XATTR_NAME))
    return False


def read_attribute(file: str | int) -> Provenance | None:
    """Read provenance from a file's xattrs, or return ``None`` if it is unavailable."""
    with suppress(AttributeError, OSError):
        return _deserialize_provenance(os.getxattr(file, _XATTR_NAME))
    with suppress(AttributeError, OSError):
        return Provenance(**json.loads(os.getxattr(file, _JSON_XATTR_NAME)))
    return None


def _serialize_provenance(provenance: Provenance) -> bytes:
    """Encode the date as epoch microseconds, then the content type and URL as a deflated JSON list.

    A date string that doesn't round-trip exactly is stored as the list's third item.
    """
    fields = [provenance.content_type, provenance.source_url, provenance.transfer_date]
    micros = 0
    with suppress(OverflowError, TypeError, ValueError):
        micros = (datetime.fromisoformat(fields[-1]) - _EPOCH) // _MICROSECOND
        if _format_timestamp(micros) == fields[-1]:
            fields.pop()
    compressor = zlib.compressobj(
        wbits=_WINDOW_BITS, memLevel=2, zdict=_COMPRESSION_DICTIONARY
    )
    compressed = compressor.compress(f"[{','.join(map(json.dumps, fields))}]".encode())
    return (
        micros.to_bytes(_TIMESTAMP_BYTES, signed=True) + compressed + compressor.flush()
    )


def _deserialize_provenance(data: bytes) -> Provenance:
    decompressor = zlib.decompressobj(_WINDOW_BITS, _COMPRESSION_DICTIONARY)
    fields = json.loads(decompressor.decompress(data[_TIMESTAMP_BYTES:]).decode())
    if len(fields) == 2:
        fields.append(
            _format_timestamp(int.from_bytes(data[:_TIMESTAMP_BYTES], signed=True))
        )
    return Provenance(*fields)


def _format_timestamp(micros: int) -> str:
    return (_EPOCH + micros * _MICROSECOND).isoformat(timespec="microseconds")
