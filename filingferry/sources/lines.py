"""Read text exports as lines with Spark's text source, regardless of file name.

The text source infers compression from the extension and skips files that look hidden. Downloads
are named after their URLs, so this module detects compression from the magic bytes. Compressed or
misleadingly named files are first staged as plain text in the shared scratch folder; all others
are read in place.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.operators.skew import broadcast_if_small
from filingferry.sources.folders import escape_glob
from filingferry.sources.scratch import new_scratch_folder
from filingferry.sources.transports import StorageTransport, Transport
from filingferry.stores import Provenance, open_store
from filingferry.stores.base import read_blocks, split_location
from filingferry.tasks import Concurrency, Record, with_computed_columns

_GZIP_MAGIC = b"\x1f\x8b"
_SPECIAL_FILENAME_PATTERN = re.compile(
    r"(?i)\A[._]|:|\.(gz|gzip|bz2|deflate|lz4|snappy|zstd?|_COPYING_)\Z"
)


def read_lines(
    files: DataFrame, transport: Transport | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read files ``(file_id, url, size_bytes)``, plain or gzip, with LF or CRLF line endings.

    Returns ``(file_id, line, place)`` for readable files and ``(file_id, damage)`` for corrupt
    ones. Once the lines are materialized, each file's first line has its lowest ``place``.
    With a custom ``transport``, all files are first downloaded to the shared scratch folder.
    """
    spark = files.sparkSession
    concurrency = Concurrency()
    prepare = partial(
        _prepare_text_file, transport, new_scratch_folder(spark, "unpacked")
    )
    inputs = ["file_id", "url", "size_bytes"]
    non_empty_files = concurrency.spread(
        files.select(inputs).filter("size_bytes > 0"), "file_id"
    )
    outputs = {"path": "string", "damage": "string"}
    # Collect one row per file to the driver, because Spark's reader needs the list of paths.
    listing = with_computed_columns(
        non_empty_files, partial(concurrency.map, prepare), inputs, outputs
    ).toArrow()
    paths = [
        escape_glob(path) for path in listing["path"].drop_null().unique().to_pylist()
    ]
    prepared_files = spark.createDataFrame(listing)

    file_ids = prepared_files.select(
        "file_id", _strip_scheme(F.col("path")).alias("path")
    ).dropna()
    uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    line = F.col("value")
    in_first_split = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(paths, lineSep="\n").select(
        _strip_scheme(uri).alias("path"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
        F.when(in_first_split, F.monotonically_increasing_id()).alias("place"),
    )
    unknown_path_error = F.raise_error(
        F.concat(F.lit("Give the full URL, with its host, of "), "path")
    )
    lines = lines.join(
        broadcast_if_small(file_ids, 32 + F.octet_length("path")), "path", "left"
    )
    lines = lines.select(
        F.coalesce("file_id", unknown_path_error).alias("file_id"), "line", "place"
    )
    return lines, prepared_files.select("file_id", "damage").dropna()


def _strip_scheme(url: Column) -> Column:
    return F.regexp_replace(url, r"\A\w+:/*", "")


def _prepare_text_file(
    own_transport: Transport | None, folder: str, file: Record
) -> Record:
    """Return a plain-text ``path`` for the file, or the error as ``damage``. Runs on executors."""
    transport = own_transport or StorageTransport()
    url = file["url"]
    with transport.get(url, range(min(len(_GZIP_MAGIC), file["size_bytes"]))) as header:
        is_compressed = b"".join(header.blocks) == _GZIP_MAGIC
    if not (
        is_compressed
        or own_transport
        or _SPECIAL_FILENAME_PATTERN.search(url.rpartition("/")[2])
    ):
        return {"path": url if split_location(url)[0] else f"file:{url}"}

    name = f"{file['file_id']}.txt"
    try:
        with transport.get(url) as download:
            blocks = download.blocks
            if is_compressed:
                blocks = read_blocks(
                    gzip.GzipFile(fileobj=io.BufferedReader(_BlockStream(blocks)))
                )
            open_store(folder).put(name, blocks, Provenance.now("text/plain", None))
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        return {"damage": str(error)}
    return {"path": f"{folder}/{name}"}


class _BlockStream(io.RawIOBase):
    """A readable file-like wrapper around an iterable of non-empty byte blocks."""

    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = iter(blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        self._rest = self._rest or memoryview(next(self._blocks, b""))
        n_bytes = min(len(buffer), len(self._rest))
        buffer[:n_bytes], self._rest = self._rest[:n_bytes], self._rest[n_bytes:]
        return n_bytes
