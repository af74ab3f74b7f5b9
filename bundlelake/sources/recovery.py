"""Loading files whose only fault is a compression that their name does not tell.

The leading bytes of a file tell how it is compressed.  It is expanded once, piece by piece, and no
further than a document may be long, so that a small file can not fill a task's memory.
"""

from __future__ import annotations

import bz2
import zlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bundlelake.sources.landing import MAX_DOCUMENT_BYTES, check_text
from bundlelake.sources.tables import spread

# Leading bytes of each compression, in hexadecimal digits.
MAGIC = {"gzip": "1F8B", "bzip2": "425A68", "zstd": "28B52FFD", "zlib": "78"}


def compression(content: Column) -> Column:
    """Name of the compression that the leading bytes tell, or ``none``."""
    first = F.hex(F.substring(content, 1, 4))
    return F.coalesce(*[F.when(first.startswith(magic), F.lit(name)) for name, magic in MAGIC.items()], F.lit("none"))


def _expand_udf(most: int = MAX_DOCUMENT_BYTES):
    """The expanding UDF, made here so that it is sent to Python workers by value."""

    def members(make: Callable, data: bytes) -> bytes | None:
        """All members of gzip or bzip2 data, or the one of zlib data."""
        parts, room = [], most + 1
        while data:
            stream = make()
            while not stream.eof:
                piece = stream.decompress(data, room)
                data = getattr(stream, "unconsumed_tail", b"")
                room -= len(piece)
                if not room or not (piece or data or stream.eof):
                    return None  # too long, or cut off
                parts.append(piece)
            data = stream.unused_data
            if make is gzip_member:
                data = data.lstrip(b"\0")  # padding
            elif data and make is zlib.decompressobj:
                return None
        return b"".join(parts)

    def gzip_member():
        return zlib.decompressobj(zlib.MAX_WBITS | 16)

    def frames(data: bytes) -> bytes | None:
        """All frames of zstd data."""
        import zstandard

        reader, room = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True), most
        while piece := reader.read(1 << 20):
            room -= len(piece)
            if room < 0:
                return None
        parts = []
        while data:
            frame = zstandard.ZstdDecompressor().decompressobj()
            parts.append(frame.decompress(data))
            if not frame.eof:
                return None
            data = frame.unused_data
        return b"".join(parts)

    ways = {
        "gzip": lambda data: members(gzip_member, data), "bzip2": lambda data: members(bz2.BZ2Decompressor, data),
        "zlib": lambda data: members(zlib.decompressobj, data), "zstd": frames,
    }

    def expanded(kind: str, data: bytes | None) -> bytes | None:
        try:
            return None if data is None else ways[kind](bytes(data))
        except Exception:  # every library has faults of its own for data that is not in its format
            return None

    def expand(kinds: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([expanded(k, d) for k, d in zip(kinds, contents)], dtype=object)

    return F.pandas_udf(expand, BinaryType()).asNondeterministic()


expand = _expand_udf()


def recover(rejected: DataFrame) -> DataFrame:
    """Rejected files that are valid once expanded as their leading bytes tell, whatever their names say.

    Adds ``compression`` and the columns of :func:`~bundlelake.sources.landing.decode`.  Content without a known
    compression is taken as it is.  Truncated and doubly compressed files are no documents and give no row."""
    files = spread(rejected).withColumn("compression", compression(F.col("content")))
    packed = F.col("compression") != "none"
    expanded = expand("compression", F.when(packed, F.col("content")))
    files = files.withColumn("_bytes", F.when(packed, expanded).otherwise(F.col("content")))
    return check_text(files.withColumn("_gz_ok", F.col("_bytes").isNotNull())).where("valid")
