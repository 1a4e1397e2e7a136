"""WARC 1.1 records and archives, following "Zstandard Compression for WARC Files" (IIPC).

An archive starts with a skippable frame containing a dictionary. Each record is a separate frame,
which allows random access, while the shared dictionary captures redundancy across records.
"""

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"
_SAMPLE_BYTES = 16 << 10
_MAX_SAMPLES = 1000


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_BLANK_LINE)[2]

    def encode(self) -> bytes:
        """Serialize the record in WARC 1.1 format."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
        return b"".join(
            [b"WARC/1.1", header.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, list[int]]:
    """Compress one or more records; return the archive bytes and the record boundary offsets."""
    dictionary = _train_dictionary(records, dictionary_bytes, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    frames = [
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    ]
    frames += map(compressor.compress, records)
    return b"".join(frames), list(accumulate(map(len, frames)))


def read_records(archive: BinaryIO, offset: int | None = None) -> Iterator[WarcRecord]:
    """Stream the records of an archive, starting at ``offset`` if given."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, archive.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = archive.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    if offset is not None:
        archive.seek(offset)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frames = decompressor.stream_reader(archive, read_across_frames=True, closefd=False)
    stream = io.BufferedReader(frames)
    while version := stream.readline():
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError("the archive holds a damaged record")
        yield WarcRecord(fields, block)


def _train_dictionary(
    records: Sequence[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on at most ``_MAX_SAMPLES`` chunks sampled evenly across the archive."""
    positions = [
        (record, offset)
        for record in records
        for offset in range(0, len(record), _SAMPLE_BYTES)
    ]
    step = len(positions) // _MAX_SAMPLES + 1
    samples = [
        record[offset : offset + _SAMPLE_BYTES] for record, offset in positions[::step]
    ]
    size = min(size, max(1024, sum(map(len, samples)) // 20))
    # Training fails with too few samples, and runs a slow parameter search unless k and d are set.
    samples *= 8 // len(samples) + 1
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level)
