"""Parse an Arrow batch of subscriber LDIF blocks into entries and attribute values.

Spark SQL has to scan an entry's lines 52 times to extract 52 attributes. Arrow's string kernels do
it in one pass, at a third of the cost. This module imports nothing else from the package, so it can
be serialized with the task and shipped to the executors.
"""

import base64
import re
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PreferredValues = Mapping[str, Sequence[str]]
Decoders = Mapping[str, Callable[[pa.Array], pa.Array]]

POSITION_BYTES = 12
NON_BASE64_PATTERN = "[^A-Za-z0-9+/=]"
PADDED_BASE64_PATTERN = "^(?:[^=]{4})*(?:[^=]{3}=|[^=]{2}==)?$"

_WHITESPACE = " \t\r"


class LdifEntries(NamedTuple):
    """The parsed entries of a batch, deduplicated to one value per entry and attribute name."""

    heads: pa.RecordBatch  # One row per entry: file_name, block_no, entry_no, mscid
    entry: np.ndarray  # Row index into heads for each attribute value
    name: pa.Array
    value: pa.Array

    def column(self, name: str) -> pa.Array:
        """Return the attribute's value for each entry, or null where it is missing."""
        indices = np.flatnonzero(_to_bool_mask(pc.equal(self.name, name)))
        return _scatter(
            self.value.take(indices), self.entry[indices], self.heads.num_rows
        )


def dialled_numbers(texts: pa.Array) -> pa.Array:
    """Decode base64 BCD phone numbers: a type byte, then two digits per byte, low nibble first.

    All values are concatenated and decoded in one call, then extracted from that buffer by offset.
    """
    encoded = pc.replace_substring_regex(texts, NON_BASE64_PATTERN, "")
    encoded = pc.if_else(
        _to_bool_mask(pc.match_substring_regex(encoded, PADDED_BASE64_PATTERN)),
        encoded,
        "",
    )
    sizes = pc.binary_length(encoded).to_numpy() // 4 * 3
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes - pc.count_substring(encoded, "=").to_numpy()
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(encoded)], encoded), "")[
        0
    ].as_py()
    digits = base64.b64decode(joined.replace("=", "A"))[::-1].hex()[::-1].encode()
    bounds = 2 * np.append(
        np.column_stack([np.minimum(starts + 1, ends), ends]), sizes.sum()
    )
    offsets = pa.py_buffer(bounds.astype(np.int32))
    slices = pa.StringArray.from_buffers(2 * len(texts), offsets, pa.py_buffer(digits))
    return slices.take(pa.array(np.arange(0, len(slices), 2), mask=ends <= starts + 1))


def little_endian_numbers(texts: pa.Array) -> pa.Array:
    """Decode base64 unsigned little-endian integers of any length to decimal strings.

    Cardinality is low, so each distinct value is decoded only once.
    """
    dict_array = texts.dictionary_encode()
    raw_values = map(_decode_base64, dict_array.dictionary.to_pylist())
    numbers = [
        str(Decimal(int.from_bytes(raw, "little"))) if raw else None
        for raw in raw_values
    ]
    return pa.array(numbers, pa.string()).take(dict_array.indices)


def parse_entries(blocks: pa.RecordBatch, preferred: PreferredValues) -> LdifEntries:
    """Parse the entries that have a ``dn``, preserving block order.

    If an attribute repeats within an entry, keep the last occurrence that has one of the
    attribute's ``preferred`` values, or the first occurrence if none does.
    """
    block_idx, record_ids, name, value = _parse_attribute_lines(blocks["body"])
    deduped_idx = _deduplicate_lines(record_ids, name, value, preferred)

    dn_idx = deduped_idx[_to_bool_mask(pc.equal(name, "dn"))[deduped_idx]]
    block_starts = np.searchsorted(block_idx[dn_idx], block_idx[dn_idx])
    matches = pc.extract_regex(value.take(dn_idx), "(?i)mscid=(?P<mscid>[^,]+)")
    headers = (
        blocks.select(["file_name", "block_no"])
        .take(block_idx[dn_idx])
        .append_column(
            "entry_no", pa.array(np.arange(len(dn_idx)) - block_starts + 1, pa.int32())
        )
        .append_column("mscid", pc.struct_field(matches, "mscid"))
    )

    deduped_idx = deduped_idx[np.isin(record_ids[deduped_idx], record_ids[dn_idx])]
    entry_idx = np.searchsorted(record_ids[dn_idx], record_ids[deduped_idx])
    return LdifEntries(
        headers, entry_idx, name.take(deduped_idx), value.take(deduped_idx)
    )


def get_first_values(
    entries: LdifEntries, attributes: Sequence[str], decoders: Decoders
) -> pa.RecordBatch:
    """Return the first non-empty decoded value of each attribute per file and subscription.

    Each value is prefixed with its entry's encoded position. The entries must be in file order.
    """
    batch, entry_to_row = _factorize_subscriptions(entries.heads)
    num_rows = batch.num_rows
    values = _decode_values(entries, decoders)
    col_idx = pc.index_in(entries.name, pa.array(attributes)).fill_null(-1).to_numpy()
    valid_idx = np.flatnonzero((col_idx >= 0) & _to_bool_mask(pc.not_equal(values, "")))

    # Index the output cells in column-major order and keep the first value for each cell.
    cell_idx = (
        col_idx[valid_idx].astype(np.int64) * num_rows
        + entry_to_row[entries.entry[valid_idx]]
    )
    unique_cell_idx, first_idx = np.unique(cell_idx, return_index=True)
    selected_idx = valid_idx[first_idx]
    positions = _encode_positions(entries.heads).take(entries.entry[selected_idx])
    prefixed = pc.binary_join_element_wise(
        positions, values.take(selected_idx).cast(pa.binary()), b""
    )

    cells = _scatter(prefixed, unique_cell_idx, len(attributes) * num_rows)
    for i, name in enumerate(attributes):
        batch = batch.append_column(name.lower(), cells.slice(i * num_rows, num_rows))
    return batch


def _parse_attribute_lines(
    bodies: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Return the block index, record id, name and value of every "name: value" line.

    Records are separated by blank lines.
    """
    lines_by_block = pc.split_pattern(bodies, "\n")
    lines = pc.ascii_trim(lines_by_block.flatten(), _WHITESPACE)
    block_idx = pc.list_parent_indices(lines_by_block).to_numpy()
    record_ids = block_idx + np.cumsum(_to_bool_mask(pc.equal(lines, "")))

    is_attr = _to_bool_mask(pc.match_substring(lines, ":")) & ~_to_bool_mask(
        pc.starts_with(lines, "#")
    )
    parts = pc.split_pattern(lines.filter(is_attr), ":", max_splits=1)
    name, value = (
        pc.ascii_trim(pc.list_element(parts, i), _WHITESPACE) for i in (0, 1)
    )
    return block_idx[is_attr], record_ids[is_attr], name, value


def _deduplicate_lines(
    record_ids: np.ndarray, name: pa.Array, value: pa.Array, preferred: PreferredValues
) -> np.ndarray:
    """Return the index of the top-ranked line per record and attribute name, in record order."""
    rank = np.arange(len(name))
    for attribute, choices in preferred.items():
        is_preferred = pc.and_(
            pc.equal(name, attribute), pc.is_in(value, pa.array(choices))
        )
        rank = np.where(_to_bool_mask(is_preferred), -1 - rank, rank)
    rank_order = np.argsort(rank, kind="stable")
    dedup_key = record_ids * len(name) + _factorize(name)
    _, first_idx = np.unique(dedup_key[rank_order], return_index=True)
    return rank_order[first_idx]


def _factorize_subscriptions(
    headers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct (``mscid``, ``file_name``) pairs and each entry's index into them."""
    group_key = _factorize(headers["file_name"]) * headers.num_rows + _factorize(
        headers["mscid"]
    )
    _, first_idx, entry_to_row = np.unique(
        group_key, return_index=True, return_inverse=True
    )
    return headers.select(["mscid", "file_name"]).take(first_idx), entry_to_row


def _decode_values(entries: LdifEntries, decoders: Decoders) -> pa.Array:
    """Return the entries' values with binary attributes decoded."""
    values = entries.value
    for name, decode in decoders.items():
        is_encoded = pc.equal(entries.name, name)
        decoded = decode(values.filter(is_encoded).cast(pa.string()))
        values = pc.replace_with_mask(values, is_encoded, decoded.cast(values.type))
    return values


def _encode_positions(headers: pa.RecordBatch) -> pa.Array:
    """Encode each entry's file position as a binary key that sorts by (block_no, entry_no)."""
    positions = np.empty(headers.num_rows, [("block", ">u8"), ("entry", ">u4")])
    positions["block"] = headers["block_no"].to_numpy().view(np.uint64) ^ np.uint64(
        1 << 63
    )
    positions["entry"] = headers["entry_no"].to_numpy()
    buffers = [None, pa.py_buffer(positions.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(POSITION_BYTES), len(positions), buffers
    ).cast(pa.binary())


def _scatter(values: pa.Array, target_idx: np.ndarray, size: int) -> pa.Array:
    """Return an array of length ``size`` with ``values`` at ``target_idx`` and nulls elsewhere."""
    indices = np.full(size, -1)
    indices[target_idx] = np.arange(len(values))
    return values.take(pa.array(indices, mask=indices < 0))


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode each distinct value, including null, as an integer code below ``len(values)``."""
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def _to_bool_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)


def _decode_base64(text: str) -> bytes:
    """Decode base64, ignoring non-base64 characters. Return empty bytes if padding is invalid."""
    encoded = re.sub(NON_BASE64_PATTERN, "", text)
    return (
        base64.b64decode(encoded) if re.match(PADDED_BASE64_PATTERN, encoded) else b""
    )
