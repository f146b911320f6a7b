"""Packets that batch small records with the same destination into one compressed row for shuffling.

A corpus produces a fingerprint every few bytes, so one Spark row per fingerprint would be several
times the size of the text. Spark still handles grouping, shuffling, spilling and recovery of packets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trusswork.llm.kernels.arrays import counts_to_offsets, run_boundaries

PACKET_SCHEMA = "block int, kind string, records int, payload binary"

_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "kind": pa.string(),
        "records": pa.int32(),
        "payload": pa.binary(),
    }
)
_HALF_WORD_BITS = np.uint64(32)
_COUNT_BATCH_SIZE = 128 * 1024


@dataclass(frozen=True)
class RecordType:
    """A named record type, defined by the fields of a NumPy structured dtype."""

    name: str
    fields: list[tuple]

    @property
    def layout(self) -> np.dtype:
        """The record dtype, including ``onward``: the destination block's offset from the packet's block."""
        return np.dtype([("onward", "u2"), *self.fields])

    def among(self, packets: pa.Table) -> pa.Table:
        return (
            packets.filter(pc.equal(packets["kind"], self.name))
            .select(_PACKET_ARROW_SCHEMA.names)
            .cast(_PACKET_ARROW_SCHEMA)
        )

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Decode all packets of this record type into one structured array."""
        matching_packets = self.among(packets)
        layout = self.layout
        codec = pa.Codec("zstd")
        bounds = counts_to_offsets(matching_packets["records"].to_numpy()).tolist()
        records = np.empty(bounds[-1], dtype=layout)
        for start, stop, payload in zip(
            bounds, bounds[1:], matching_packets["payload"].to_pylist()
        ):
            count = stop - start
            data = codec.decompress(payload, count * layout.itemsize, asbytes=True)
            for name, (dtype, offset) in layout.fields.items():
                records[name][start:stop] = np.frombuffer(
                    data, dtype, count, count * offset
                )
        return records


COUNT_RECORDS = RecordType(
    "tally", [("check", "u4"), ("count", "u4"), ("sender", "i4")]
)


@dataclass(frozen=True)
class BlockRouter:
    """Route records across a fixed number of ``blocks``.

    Each packet covers ``span`` consecutive blocks. If ``span > 1``, :func:`split_packets_by_block` splits it.
    """

    blocks: int
    span: int = 1

    def homes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the block that owns each 64-bit hash, based on its upper 32 bits."""
        return (
            ((hashes >> _HALF_WORD_BITS) * np.uint64(self.blocks)) >> _HALF_WORD_BITS
        ).astype(np.int32)

    def pack(
        self, kind: RecordType, dest_blocks: np.ndarray, **columns: np.ndarray | int
    ) -> pa.Table:
        return _pack_records(kind, dest_blocks, self.span, columns)

    def tally(self, hashes: np.ndarray, block: int) -> pa.Table:
        """Count a block's hashes and route each partial count to the block that owns the hash.

        Only the owner block and lower 32 bits are kept, so collisions can overcount but never undercount.
        """
        keys = _composite_keys(self.homes(hashes), hashes)
        packets = []
        keys.sort()
        # Pack a few whole packets at a time to keep temporary arrays small.
        owner_blocks = keys[_COUNT_BATCH_SIZE::_COUNT_BATCH_SIZE] >> 32
        for chunk in np.split(
            keys, np.searchsorted(keys, (owner_blocks - owner_blocks % self.span) << 32)
        ):
            bounds = run_boundaries(chunk)
            chunk = chunk[bounds[:-1]]
            packets.append(
                self.pack(
                    COUNT_RECORDS,
                    chunk >> 32,
                    check=chunk,
                    count=np.diff(bounds),
                    sender=block,
                )
            )
        return concat_packets(packets)

    def total_repeats(self, packets: pa.Table) -> pa.Table:
        """Sum the partial counts for one owner block and route totals greater than one back to their senders."""
        partial_counts = COUNT_RECORDS.unpack(packets)
        partial_counts = partial_counts[np.argsort(partial_counts["check"])]
        bounds = run_boundaries(partial_counts["check"])
        totals = np.repeat(
            np.add.reduceat(partial_counts["count"], bounds[:-1], dtype=np.int64),
            np.diff(bounds),
        )
        duplicates = partial_counts[totals > 1]
        totals = np.minimum(totals[totals > 1], np.iinfo(np.uint32).max)
        owner_block = packets["block"][0].as_py()
        return self.pack(
            COUNT_RECORDS,
            duplicates["sender"],
            check=duplicates["check"],
            count=totals,
            sender=owner_block,
        )

    def corpus_counts(self, hashes: np.ndarray, packets: pa.Table) -> np.ndarray:
        """Look up each hash's corpus-wide count in the packets from :meth:`total_repeats`, defaulting to 1."""
        totals = COUNT_RECORDS.unpack(packets)
        duplicate_keys = pa.array(_composite_keys(totals["sender"], totals["check"]))
        indices = pc.index_in(
            _composite_keys(self.homes(hashes), hashes), value_set=duplicate_keys
        )
        return np.append(totals["count"], np.uint32(1))[
            indices.fill_null(-1).to_numpy()
        ]


def split_packets_by_block(
    packets: pa.Table, record_types: Sequence[RecordType]
) -> pa.Table:
    """Split the packets for one span of blocks into one packet per block and record type."""
    first_block = packets["block"][0].as_py()
    block_packets = []
    for record_type in record_types:
        records = record_type.unpack(packets)
        columns = {name: records[name] for name in records.dtype.names}
        block_packets.append(
            _pack_records(
                record_type,
                first_block + records["onward"].astype(np.int32),
                1,
                columns,
            )
        )
    return concat_packets(block_packets)


def concat_packets(tables: Sequence[pa.Table]) -> pa.Table:
    return pa.concat_tables([_PACKET_ARROW_SCHEMA.empty_table(), *tables])


def _pack_records(
    kind: RecordType, dest_blocks: np.ndarray, span: int, columns: dict
) -> pa.Table:
    order = np.argsort(dest_blocks, kind="stable")
    layout = kind.layout
    codec = pa.Codec("zstd", 1)
    columns = columns | {"onward": dest_blocks % span}
    arrays = [
        np.broadcast_to(columns[name], order.shape + layout[name].shape)[order].astype(
            layout[name].base
        )
        for name in layout.names
    ]
    blocks = (dest_blocks - columns["onward"])[order]
    bounds = run_boundaries(blocks)
    payloads = [
        codec.compress(
            b"".join(array[start:stop].tobytes() for array in arrays), asbytes=True
        )
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist())
    ]
    packet_columns = [
        blocks[bounds[:-1]],
        [kind.name] * len(payloads),
        np.diff(bounds),
        payloads,
    ]
    return pa.table(packet_columns, schema=_PACKET_ARROW_SCHEMA)


def _composite_keys(owner_blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return owner_blocks.astype(np.int64) << 32 | hashes.astype(np.uint32)
