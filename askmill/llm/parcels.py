"""Aggregation and lookup by n-gram key, with keys shuffled in compressed messages.

A corpus has about as many distinct n-grams as words, and one Spark row per n-gram would be several
times larger than the text. Instead, each block of documents deduplicates its keys and emits one
compressed row (a message) per shard of the key space. Keys are hashes of whole n-grams, so shards are
balanced, and even the most frequent word adds only one entry per block.

With very many shards, messages would shrink to single keys, so each task's fan-out is capped at about
a thousand. Beyond that, intermediate relays each merge the messages of a subset of blocks for a wide
key range, and partition that range further.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.texts import Batches, map_batches

MESSAGE_SCHEMA = "order int, shard int, block long, payload binary"
MOST_FAN_OUT = 1_024

_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "order": pa.int32(),
        "shard": pa.int32(),
        "block": pa.int64(),
        "payload": pa.binary(),
    }
)
_TABLE_BATCH_ROWS = 250_000


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash keys and their original indices, several times faster than ``np.argsort``.

    Each key's index is stored in its lowest bits during a plain sort. This can only misorder keys whose
    remaining bits are equal, which a second sort of the nearly sorted result corrects.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    sorted_keys = keys & ~index_mask
    sorted_keys |= np.arange(len(keys), dtype=np.uint32)
    sorted_keys.sort()
    indices = (sorted_keys & index_mask).view(np.int64)
    keys.take(indices, out=sorted_keys, mode="clip")
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        indices = indices[np.argsort(sorted_keys, kind="stable")]
        sorted_keys.sort(kind="stable")
    return sorted_keys, indices


def pack(*columns: np.ndarray) -> bytes:
    """Compress numeric columns, splitting them into byte planes first for a better compression ratio."""
    planes = [
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        for column in columns
    ]
    return zstandard.compress(
        b"".join(plane.copy().data for column in planes for plane in column), 1
    )


def unpack(payload: bytes, num_columns: int, kind: type = np.uint64) -> np.ndarray:
    """Decompress a ``pack`` payload into an array of dtype ``kind``, with one row per packed column."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8)
    item_size = np.dtype(kind).itemsize
    length = len(planes) // (item_size * num_columns)
    values = np.empty((num_columns, length, item_size), np.uint8)
    for byte_index, plane in enumerate(
        planes.reshape(num_columns, item_size, length).swapaxes(0, 1)
    ):
        values[:, :, byte_index] = plane
    return values.view(kind).reshape(num_columns, length)


def pack_entries(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode sorted keys and pack them with their floating-point values."""
    return pack(np.diff(keys, prepend=np.uint64(0)), *values)


def unpack_entries(
    payload: bytes, num_values: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``pack_entries`` payload into its keys and an array with one row per value column."""
    columns = unpack(payload, 1 + num_values)
    return np.cumsum(columns[0]), columns[1:].view(np.float64)


@dataclass(frozen=True)
class Route:
    """A shuffle route: the remaining ``hops``, the ``fan_out`` per hop and the next hop's key range ``width``."""

    hops: int
    fan_out: int
    width: int

    @classmethod
    def to(cls, num_shards: int) -> "Route":
        """Return the route with the fewest hops that reaches at least ``num_shards`` shards."""
        hops = max(math.ceil(math.log(num_shards, MOST_FAN_OUT)), 1)
        fan_out = math.ceil(num_shards ** (1 / hops))
        return cls(hops, fan_out, (2**63 // fan_out**hops + 1) * fan_out ** (hops - 1))

    @property
    def onward(self) -> "Route":
        """The remaining route after the next hop."""
        return Route(self.hops - 1, self.fan_out, self.width // self.fan_out)

    @property
    def relay(self) -> Column:
        """The relay that a message is assigned to within its key range, by hash of the block id."""
        return F.pmod(F.xxhash64("block"), F.lit(self.fan_out ** (self.hops - 1)))

    def parcels(
        self, order: int, block_id: int, keys: np.ndarray, *values: np.ndarray
    ) -> pa.RecordBatch:
        """Partition sorted keys and their values into one message per non-empty key range of the next hop."""
        shards = (keys >> 1) // self.width
        boundaries = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1), len(keys)]
        slices = {
            int(shards[start]): slice(start, end)
            for start, end in pairwise(boundaries)
            if start < end
        }
        payloads = [
            pack_entries(keys[span], *(column[span] for column in values))
            for span in slices.values()
        ]
        return pa.record_batch(
            [[order] * len(slices), list(slices), [block_id] * len(slices), payloads],
            _ARROW_MESSAGE_SCHEMA,
        )


def sum_by_key(
    messages: DataFrame, value_cols: Sequence[str], route: Route
) -> DataFrame:
    """Sum the message values into ``value_cols``, returning one unpacked row per ``order`` and ``key``."""
    if route.hops > 1:
        return sum_by_key(
            _relay_messages(messages, len(value_cols), route), value_cols, route.onward
        )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys, sums = _sum_messages(shard, len(value_cols))
        columns = [pa.repeat(shard["order"][0], len(keys)), keys.view(np.int64), *sums]
        return pa.table(columns, ["order", "key", *value_cols])

    schema = ", ".join(
        ["order int, key long", *(f"{name} double" for name in value_cols)]
    )
    return messages.groupBy("order", "shard").applyInArrow(aggregate_shard, schema)


def lookup_keys(
    requests: DataFrame, table: DataFrame, value_cols: Sequence[str], route: Route
) -> DataFrame:
    """Return one response per request with the table's ``value_cols`` for its keys, or zeros for missing keys."""

    def lookup_in_shard(shard_requests: pa.Table, shard_entries: pa.Table) -> pa.Table:
        return _build_responses(
            shard_requests, *_sum_messages(shard_entries, len(value_cols))
        )

    def lookup_in_relay(
        relay_requests: pa.Table, relay_responses: pa.Table
    ) -> pa.Table:
        keys, _ = _sum_messages(relay_requests, 0)
        return _build_responses(
            relay_requests,
            keys,
            unpack_responses(
                relay_responses, relay_requests["order"][0].as_py(), len(value_cols)
            ),
        )

    if route.hops == 1:
        entries = _table_to_messages(table, value_cols, route).groupBy("order", "shard")
        return (
            requests.groupBy("order", "shard")
            .cogroup(entries)
            .applyInArrow(lookup_in_shard, MESSAGE_SCHEMA)
        )

    responses = lookup_keys(
        _relay_messages(requests, 0, route), table, value_cols, route.onward
    )
    keyed_requests = requests.withColumns(
        {"range": F.col("shard").cast("long"), "relay": route.relay}
    )
    keyed_responses = responses.withColumns(
        {"range": F.floor(F.col("shard") / route.fan_out), "relay": F.col("block")}
    )
    group_cols = ["order", "range", "relay"]
    return (
        keyed_requests.groupBy(*group_cols)
        .cogroup(keyed_responses.groupBy(*group_cols))
        .applyInArrow(lookup_in_relay, MESSAGE_SCHEMA)
    )


def unpack_responses(responses: pa.Table, order: int, num_values: int) -> np.ndarray:
    """Decode one block's responses for the given n-gram order, aligned with the keys it requested."""
    payloads = responses.filter(pc.equal(responses["order"], order)).sort_by("shard")[
        "payload"
    ]
    return np.hstack(
        [unpack(payload.as_py(), num_values) for payload in payloads]
    ).view(np.float64)


def _relay_messages(messages: DataFrame, num_values: int, route: Route) -> DataFrame:
    """Merge each relay's messages and repartition them for the next hop, using the relay id as the block id."""

    def merge_and_forward(group: pa.Table) -> pa.Table:
        keys, sums = _sum_messages(group, num_values)
        return pa.table(
            route.onward.parcels(
                group["order"][0].as_py(), group["relay"][0].as_py(), keys, *sums
            )
        )

    return (
        messages.withColumn("relay", route.relay)
        .groupBy("order", "shard", "relay")
        .applyInArrow(merge_and_forward, MESSAGE_SCHEMA)
    )


def _sum_messages(messages: pa.Table, num_values: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across all messages and the summed values for each key."""
    if not messages.num_rows:
        return np.empty(0, np.uint64), np.empty((num_values, 0))
    keys, values = zip(
        *(
            unpack_entries(payload.as_py(), num_values)
            for payload in messages.sort_by("block")["payload"]
        )
    )
    keys, indices = sort_keys(np.concatenate(keys))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(
        np.hstack(values).take(indices, axis=1), starts, axis=1
    )


def _build_responses(
    requests: pa.Table, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    # Append an all-zero sentinel entry for missing keys.
    padded_keys = np.append(keys, np.uint64(0))
    values = np.pad(values, [(0, 0), (0, 1)])
    payloads = []
    for request in requests["payload"]:
        requested_keys, _ = unpack_entries(request.as_py())
        indices = np.searchsorted(keys, requested_keys)
        payloads.append(
            pack(
                *values[
                    :,
                    np.where(
                        padded_keys[indices] == requested_keys, indices, len(keys)
                    ),
                ]
            )
        )
    return pa.table(
        [requests["order"], requests["shard"], requests["block"], payloads],
        _ARROW_MESSAGE_SCHEMA,
    )


def _table_to_messages(
    table: DataFrame, value_cols: Sequence[str], route: Route
) -> DataFrame:
    """Repack a ``sum_by_key`` table as messages. Its files are clustered by key, so no relay is needed."""

    def pack_rows(buffer: list[pa.RecordBatch]) -> Batches:
        orders, keys, *values = (
            column.to_numpy() for column in pa.concat_batches(buffer).columns
        )
        keys = keys.view(np.uint64)
        for order in np.flatnonzero(np.bincount(orders)).tolist():
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(keys[indices], kind="stable")]
            yield route.parcels(
                order, 0, keys[indices], *(column[indices] for column in values)
            )

    def buffer_and_pack(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _TABLE_BATCH_ROWS:
                yield from pack_rows(buffer)
                buffer = []
        if buffer:
            yield from pack_rows(buffer)

    return map_batches(
        table.select(
            "order", "key", *(F.col(name).cast("double") for name in value_cols)
        ),
        buffer_and_pack,
        MESSAGE_SCHEMA,
    )
