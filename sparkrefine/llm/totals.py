"""Sum counts by 64-bit key across all slices of a corpus, and return to each slice the global totals for its keys.

Keys are shuffled as request messages holding sorted arrays, each routed to the bucket that owns its key range.
Responses carry the totals in the same order and omit the keys. A slice sends each key only once, so a hot key that
occurs in a third of all documents does not cause skew.

The number of buckets grows with the corpus. When there are too many to message directly, requests are routed through a
butterfly network with one hop per digit of the bucket id, and each node merges its input before forwarding it. At any
scale, a node therefore holds about as many entries as a slice.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import xxhash64

from sparkrefine.llm.words import run_start_mask, numbered, lengths_to_offsets
from sparkrefine.operators.relational import group_round_robin
from sparkrefine.workspace import (
    materialize,
    get_default_task_count,
    get_task_count_for_size,
)

_KEYS_PER_BUCKET = 2**19
_KEYS_PER_TASK = 2**24
_MAX_FAN_OUT = 2**11

# A response is a message with null keys, addressed to the sender of the request.
_MESSAGE_SCHEMA = "address long, sender long, keys binary, counts binary"


class KeyCounts(NamedTuple):
    """Unsigned 64-bit keys in ascending order, and a count for each."""

    keys: np.ndarray
    counts: np.ndarray


def packed(values: np.ndarray) -> bytes:
    """Serialise non-negative integers at the smallest width that fits, split into byte planes for better compression."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + b"".join(
        (values >> 8 * plane).astype(np.uint8).tobytes() for plane in range(width)
    )


def unpacked(data: bytes) -> np.ndarray:
    """Deserialise integers encoded by :func:`packed`."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    return sum(
        values.astype(np.int64) << 8 * plane for plane, values in enumerate(planes)
    )


def extract_totals(responses: pa.Table) -> np.ndarray:
    """Combine all responses to one address into the total for each key it sent, in key order."""
    return np.concatenate(
        [*map(unpacked, responses.sort_by("sender")["counts"].to_pylist())]
    )


class _ButterflyNetwork(NamedTuple):
    """Routes keys between nodes with ``n_hops``-digit ids. Each hop replaces one digit, left to right, with the key's."""

    fan_out: int
    n_hops: int

    def send(
        self, key_counts: KeyCounts, sender: int, node_id: int, hop: int
    ) -> pa.Table:
        n_nodes = self.fan_out**self.n_hops
        place_value = self.fan_out ** (self.n_hops - 1 - hop)
        digits = (
            (key_counts.keys // np.uint64(2**64 // n_nodes + 1)).astype(np.int64)
            // place_value
            % self.fan_out
        )
        starts = np.flatnonzero(run_start_mask(digits))
        node_id = node_id % n_nodes
        return pa.table(
            {
                "address": node_id
                + (digits[starts] - node_id // place_value % self.fan_out)
                * place_value,
                "sender": np.full(len(starts), sender),
                "keys": [
                    keys.tobytes() for keys in np.split(key_counts.keys, starts[1:])
                ],
                "counts": [
                    packed(counts) for counts in np.split(key_counts.counts, starts[1:])
                ],
            }
        )


class _NetworkNode:
    """The requests received at one address, with their counts summed by key in ``tally``."""

    def __init__(self, requests: pa.Table):
        keys = [
            np.frombuffer(key_bytes, np.uint64)
            for key_bytes in requests["keys"].to_pylist()
        ]
        distinct_keys, self._places = numbered(np.concatenate(keys))
        counts = np.bincount(
            self._places,
            np.concatenate([*map(unpacked, requests["counts"].to_pylist())]),
        )
        self._senders = requests["sender"]
        self._cuts = lengths_to_offsets([*map(len, keys)])[1:-1]
        self.address = requests["address"][0].as_py()
        self.tally = KeyCounts(distinct_keys, counts.astype(np.int64))

    def answer(self, totals: np.ndarray) -> pa.Table:
        counts = [
            packed(sender_totals)
            for sender_totals in np.split(totals[self._places], self._cuts)
        ]
        common_columns = {
            "sender": np.full(len(counts), self.address),
            "keys": pa.nulls(len(counts), pa.binary()),
        }
        return pa.table({"address": self._senders, **common_columns, "counts": counts})


def group_by_address(df: DataFrame, n_keys: int) -> GroupedData:
    """Group rows by ``address``, scaling the task count with the total number of keys across all slices."""
    return group_round_robin(
        df, "address", get_task_count_for_size(df.sparkSession, n_keys, _KEYS_PER_TASK)
    )


def sum_by_key(
    slices: DataFrame, get_key_counts: Callable[[dict], KeyCounts], n_keys: int
) -> DataFrame:
    """Sum counts by key and return the responses to each slice. Pass all rows for an ``address`` to :func:`extract_totals`.

    ``slices`` must be a materialized table with a unique ``address``. ``get_key_counts`` returns the keys and counts of
    one row, and ``n_keys`` estimates the total number of keys across all rows. A slice with no keys gets no response.
    """
    n_buckets = max(
        n_keys // _KEYS_PER_BUCKET, get_default_task_count(slices.sparkSession), 2
    )
    n_hops = math.ceil(math.log(n_buckets, _MAX_FAN_OUT))
    network = _ButterflyNetwork(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch[i : i + 1].to_pylist()
                if len((key_counts := get_key_counts(row)).keys):
                    yield from network.send(
                        key_counts, row["address"], row["first_stop"], hop=0
                    ).to_batches()

    def respond_with_totals(requests: pa.Table) -> pa.Table:
        node = _NetworkNode(requests)
        return node.answer(node.tally.counts)

    def relay_responses(messages: pa.Table) -> pa.Table:
        keys = messages["keys"]
        return _NetworkNode(messages.filter(keys.is_valid())).answer(
            extract_totals(messages.filter(keys.is_null()))
        )

    def resolve_requests(requests: DataFrame, hop: int) -> DataFrame:
        if hop == n_hops:
            return group_by_address(requests, n_keys).applyInArrow(
                respond_with_totals, _MESSAGE_SCHEMA
            )

        def forward_requests(incoming: pa.Table) -> pa.Table:
            node = _NetworkNode(incoming)
            return network.send(node.tally, node.address, node.address, hop)

        requests = materialize(requests, "questions")
        responses = resolve_requests(
            group_by_address(requests, n_keys).applyInArrow(
                forward_requests, _MESSAGE_SCHEMA
            ),
            hop + 1,
        )
        return group_by_address(requests.union(responses), n_keys).applyInArrow(
            relay_responses, _MESSAGE_SCHEMA
        )

    return resolve_requests(
        slices.withColumn("first_stop", xxhash64("address")).mapInArrow(
            send_requests, _MESSAGE_SCHEMA
        ),
        hop=1,
    )
