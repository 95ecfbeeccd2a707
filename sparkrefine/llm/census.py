"""Aggregate by word window across a corpus, and report which windows each document shares with other documents.

A corpus has about as many windows as words, and most occur only once. To keep these cheap, hashes are shuffled as
arrays packed into messages, and only those whose aggregate has changed are sent back:

1. Each slice of documents pre-aggregates its windows and sends each distinct hash once to the bucket that owns it.
   This limits skew: a passage shared by a third of all documents costs only one entry per slice.
2. Each bucket combines the partial aggregates and responds to the slices whose value has changed. The bucket count
   scales with the corpus size, so a bucket holds about a million entries at any scale.
3. Each slice merges the responses with the duplicates it found locally.

With very many buckets, a slice would have only one or two entries per bucket. Messages are then routed through relays,
each serving a subset of slices and buckets, which limits every sender's fan-out to the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkrefine.llm.documents import total_text_bytes
from sparkrefine.llm.words import (
    Windows,
    to_list_array,
    run_start_mask,
    flatten_list_array,
    slice_text_batches,
)
from sparkrefine.operators.relational import group_round_robin
from sparkrefine.workspace import get_task_count_for_size

_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_TEXT_BYTES_PER_TASK = 96 * 2**20
_MAX_BUCKETS_WITHOUT_RELAYS = 2**14

# Message schema. Slices have negative addresses. ``senders`` identifies the requesting slice: a single value if all
# entries share it, otherwise one per entry. ``documents`` is set only in the one message a slice sends to itself.
_PARCEL = "address long, senders array<long>, hashes array<long>, rows array<short>, tallies array<long>, documents binary"


class Entries(NamedTuple):
    """Parallel arrays of window hashes, document row indices within the slice, and values to aggregate."""

    hashes: np.ndarray
    rows: np.ndarray
    tallies: np.ndarray

    def take(self, selector: np.ndarray) -> "Entries":
        """Return the entries selected by an index array or boolean mask."""
        return Entries(*(values[selector] for values in self))


class RowFilter(NamedTuple):
    """A function returning a mask of the batch rows to aggregate, and the total text bytes of all selected rows."""

    marks: Callable[[pa.RecordBatch], np.ndarray]
    n_bytes: int


class _RoutingPlan(NamedTuple):
    """Maps hashes to buckets and relays. ``relay_width`` is the number of buckets per relay, or 0 without relays."""

    n_buckets: int
    relay_width: int

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes.view(np.uint64) >> 16) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )

    def relays(self, hashes: np.ndarray, senders: np.ndarray) -> np.ndarray:
        relay_offsets = (
            (senders >> 32) + 65_537 * senders.astype(np.int32).astype(np.int64)
        ) % self.relay_width
        return (
            self.buckets(hashes).astype(np.int64) // self.relay_width * self.relay_width
            + relay_offsets
        )


def _pack_messages(
    entries: Entries,
    addresses: np.ndarray,
    offsets: np.ndarray,
    senders: np.ndarray,
    documents: bytes | None = None,
) -> pa.RecordBatch:
    if len(senders) == 1:
        sender_lists = to_list_array(
            np.repeat(senders, len(addresses)), np.arange(len(offsets))
        )
    else:
        sender_lists = to_list_array(senders, offsets)
    return pa.record_batch(
        {
            "address": addresses.astype(np.int64),
            "senders": sender_lists,
            **{
                name: to_list_array(values, offsets)
                for name, values in entries._asdict().items()
            },
            "documents": pa.repeat(pa.scalar(documents, pa.binary()), len(addresses)),
        }
    )


def _partition_by_address(
    entries: Entries, addresses: np.ndarray, senders: np.ndarray
) -> pa.RecordBatch:
    """Group entries into one message per destination address."""
    order = np.argsort(addresses, kind="stable")
    starts = np.flatnonzero(run_start_mask(addresses[order]))
    senders = senders if len(senders) == 1 else senders[order]
    return _pack_messages(
        entries.take(order),
        addresses[order[starts]],
        np.append(starts, len(order)),
        senders,
    )


def _unpack_messages(messages: pa.Table) -> Entries:
    return Entries(*(flatten_list_array(messages[name])[0] for name in Entries._fields))


def _senders(messages: pa.Table) -> np.ndarray:
    """Return the sender address of each entry."""
    senders, n_senders = flatten_list_array(messages["senders"])
    return np.repeat(
        senders,
        np.repeat(
            pc.list_value_length(messages["hashes"]).to_numpy() // n_senders, n_senders
        ),
    )


def _shuffle_and_apply(
    messages_df: DataFrame,
    handler: Callable[[Entries, np.ndarray], pa.RecordBatch],
    n_tasks: int,
) -> DataFrame:
    """Shuffle messages by address and apply ``handler`` to each group's entries and senders to produce new messages.

    Messages addressed to a slice pass through unchanged.
    """

    def process_group(group: pa.Table) -> pa.Table:
        is_slice_address = group["address"][0].as_py() < 0
        return (
            group.drop_columns("task")
            if is_slice_address
            else pa.table(handler(_unpack_messages(group), _senders(group)))
        )

    return group_round_robin(messages_df, "address", n_tasks).applyInArrow(
        process_group, _PARCEL
    )


def _aggregate_by_hash(entries: Entries, combine: np.ufunc) -> np.ndarray:
    """Return, for each entry, the aggregate of all entries with the same hash. Entries must be sorted by hash."""
    is_first = run_start_mask(entries.hashes)
    return combine.reduceat(entries.tallies, np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_requests(
    batch: pa.RecordBatch,
    windows: Windows,
    combine: np.ufunc,
    routes: _RoutingPlan,
    address: int,
):
    """Yield a slice's requests to the buckets, then a message to itself with its documents and local duplicates."""
    entries = Entries(
        windows.hashes,
        windows.rows.astype(np.int16),
        batch["tally"].to_numpy()[windows.rows],
    )
    order = np.argsort(entries.hashes, kind="stable")
    order = order[
        run_start_mask(entries.hashes[order]) | run_start_mask(entries.rows[order])
    ]
    distinct = entries.take(order)
    aggregated = distinct._replace(tallies=_aggregate_by_hash(distinct, combine))
    is_first = run_start_mask(distinct.hashes)

    # Sort by document so that row indices and values form runs, which compress well in the shuffle.
    requests = aggregated.take(is_first)
    requests = requests.take(np.argsort(requests.rows, kind="stable"))
    sender = np.array([address])
    first_hops = (
        routes.relays(requests.hashes, sender)
        if routes.relay_width
        else routes.buckets(requests.hashes)
    )
    yield _partition_by_address(requests, first_hops, sender)

    duplicates = aggregated.take(~is_first | (aggregated.tallies != distinct.tallies))
    n_distinct = np.bincount(distinct.rows, minlength=len(batch))
    documents = _serialize_batch(
        batch.drop_columns("text").append_column("n_distinct", pa.array(n_distinct))
    )
    yield _pack_messages(
        duplicates, sender, np.array([0, len(duplicates.rows)]), sender, documents
    )


def _build_responses(
    questions: Entries, senders: np.ndarray, combine: np.ufunc, routes: _RoutingPlan
) -> pa.RecordBatch:
    """Aggregate a bucket's requests and build responses for the entries whose value has changed."""
    order = np.argsort(questions.hashes)
    totals = np.empty_like(questions.tallies)
    totals[order] = _aggregate_by_hash(questions.take(order), combine)
    is_changed = totals != questions.tallies
    responses = questions._replace(tallies=totals).take(is_changed)
    senders = senders[is_changed]
    if routes.relay_width:
        return _partition_by_address(
            responses, routes.relays(responses.hashes, senders), senders
        )
    return _route_to_senders(responses, senders)


def _route_to_senders(answers: Entries, senders: np.ndarray) -> pa.RecordBatch:
    return _partition_by_address(answers, senders, np.zeros(1, np.int64))


def _merge_responses(messages: pa.Table) -> tuple[pa.Table, Entries]:
    """Return a slice's documents and shared windows. Responses sort first, so they override the local aggregates."""
    self_message = messages.filter(messages["documents"].is_valid())
    documents = pa.ipc.open_stream(self_message["documents"][0].as_py()).read_all()
    entries = _unpack_messages(
        pa.concat_tables(
            [messages.filter(messages["documents"].is_null()), self_message]
        )
    )
    entries = entries.take(np.argsort(entries.hashes, kind="stable"))
    is_first = run_start_mask(entries.hashes)
    entries = entries._replace(
        tallies=entries.tallies[is_first][np.cumsum(is_first) - 1]
    )
    is_changed = entries.tallies != documents["tally"].to_numpy()[entries.rows]
    return documents, entries.take(
        (is_first | run_start_mask(entries.rows)) & is_changed
    )


def aggregate_by_window_hash(
    docs: DataFrame,
    extract_windows: Callable[[pa.Array], Windows],
    combine: np.ufunc,
    build_output: Callable[[pa.Table, Entries], pa.Table],
    schema: str,
    row_filter: RowFilter | None = None,
) -> DataFrame:
    """Aggregate ``tally`` over all documents containing each window hash, and map the results back to the documents.

    ``docs`` must have non-null ``text`` and ``tally`` (long) columns, plus columns that identify a text. A tally of 1
    with ``np.add`` gives the document frequency; the ID with ``np.minimum`` gives the first document with the window.

    ``build_output`` converts one slice into rows of ``schema``. It receives the documents, without ``text`` and with
    their distinct window count as ``n_distinct``, and the windows whose aggregate differs from the document's own
    ``tally``, in ascending hash order.

    Rows are first sorted within partitions, so a retried task produces the same slices. The bucket and task counts
    are derived from the total text size in bytes. If ``row_filter`` is given, only the rows it selects are included.
    """
    n_bytes = row_filter.n_bytes if row_filter else total_text_bytes(docs)
    n_tasks = get_task_count_for_size(docs.sparkSession, n_bytes, _TEXT_BYTES_PER_TASK)
    n_buckets = n_tasks * max(round(n_bytes / n_tasks / _TEXT_BYTES_PER_BUCKET), 1)
    routes = _RoutingPlan(
        n_buckets,
        math.isqrt(n_buckets) if n_buckets > _MAX_BUCKETS_WITHOUT_RELAYS else 0,
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_slice_id = TaskContext.get().partitionId() << 32
        slices = (
            batch.filter(row_filter.marks(batch)) if row_filter else batch
            for batch in slice_text_batches(batches)
        )
        for slice_id, batch in enumerate(filter(len, slices), first_slice_id):
            yield from _build_requests(
                batch,
                extract_windows(batch["text"]),
                combine,
                routes,
                address=-1 - slice_id,
            )

    def route_to_buckets(entries: Entries, senders: np.ndarray) -> pa.RecordBatch:
        return _partition_by_address(entries, routes.buckets(entries.hashes), senders)

    respond = partial(_build_responses, combine=combine, routes=routes)
    messages_df = docs.sortWithinPartitions(*docs.drop("text").columns).mapInArrow(
        emit_requests, _PARCEL
    )
    for handler in (
        [route_to_buckets, respond, _route_to_senders]
        if routes.relay_width
        else [respond]
    ):
        messages_df = _shuffle_and_apply(messages_df, handler, n_tasks)
    return group_round_robin(messages_df, "address", n_tasks).applyInArrow(
        lambda group: build_output(*_merge_responses(group)), schema
    )
