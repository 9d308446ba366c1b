"""Shuffle billions of small items as compressed arrays instead of one row each.

A *message* holds the items that one part sends to another. Messages with the same next hop are
compressed into a single row, a *packet*. With all-to-all routing, the packet count would grow
quadratically with the corpus until each packet held a single item. The fan-out of each part is
therefore bounded, and if it cannot reach all parts, messages are forwarded in additional shuffles.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from wagemill.llm.arrays import TextBuffer, lengths_to_offsets, run_start_mask
from wagemill.llm.blocks import group_by_part

PACKET_SCHEMA = "part int, sender int, payload binary"
FAN_OUT = 1 << 13


def _is_mostly_sorted(array: np.ndarray) -> bool:
    is_wide_integer = array.dtype.kind in "iu" and array.itemsize >= 4
    return is_wide_integer and bool(
        4 * np.count_nonzero(array[1:] < array[:-1]) < len(array)
    )


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize and compress one-dimensional arrays.

    Booleans are bit-packed and mostly sorted wide integers are delta-encoded. Bytes of equal
    significance are stored together (byte shuffling) because they compress better.
    """
    compressor = zstandard.ZstdCompressor(level=3)
    header = []
    frames = []
    for array in arrays:
        encoded = np.packbits(array) if array.dtype == bool else array
        if is_delta := _is_mostly_sorted(array):
            encoded = np.concatenate([array[:1], array[1:] - array[:-1]])
        frames.append(compressor.compress(encoded[:, None].view(np.uint8).T.tobytes()))
        header.append((array.dtype.str, len(array), int(is_delta), len(frames[-1])))
    return b"".join(
        [json.dumps(header, separators=(",", ":")).encode(), b"\n", *frames]
    )


def unpack(payload: bytes) -> list[np.ndarray]:
    """Restore the arrays serialized by ``pack``."""
    arrays, offset = [], payload.index(b"\n") + 1
    for dtype, length, is_delta, size in json.loads(payload[:offset]):
        planes = np.frombuffer(
            zstandard.decompress(payload[offset : offset + size]), np.uint8
        )
        if np.dtype(dtype) == bool:
            planes = np.unpackbits(planes, count=length)
        encoded = planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
        arrays.append(np.cumsum(encoded, dtype=dtype) if is_delta else encoded)
        offset += size
    return arrays


class MessageBatch(NamedTuple):
    """A columnar batch of messages between parts.

    Message ``i`` goes from ``senders[i]`` to ``receivers[i]``, and holds the next ``sizes[f][i]``
    values of ``fields[f]``.
    """

    senders: np.ndarray
    receivers: np.ndarray
    sizes: list[np.ndarray]
    fields: list[np.ndarray]

    @classmethod
    def of(cls, sender: int, receivers: np.ndarray, *fields: np.ndarray) -> Self:
        """Group items, given as parallel receiver and field arrays, into one message per receiver.

        Messages are sorted by receiver, and item order is preserved within each message.
        """
        order = np.argsort(receivers, kind="stable")
        starts = np.flatnonzero(run_start_mask(receivers[order]))
        return cls(
            np.full(len(starts), sender),
            receivers[order[starts]].astype(np.int64),
            [np.diff(starts, append=len(order))] * len(fields),
            [field[order] for field in fields],
        )

    def replies(self) -> Self:
        """Create an empty reply to the sender of each message."""
        return type(self)(self.receivers, self.senders, [], [])

    def with_field(self, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Add a field in which message ``i`` holds ``sizes[i]`` values."""
        return self._replace(sizes=[*self.sizes, sizes], fields=[*self.fields, values])

    def with_enclosure(self, values: np.ndarray) -> Self:
        """Add a field carried entirely by one of a sender's messages, which varies by sender."""
        indices = np.arange(len(self.senders))
        return self.with_field(
            values, len(values) * (indices == self.senders % max(len(indices), 1))
        )

    def totals(self, per_item: np.ndarray) -> np.ndarray:
        """Sum ``per_item``, which is aligned with the first field, for each message."""
        return np.diff(lengths_to_offsets(per_item)[lengths_to_offsets(self.sizes[0])])

    def take(self, indices: np.ndarray) -> Self:
        """Select the messages at the given indices."""

        def take_field(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            buffer = TextBuffer(
                values.view(np.uint8), lengths_to_offsets(sizes) * values.itemsize
            )
            return TextBuffer.of(buffer.to_arrow(pa.binary()).take(indices)).data.view(
                values.dtype
            )

        return type(self)(
            self.senders[indices],
            self.receivers[indices],
            [sizes[indices] for sizes in self.sizes],
            list(map(take_field, self.fields, self.sizes)),
        )


def pack_messages(messages: MessageBatch, next_hops: np.ndarray) -> pa.Table:
    """Pack messages into one ``PACKET_SCHEMA`` row per next-hop part."""
    order = np.argsort(next_hops, kind="stable")
    messages = messages.take(order)
    next_hops = next_hops[order]
    starts = np.flatnonzero(run_start_mask(next_hops))
    headers = np.array(
        [messages.senders, messages.receivers, *messages.sizes], np.int32
    )
    chunks = [[chunk.ravel() for chunk in np.split(headers, starts, axis=1)[1:]]]
    for values, sizes in zip(messages.fields, messages.sizes):
        chunks.append(np.split(values, lengths_to_offsets(sizes)[starts])[1:])
    return pa.table(
        {
            "part": next_hops[starts].astype(np.int32),
            "sender": headers[0, starts],
            "payload": pa.array(map(pack, zip(*chunks)), pa.binary()),
        }
    )


def unpack_messages(packets: pa.Table) -> Iterator[MessageBatch]:
    """Yield one batch per packet, ordered by the sender of the packet's first message."""
    for row in np.argsort(packets["sender"].to_numpy(), kind="stable"):
        headers, *fields = unpack(packets["payload"][row].as_py())
        senders, receivers, *sizes = headers.reshape(2 + len(fields), -1)
        yield MessageBatch(senders, receivers, sizes, fields)


def gathered(packets: pa.Table) -> MessageBatch:
    """Merge the messages of one or more packets into a single batch, sorted by sender."""
    senders, receivers, sizes, fields = zip(*unpack_messages(packets))
    messages = MessageBatch(
        np.concatenate(senders),
        np.concatenate(receivers),
        list(map(np.concatenate, zip(*sizes))),
        list(map(np.concatenate, zip(*fields))),
    )
    return messages.take(np.argsort(messages.senders, kind="stable"))


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages among ``parts`` partitions, each writing to at most ``fan_out`` of them.

    Part ids are written with as few digits as the fan-out allows. Each shuffle replaces one more
    digit of the sender's id with the receiver's, so an intermediate part holds about as much data
    as a sender.
    """

    parts: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("the fan-out must be at least 2")

    @property
    def hops(self) -> int:
        """The number of shuffles needed to deliver a message."""
        return next(hops for hops in count(1) if self.fan_out**hops >= self.parts)

    def send(self, messages: MessageBatch, hop: int = 1) -> pa.Table:
        """Pack messages into packets for the given hop, by default the first."""
        hops = self.hops
        base = next(
            n for n in count(int(self.parts ** (1 / hops))) if n**hops >= self.parts
        )
        modulus = base**hop
        return pack_messages(
            messages,
            messages.senders // modulus * modulus + messages.receivers % modulus,
        )

    def forwarded(self, packets: DataFrame) -> DataFrame:
        """Forward packets from ``send`` until their next hop is the final receiver."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda received: self.send(gathered(received), hop)

        for hop in range(2, self.hops + 1):
            packets = group_by_part(packets, self.parts).applyInArrow(
                make_forwarder(hop), PACKET_SCHEMA
            )
        return packets

    def delivered(self, packets: DataFrame, num_receivers: int) -> GroupedData:
        """Route packets from ``send`` and group them by destination part."""
        return group_by_part(self.forwarded(packets), num_receivers)
