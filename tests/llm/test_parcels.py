"""Tests that shuffle routing is lossless and ordered, with block counts bounded by partition count."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from wagemill.llm.parcels import MessageBatch, ShuffleRouter, gathered, pack, unpack

DTYPES = st.sampled_from(["?", "u1", "i2", "i4", "u4", "i8", "u8"])


@settings(deadline=None)
@given(arrays(DTYPES, st.integers(0, 40)))
def test_pack_round_trips_sorted_and_unsorted_arrays(values):
    variants = [values, np.sort(values), np.roll(np.sort(values), 1)]
    for original, unpacked in zip(variants, unpack(pack(variants)), strict=True):
        assert unpacked.dtype == original.dtype and np.array_equal(unpacked, original)


def simulate_shuffle(tables):
    rows = pa.concat_tables(tables)
    return {
        partition: rows.filter(pc.field("part") == partition)
        for partition in set(rows["part"].to_pylist())
    }


@pytest.mark.parametrize(
    ("senders", "receivers", "fan_out", "hops"),
    [(1, 1, 2, 1), (9, 9, 9, 1), (25, 25, 5, 2), (26, 7, 5, 3), (3, 30, 2, 5)],
)
def test_routes_items_to_target_partitions_with_bounded_fan_out(
    senders, receivers, fan_out, hops
):
    router = ShuffleRouter(max(senders, receivers), fan_out)
    destinations = np.random.default_rng(0).integers(receivers, size=(senders, 60))
    items = np.arange(destinations.size).reshape(destinations.shape)
    sent = [
        router.send(MessageBatch.of(n, destinations[n], items[n]))
        for n in reversed(range(senders))
    ]
    assert router.hops == hops and max(map(len, sent)) <= fan_out
    for hop in range(2, hops + 1):
        sent = [
            router.send(gathered(received), hop)
            for received in simulate_shuffle(sent).values()
        ]
        assert max(map(len, sent)) <= fan_out
    actual = {
        partition: gathered(received).fields[0].tolist()
        for partition, received in simulate_shuffle(sent).items()
    }
    assert actual == {
        partition: items[destinations == partition].tolist()
        for partition in np.unique(destinations)
    }


def test_empty_batch_produces_no_shuffle_blocks():
    empty = np.empty(0, np.int64)
    assert (
        len(
            ShuffleRouter(5).send(
                MessageBatch.of(3, empty, empty).with_enclosure(empty)
            )
        )
        == 0
    )
