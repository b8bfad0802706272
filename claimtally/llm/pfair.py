"""Distributed proportionate-fair (Pfair) scheduling of blocks.

Block k of a source with weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot
is assigned to the released block with the earliest deadline. After any number of slots, each source is therefore
less than one block away from its target share.

The slots are split into intervals. The only state an interval needs is which sources have a pending block at its start:

1. Simulate each interval with no initial backlog. Blocks left pending would also be pending with any other backlog.
2. Derive the total backlog at the end of the interval from the release times. The additional pending blocks are those
   with the latest deadlines. This propagates the backlog between intervals without iterating over slots.
3. Rerun each interval from its actual initial backlog, which gives exactly the same schedule as a sequential pass.

Sources of equal weight have the same release times and deadlines, so they are scheduled round-robin. The state of
such a *group*, regardless of size, is one number: how many of its trailing members have a pending block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimtally.llm.frames import choose_shard_count

_TURN_COLUMNS = ("source", "block", "release", "deadline", "slot")
_SLOTS_PER_BATCH = 50_000
# Limit the state collected to the driver: one count per group and interval. More slots or groups mean longer intervals.
_MAX_INTERVALS = 1_024
_MAX_CARRIED = 10_000_000


class PfairScheduler:
    """Schedules groups of sources with weights proportional to the positive integer ``shares``.

    ``members`` is the number of sources in each group (one by default), and each of them has the group's share.
    Sources are indexed from 0 in group order.
    """

    def __init__(self, shares: Sequence[int], members: Sequence[int] | None = None):
        self._shares = shares
        self._members = members or [1] * len(shares)
        self._total = sum(share * count for share, count in zip(shares, self._members))

    def _release(self, group: int, turn: int) -> int:
        return turn // self._members[group] * self._total // self._shares[group]

    def _deadline(self, group: int, turn: int) -> int:
        return -(
            -(turn // self._members[group] + 1) * self._total // self._shares[group]
        )

    def _released_before(self, slot: int) -> list[int]:
        return [
            -(-share * slot // self._total) * count
            for share, count in zip(self._shares, self._members)
        ]

    def _group_turns(
        self, slots: range, backlog: Sequence[int] = ()
    ) -> Iterator[tuple[int, ...]]:
        next_turns = self._released_before(slots.start)
        for group, count in enumerate(backlog):
            next_turns[group] -= count
        release_queue = sorted(
            (self._release(group, turn), group, turn)
            for group, turn in enumerate(next_turns)
        )
        ready_queue: list[tuple[int, ...]] = []
        for slot in slots:
            while release_queue and release_queue[0][0] <= slot:
                release, group, turn = heapq.heappop(release_queue)
                heapq.heappush(
                    ready_queue, (self._deadline(group, turn), group, turn, release)
                )
            if ready_queue:
                deadline, group, turn, release = heapq.heappop(ready_queue)
                heapq.heappush(
                    release_queue, (self._release(group, turn + 1), group, turn + 1)
                )
                yield group, turn, release, deadline, slot

    def turns(
        self, slots: range, backlog: Sequence[int] = ()
    ) -> Iterator[tuple[int, ...]]:
        """Yield (source, block, release, deadline, slot) for each turn. Deadline ties go to the lower source index."""
        source_offsets = list(accumulate(self._members, initial=0))
        for group, turn, release, deadline, slot in self._group_turns(slots, backlog):
            block, member = divmod(turn, self._members[group])
            yield source_offsets[group] + member, block, release, deadline, slot

    def left_over(self, slots: range) -> list[int]:
        """Count each group's sources with a pending block after ``slots``, assuming no initial backlog."""
        scheduled = self._released_before(slots.start)
        for group, turn, *_ in self._group_turns(slots):
            scheduled[group] = turn + 1
        return [
            n_released - n_scheduled
            for n_released, n_scheduled in zip(
                self._released_before(slots.stop), scheduled
            )
        ]

    def waiting_after(
        self, slots: range, backlog: Sequence[int], min_backlog: Sequence[int]
    ) -> list[int]:
        """Count each group's sources with a pending block after ``slots``, given the initial ``backlog``.

        ``min_backlog`` is the result of ``left_over`` for the same slots.
        """
        released_at_start = self._released_before(slots.start)
        released_at_end = self._released_before(slots.stop)
        backlog = backlog or [0] * len(released_at_end)
        result = list(min_backlog)
        deadlines = sorted(
            (self._deadline(group, count - 1), group)
            for group, count in enumerate(released_at_end)
        )
        n_remaining = sum(released_at_end) - slots.stop - sum(min_backlog)
        for _, group in reversed(deadlines):
            n_active = (
                self._members[group]
                if released_at_end[group] > released_at_start[group]
                else backlog[group]
            )
            n_deferred = min(n_active - min_backlog[group], n_remaining)
            result[group] += n_deferred
            n_remaining -= n_deferred
        return result

    def table(self, spark: SparkSession, n_slots: int) -> DataFrame:
        """Return the ``source``, ``block``, ``release``, ``deadline`` and ``slot`` of the first ``n_slots`` turns."""
        max_intervals = min(
            _MAX_INTERVALS, _MAX_CARRIED // max(len(self._shares), 1), n_slots
        )
        n_intervals = min(
            choose_shard_count(spark, n_slots, _SLOTS_PER_BATCH), max(max_intervals, 1)
        )

        def get_interval(index: int) -> range:
            return range(
                n_slots * index // n_intervals, n_slots * (index + 1) // n_intervals
            )

        def compute_min_backlogs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                min_backlogs = [
                    self.left_over(get_interval(index))
                    for index in batch["id"].to_pylist()
                ]
                yield batch.append_column(
                    "sources", pa.array(min_backlogs, pa.list_(pa.int64()))
                )

        def schedule_intervals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for initial_state in (
                row for batch in batches for row in batch.to_pylist()
            ):
                turns = self.turns(
                    get_interval(initial_state["id"]), initial_state["sources"]
                )
                while chunk := list(islice(turns, _SLOTS_PER_BATCH)):
                    yield pa.record_batch(
                        [pa.array(column, pa.int64()) for column in zip(*chunk)],
                        names=_TURN_COLUMNS,
                    )

        first_pass = (
            spark.range(n_intervals)
            .mapInArrow(compute_min_backlogs, "id long, sources array<long>")
            .toArrow()
            .sort_by("id")
        )
        backlog, initial_backlogs = [], []
        for index, min_backlog in enumerate(first_pass["sources"]):
            initial_backlogs.append(pa.array([backlog], pa.list_(pa.int64())))
            backlog = self.waiting_after(
                get_interval(index), backlog, min_backlog.as_py()
            )
        intervals = spark.createDataFrame(
            pa.table(
                {"id": first_pass["id"], "sources": pa.concat_arrays(initial_backlogs)}
            )
        )
        partitioned = intervals.repartition(spark.sparkContext.defaultParallelism)
        return partitioned.mapInArrow(
            schedule_intervals, ", ".join(f"{name} long" for name in _TURN_COLUMNS)
        )
