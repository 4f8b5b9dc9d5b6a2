"""Task-local arrays and a priority queue that spill to disk when they exceed a memory limit.

Like Spark's own spill files, these are stored in the executor's local directory and scoped to one
task attempt. They are anonymous, so they are cleaned up with it, and a failed task is simply retried.
"""

from __future__ import annotations

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import IO

import numpy as np

from tallyhouse.llm.arrays import run_bounds


def _create_spill_file() -> IO[bytes]:
    local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return tempfile.TemporaryFile(dir=local_dir or None)


@dataclass(frozen=True)
class Workspace:
    """Task limits: process `block` values at a time, and spill any array or queue over `memory` bytes."""

    block: int = 1 << 17
    memory: int = 32 << 20

    def slices(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def zeros(self, length: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.memory:
            return np.zeros(length, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def gather(
        self, blocks: Iterable[np.ndarray], dtype: np.typing.DTypeLike
    ) -> np.ndarray:
        buffer = SpillableArray(self, dtype)
        for values in blocks:
            buffer.append(values)
        return buffer.values()


class SpillableArray:
    """An append-only array that spills to disk when it exceeds the memory limit."""

    def __init__(self, workspace: Workspace, dtype: np.typing.DTypeLike):
        self._space = workspace
        self._room = np.empty(0, dtype)
        self._length = 0

    def append(self, values: np.ndarray) -> None:
        end = self._length + len(values)
        if end > len(self._room):
            existing, self._room = self.values(), self._space.zeros(
                end + end // 2, self._room.dtype
            )
            self._room[: self._length] = existing
        self._room[self._length : end] = values
        self._length = end

    def values(self) -> np.ndarray:
        return self._room[: self._length]


class PriorityQueue:
    """A min-priority queue of 64-bit items that are pushed and popped in blocks.

    Items with equal priority are popped in FIFO order. When the queue exceeds the memory limit,
    all in-memory items are appended to a spill file and read back as they are popped.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._priorities: list[int] = []
        self._runs: dict[int, deque[np.ndarray | range]] = {}
        self._held = 0
        self._file: IO[bytes] | None = None

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Push at most one block of items. Fastest when equal priorities are contiguous."""
        bounds = run_bounds(priorities)
        for priority, run in zip(
            priorities[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if priority not in self._runs:
                self._runs[priority] = deque()
                heapq.heappush(self._priorities, priority)
            self._runs[priority].append(items[slice(*run)].copy())
        self._held += items.nbytes
        if self._held > self._space.memory:
            self._spill()

    def pop(self) -> np.ndarray:
        """Pop the oldest items with the lowest priority, or all of them if they fit in one block."""
        runs = self._runs[self._priorities[0]]
        popped_runs = []
        capacity = self._space.block
        while runs and len(runs[0]) <= capacity:
            capacity -= len(runs[0])
            popped_runs.append(self._load(runs.popleft()))
        if not runs:
            del self._runs[heapq.heappop(self._priorities)]
        return np.concatenate(popped_runs)

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        end = self._file.seek(0, os.SEEK_END) // 8
        for runs in self._runs.values():
            in_memory_runs = []
            while runs and not isinstance(runs[-1], range):
                in_memory_runs.append(runs.pop())
            for run in reversed(in_memory_runs):
                self._file.write(run.data)
                is_contiguous = runs and runs[-1].stop == end
                can_merge = (
                    is_contiguous and len(runs[-1]) + len(run) <= self._space.block
                )
                runs.append(
                    range(runs.pop().start if can_merge else end, end + len(run))
                )
                end += len(run)
        self._held = 0

    def _load(self, run: np.ndarray | range) -> np.ndarray:
        if isinstance(run, range):
            self._file.seek(8 * run.start)
            return np.frombuffer(self._file.read(8 * len(run)), np.int64)
        self._held -= run.nbytes
        return run
