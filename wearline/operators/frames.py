"""Statistics of sliding frames, at the same cost per row for any frame length.

A frame is the row and up to ``window - 1`` rows before it. Rows are cut into
stacks of ``window`` rows, and count, mean, squared deviation, minimum and
maximum are accumulated from each stack's start and towards its end. Every frame
is then the end of one stack merged with the start of the next, so each row
takes part in three merges. All stacks and columns are merged at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """A column of number arrays as a matrix; missing numbers are NaN. Many values of
    a row travel as one array, since Spark measures every column again for each row."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


class Moments(NamedTuple):
    """Merged statistics of values that are not missing; arrays of one shape."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray  # sum of squared deviations from the mean
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Each value on its own; NaN and infinities are missing."""
        valid = np.isfinite(values)
        return cls(
            valid.astype(float), np.where(valid, values, 0.0), np.zeros(values.shape),
            np.where(valid, values, np.inf), np.where(valid, values, -np.inf),
        )

    def merge(self, other: "Moments") -> "Moments":
        """Equal means stay as they are, so a constant stretch has no deviation."""
        count = self.count + other.count
        share = other.count / np.maximum(count, 1)
        apart = other.mean - self.mean
        return Moments(
            count, self.mean + apart * share, self.squares + other.squares + apart * apart * self.count * share,
            np.minimum(self.low, other.low), np.maximum(self.high, other.high),
        )

    def together(self, axis: int) -> "Moments":
        """All entries along ``axis`` merged into one."""
        count = self.count.sum(axis)
        mean = (self.mean * self.count).sum(axis) / np.maximum(count, 1)
        apart = self.mean - np.expand_dims(mean, axis)
        squares = (self.squares + self.count * apart * apart).sum(axis)
        return Moments(count, mean, squares, self.low.min(axis), self.high.max(axis))

    def at(self, index) -> "Moments":
        return Moments(*[part[index] for part in self])

    def put(self, index, other: "Moments") -> None:
        for part, new in zip(self, other):
            part[index] = new


def sliding_moments(values: np.ndarray, first: np.ndarray, window: int) -> Moments:
    """The moments of every row's frame. ``values`` has a row per reading, in
    order; ``first`` marks rows that start a series, where frames start anew."""
    rows = len(values)
    stacks = -(-rows // window)
    padded = np.full((stacks * window, values.shape[1]), np.nan)
    padded[:rows] = values
    single = Moments.of(padded.reshape(stacks, window, -1).swapaxes(0, 1))
    new = np.zeros(stacks * window, bool)
    new[:rows] = first
    new = new.reshape(stacks, window).T

    to_row, from_row = Moments(*map(np.copy, single)), Moments(*map(np.copy, single))
    for i in range(1, window):
        to_row.put(i, to_row.at(i - 1).merge(single.at(i)))
        to_row.put((i, new[i]), single.at((i, new[i])))
    for i in reversed(range(window - 1)):
        from_row.put(i, single.at(i).merge(from_row.at(i + 1)))

    at = np.arange(rows)
    begin = np.maximum(at - window + 1, np.maximum.accumulate(np.where(first, at, 0)))
    frames = to_row.at((at % window, at // window))
    across = begin // window < at // window
    begin = begin[across]
    frames.put(across, from_row.at((begin % window, begin // window)).merge(frames.at(across)))
    return frames
