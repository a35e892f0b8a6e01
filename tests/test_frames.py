"""Sliding statistics against each frame taken by itself. Values are made up."""

from __future__ import annotations

import numpy as np
import pytest

from wearline.operators.frames import sliding_moments


@pytest.mark.parametrize("window", [1, 2, 5, 30, 100])
@pytest.mark.parametrize("rows", [1, 29, 60, 301])
def test_frames_equal_direct_statistics(window, rows):
    rng = np.random.default_rng(window * rows)
    values = np.round(rng.normal(500, 3, (rows, 3)), 1)
    values[:, 1] = 14.62  # constant
    values[rng.random((rows, 3)) < 0.2] = np.nan
    values[rng.random((rows, 3)) < 0.05] = np.inf
    first = rng.random(rows) < 0.04
    first[0] = True
    found = sliding_moments(values, first, window)
    start = 0
    for i in range(rows):
        start = i if first[i] else start
        for c in range(3):
            frame = values[max(start, i - window + 1) : i + 1, c]
            frame = frame[np.isfinite(frame)]
            assert found.count[i, c] == len(frame)
            if len(frame):
                assert found.mean[i, c] == pytest.approx(frame.mean(), rel=1e-12)
                assert found.squares[i, c] == pytest.approx(((frame - frame.mean()) ** 2).sum(), rel=1e-9, abs=1e-12)
                assert (found.low[i, c], found.high[i, c]) == (frame.min(), frame.max())
                if frame.min() == frame.max():
                    assert found.squares[i, c] == 0
