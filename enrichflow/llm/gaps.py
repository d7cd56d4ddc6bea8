"""Sorted whole numbers as bytes that Spark's block compression shrinks well."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray, width: int) -> bytes:
    """The gaps between sorted values below 256 ** width: first all lowest bytes, then all second ones, and so on.

    Small gaps leave long runs of zeros in the higher bytes.
    """
    gaps = np.diff(values.astype("<u8"), prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    lanes = np.frombuffer(data, np.uint8).reshape(width, -1)
    gaps = np.zeros((lanes.shape[1], 8), np.uint8)
    gaps[:, :width] = lanes.T
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64)
