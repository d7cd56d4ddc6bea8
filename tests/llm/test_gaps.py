import numpy as np
import pytest

from enrichflow.llm import gaps


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [0, 1, 255, 256, 2 ** 48 - 1]])
def test_packed_values_come_back(values):
    values = np.array(values, np.uint64)
    assert gaps.unpack(gaps.pack(values, 6), 6).tolist() == values.tolist()
