import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mercata.llm import suffixes


@pytest.mark.parametrize("few_uses", [0, 4, 1_000_000])  # scans alone, both ways, direct sorting alone
@settings(max_examples=150, deadline=None)
@given(part=st.lists(st.integers(1, 200) | st.integers(1, 2), max_size=80), copies=st.integers(1, 4))
def test_suffixes_are_in_order(few_uses, part, copies):
    text = part * copies + [0]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "FEW_USES", few_uses)
        order = suffixes.suffix_array(np.array(text, np.uint16))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = suffixes.common_prefixes(np.array(text, np.uint8), order)
    for before, after in zip(order, order[1:]):
        length = next(n for n in range(len(text)) if text[before + n] != text[after + n])
        assert shared[after] == length
