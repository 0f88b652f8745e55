"""Text columns are worked on in slices that need little memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from keyledger.llm import languages as lg
from keyledger.llm import near_duplicates as nd
from keyledger.llm.word_hashes import SLICE_BYTES, split_rows


@pytest.fixture(scope="module")
def column():
    """Texts of random letters, made up for this test."""
    letters = np.random.default_rng(1).choice(list("abcdefgh "), (2000, 1000))
    return pa.array(["".join(row) for row in letters])


def _peak_mb(work) -> float:
    work()  # fills the tables that all later calls share
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_a_slice_of_text_takes_little_memory(column):
    lo, hi = next(split_rows(column, SLICE_BYTES))
    codes = np.unique(lg.letter_grams(column.to_pylist())[0])
    model = lg.LanguageModel(list("abcdefgh"), [], lg.SortedTable(codes, np.ones((len(codes), 8))), np.ones((8, 3)))
    assert _peak_mb(lambda: model.entropies(column[lo:hi].to_pylist())) < 80
    assert _peak_mb(lambda: nd.bag_signatures(*nd.shingles(column, lo, hi, 5), hi - lo, 125)) < 35
