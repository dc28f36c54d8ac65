"""Work on each distinct word of a batch of texts once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array, at_blanks: bool = False) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Where each text's words begin, the number of each word in the list of distinct ones, and that list.

    Words are parted by ASCII white space, or by single blanks only, in which case there may be empty words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    parts = pc.split_pattern(texts, " ") if at_blanks else pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return ends, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def sums_by_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[at[1:]] - sums[at[:-1]]
