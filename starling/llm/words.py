"""Words of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

# For each byte of a UTF-8 text: itself, its lower case, or a space where no word can be.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_words(texts: pa.Array) -> pa.LargeListArray:
    """The words of each text, in order; null and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    plain = pa.LargeStringArray.from_buffers(
        len(texts), offsets, pa.py_buffer((data.to_pybytes() if data else b"").translate(WORD_BYTES)), offset=texts.offset)
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain)).cast(pa.large_list(pa.large_string()))
    # a text without words is split into one empty string
    found = pc.not_equal(words.flatten(), "")
    if pc.all(found).as_py() is not False:
        return words
    ends = pc.cumulative_sum(found.cast(pa.int64()))
    starts = pa.concat_arrays([pa.array([0], pa.int64()), ends.cast(pa.int64())])
    offsets = pc.subtract(words.offsets, words.offsets[0])
    return pa.LargeListArray.from_arrays(starts.take(offsets), words.flatten().filter(found))
