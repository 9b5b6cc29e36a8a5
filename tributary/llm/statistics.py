"""Surface statistics of whole texts, one row per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tributary.llm.words import WHITE_SPACE, find_words, mix, text_slices, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_letters", "n_upper", "n_marks")


def _table(chars: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars)] = True
    return found


_SYMBOLS, _MARKS = _table(SYMBOLS), _table(b"!?.,;:")
_LETTERS = _table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(0xC3, 0xF5)))
_UPPER = _table(bytes(range(65, 91)))
_STARTS = np.ones(256, bool)
_STARTS[0x80:0xC0] = False
"""Bytes that begin a code point."""


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text of an Arrow column; a null counts as empty."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in COUNTS}
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets)

        def per_row(flags: np.ndarray) -> np.ndarray:
            total = np.zeros(len(flags) + 1, np.int64)
            np.cumsum(flags, out=total[1:])
            return total[offsets[1:]] - total[offsets[:-1]]

        parts["n_words"].append(words.counts)
        parts["word_chars"].append(per_row(_STARTS[data] & ~WHITE_SPACE[data]))
        for name, chars in (("n_symbols", _SYMBOLS), ("n_letters", _LETTERS), ("n_upper", _UPPER),
                            ("n_marks", _MARKS)):
            parts[name].append(per_row(chars[data]))
        parts["n_repeat_words"].append(_repeated_words(words))
        lines, repeated = _repeated_lines(data, offsets)
        parts["n_lines"].append(lines)
        parts["n_dup_lines"].append(repeated)
    return {name: np.concatenate(p) if p else np.zeros(0, np.int64) for name, p in parts.items()}


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose hash occurs again in their row, and all of these but one of each hash."""
    keys = hashes ^ mix(rows + 1)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    several = np.flatnonzero(np.isin(keys, twice))
    _, first = np.unique(keys[several], return_index=True)
    return several, np.delete(several, first)


def _repeated_words(words) -> np.ndarray:
    """Per row, the words in some window of five that the row holds twice or more."""
    hashes, at = windows(words, REPEAT_WORDS)
    several, _ = _repeats(words.rows[at], hashes)
    inside = np.zeros(len(words.starts), bool)
    for k in range(REPEAT_WORDS):
        inside[at[several] + k] = True
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.cumsum(inside, out=covered[1:])
    return covered[words.bounds[1:]] - covered[words.bounds[:-1]]


_LINE_END = _table(b"\n")


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, its lines with a word, and those of them equal to an earlier one."""
    lines = find_words(data, offsets, blank=_LINE_END)
    word_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~WHITE_SPACE[data], out=word_bytes[1:])
    full = word_bytes[lines.ends] > word_bytes[lines.starts]
    rows, hashes = lines.rows[full], lines.hashes()[full]
    _, later = _repeats(rows, hashes)
    n = len(offsets) - 1
    return np.bincount(rows, minlength=n), np.bincount(rows[later], minlength=n)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the ``COUNTS`` of that text as longs."""
    keep = [f for f in docs.schema.fields if f.name != text and f.name not in COUNTS]
    schema = T.StructType(keep + [T.StructField(name, T.LongType()) for name in COUNTS])
    names = [f.name for f in keep]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count_texts(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in names] + [pa.array(found[name], pa.int64()) for name in COUNTS],
                names + list(COUNTS))

    return docs.select(*names, text).mapInArrow(count, schema)
