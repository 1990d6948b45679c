"""Quality of texts by compression: text that repeats itself compresses too well, noise hardly at all.

The ratio of plain to compressed bytes is taken over the whole text and over chunks of fixed size.
Both must lie in a band. The ratio of ordinary prose rises with its length, so each length has
limits of its own. Random letters or hex digits compress as well as short prose, but only by their
few kinds of bytes. In longer texts prose also repeats words and syllables, so its ratio must exceed
what the byte frequencies alone give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rangewise.llm.storage import with_key
from rangewise.llm.words import owners, slices, split_words, utf8, windows

#: For texts of up to so many bytes, the least and the greatest ratio.
BANDS = (
    (250, 0.0, 2.3), (500, 1.1, 2.5), (1_000, 1.25, 2.7), (2_000, 1.4, 2.9),
    (4_000, 1.45, 3.1), (8_000, 1.45, 3.3), (16_000, 1.45, 3.5), (float("inf"), 1.45, 3.8),
)
#: For texts of at least so many bytes, the least ratio as a multiple of what byte frequencies give.
#: Random letters and digits reach 0.98 up to 4,000 bytes and 1.00 beyond, English prose 1.05 at 3,000 and 1.28 at 16,000.
GAINS = ((16_000, 1.06), (8_000, 1.03), (4_000, 1.0), (3_000, 0.98))
CHUNK_BYTES = 2_000
#: The largest share of a text's chunks that may lie outside the band of their length.
BAD_CHUNKS = 0.5
LEVEL = 3
COUNTED_BYTES = 1 << 20  # at a time, as counting widens each byte to eight
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words

_COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
    "ratio": pa.float64(), "bad_chunks": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
}
_CONTINUES = np.array([c & 0xC0 == 0x80 for c in range(256)])  # UTF-8 bytes that don't begin a character


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int) -> bool:
    """Whether a text or chunk of ``size`` bytes has an ordinary ratio."""
    _, low, high = next(b for b in BANDS if size <= b[0])
    return low <= ratio <= high


def frequency_ratio(content: bytes) -> float:
    """The ratio of plain bytes to the least size of a code that knows only how often each byte occurs."""
    data = np.frombuffer(content, np.uint8)
    counts = sum(np.bincount(data[i : i + COUNTED_BYTES], minlength=256) for i in range(0, len(data), COUNTED_BYTES))
    share = counts[counts > 0] / len(data)
    return 8 / max(1e-9, -float(share @ np.log2(share)))


def is_noise(ratio: float, content: bytes) -> bool:
    """Whether a text of some length compresses hardly better than by its byte frequencies."""
    least = next((gain for size, gain in GAINS if len(content) >= size), None)
    return least is not None and ratio < least * frequency_ratio(content)


def _repeated(batch_words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a run of three words found more than once in that text."""
    runs, at = windows(batch_words, 3)
    owner = owners(batch_words.offsets)
    order = np.lexsort((runs, owner[at]))
    runs, text = runs[order], owner[at][order]
    same = (runs[1:] == runs[:-1]) & (text[1:] == text[:-1])
    found = at[order[np.append(same, False) | np.append(False, same)]] if len(runs) else at
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[found + i] = True
    return np.bincount(owner[covered], minlength=n_texts)


def measure_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, compression ratios and verdict of every whole text.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters
    of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one, ``n_repeat_words``
    words in runs of three that the text holds twice or more. ``base_failed`` marks texts of fewer
    than 50 words or with more than half of them repeated. ``kept`` texts pass that and have their
    ``ratio`` and at least half of their chunks in band, and are no noise. A null text counts as empty, with ratio 0.
    One row per input row; columns other than the key are left out.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)
        packed = lambda part: len(part) / len(compressor.compress(part)) if part else 0.0
        for batch in slices(batches, "text"):
            column = batch.column("text")
            words = split_words(column)
            data, text_at = utf8(column)
            n_words = np.diff(words.offsets)
            inside = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.offsets]
            tails = np.concatenate([[0], np.cumsum(_CONTINUES[data])])[text_at]
            repeated = _repeated(words, batch.num_rows)
            texts = [t or "" for t in column.to_pylist()]
            ratios, shares, kept = [], [], []
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
            for content, bad in zip(texts, failed.tolist()):
                content = content.encode()
                ratio = packed(content)
                chunks = [content[i : i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)]
                outside = sum(not in_band(packed(c), len(c)) for c in chunks) / max(1, len(chunks))
                ratios.append(ratio)
                shares.append(outside)
                kept.append(not bad and in_band(ratio, len(content)) and outside <= BAD_CHUNKS and not is_noise(ratio, content))
            values = (
                n_words, np.diff(inside) - np.diff(tails), [sum(map(t.count, SYMBOLS)) for t in texts],
                [duplicate_lines(t) for t in texts], repeated, ratios, shares, failed, kept,
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(v, k) for v, k in zip(values, _COLUMNS.values()))], names=["key", *_COLUMNS]
            )

    names = {pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean"}
    schema = ", ".join(f"{c} {names[k]}" for c, k in _COLUMNS.items())
    return rows.mapInArrow(run, with_key(rows, schema)).withColumnRenamed("key", key)
