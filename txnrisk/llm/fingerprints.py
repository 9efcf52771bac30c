"""Document fingerprints by locally consistent parsing.

The bytes of a text are grouped into phrases, the phrases into longer ones, and so on. Where a
phrase begins is decided by deterministic coin tossing, which looks at a few neighbours only, so
a passage gets the same phrases wherever it stands, except at its edges. A phrase's name is a hash
of what it consists of. The fingerprint samples the names of short and of long phrases: equal
texts have equal fingerprints, and the share of equal samples tells how much two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from txnrisk.llm.common import mixed

#: Text parsed at once; a byte takes about 60 bytes of memory meanwhile.
PARSED_BYTES = 2 << 20
#: Samples per level; each takes four hexadecimal digits.
SAMPLES = 32
#: Levels sampled: phrases of about 3 and 10 bytes.
LEVELS = (1, 2)

_POWERS = np.cumprod(np.full(1 << 10, 0x9E3779B97F4A7C15 | 1, np.uint64))


def _toss(left: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which neighbours differ, plus the own bit there: under 128.

    Where neighbours differ, their labels differ too.
    """
    differ = left ^ own
    lowest = differ & (~differ + np.uint64(1))
    place = np.where(differ == 0, 0, np.frexp(lowest.astype(np.float64))[1] - 1).astype(np.uint64)
    return ((place << np.uint64(1)) | ((own >> place) & np.uint64(1))).astype(np.uint8)


#: Labels of all pairs of small symbols.
_SMALL = _toss(np.repeat(np.arange(256, dtype=np.uint64), 256), np.tile(np.arange(256, dtype=np.uint64), 256))


def _neighbours(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The value to the left; a text's first symbol gets its own with the lowest bit turned."""
    left = np.empty_like(values)
    left[1:] = values[:-1]
    left[firsts] = values[firsts] ^ values.dtype.type(1)
    return left


def _small_toss(labels: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    left = _neighbours(labels, firsts)
    return _SMALL[(left.astype(np.uint16) << 8) | labels]


def parse(names: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: names of the phrases, and where each text's phrases begin.

    ``ends`` has the start of each text and the total length. A run of equal names is one symbol.
    """
    firsts = ends[:-1][ends[1:] > ends[:-1]]
    keep = _neighbours(names, firsts) != names
    kept = np.flatnonzero(keep)
    runs = np.diff(np.append(kept, len(names)))
    ends = np.concatenate([[0], np.cumsum(keep)])[ends]
    firsts = ends[:-1][ends[1:] > ends[:-1]]
    symbols = names[kept]

    labels = _small_toss(symbols, firsts) if names.dtype == np.uint8 else _toss(_neighbours(symbols, firsts), symbols)
    labels = _small_toss(_small_toss(labels, firsts), firsts)
    after = np.append(labels[1:], np.uint8(0))
    after[firsts[1:] - 1] = 0  # a text's last symbol has nothing after it
    begins = np.append(True, labels[1:] > labels[:-1]) & (labels >= after)
    begins[firsts] = True

    at = np.flatnonzero(begins)
    phrase = np.cumsum(begins) - 1
    place = np.arange(len(symbols)) - at[phrase]
    parts = mixed(symbols.astype(np.uint64) + runs.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    named = mixed(np.add.reduceat(parts * _POWERS[place % len(_POWERS)], at)) if len(at) else parts
    return named, np.concatenate([[0], np.cumsum(begins)])[ends]


def _sampled(names: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text and bucket the smallest of the names that fall there, as 1 to 65535; 0 if none does."""
    texts = len(ends) - 1
    text = np.repeat(np.arange(texts), np.diff(ends))
    least = np.full(texts * SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, text * SAMPLES + (names % np.uint64(SAMPLES)).astype(np.int64), names)
    value = (mixed(least) % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2")
    value[least == np.iinfo(np.uint64).max] = 0
    return value.reshape(texts, SAMPLES)


def fingerprints_of(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; null counts as empty."""
    coded = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
    offsets = np.frombuffer(coded.buffers()[1], np.int64)[coded.offset:coded.offset + len(coded) + 1]
    data = coded.buffers()[2]
    names = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    ends, out = offsets - offsets[0], []
    for level in range(1, max(LEVELS) + 1):
        if len(names):
            names, ends = parse(names, ends)
        if level in LEVELS:
            out.append(_sampled(names.astype(np.uint64), ends))
    return [row.tobytes().hex() for row in np.concatenate(out, axis=1)]


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a whole text, as hexadecimal digits."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PARSED_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return pa.array([f for a, b in zip(cuts, cuts[1:]) if b > a for f in fingerprints_of(texts.slice(a, b - a))],
                    pa.string())


@arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal samples among those that either fingerprint has; 1 if neither has any."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x.to_pylist())), ">u2").reshape(len(x), -1) for x in (left, right))
    either = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    return pa.array(np.where(either > 0, equal / np.maximum(either, 1), 1.0))
