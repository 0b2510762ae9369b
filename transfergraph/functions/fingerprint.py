"""Stable 64-bit fingerprints and namespaced party ids.

A party id must be reproducible from the party's own key, on any executor and in
any later run, with no lookup table and no shuffle.  The fingerprint of a text
``s`` is two 32-bit MurmurHash3 values over the UTF-16 code units of ``s``: the
high half hashes ``s`` and the low half hashes ``s`` with its code units in
reverse order.  The per-block recipe is the standard Murmur3 x86 32-bit one,
with each block made of two code units (first unit in the high 16 bits), the
length in code units mixed in by the finaliser, and the seed below.

Spark's built-in ``hash`` hashes UTF-8 bytes with another block layout, so it
cannot produce these ids.  The hash runs as an Arrow-batched pandas UDF whose
numpy kernel mixes one block of every string in the batch per step; measured on
the intrabank feed it is several times faster than the same recipe written as
a Spark higher-order-function expression, which runs interpreted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Murmur3 x86-32 constants and the fingerprint seed.
SEED = 0xF7CA7FD2
C1 = 0xCC9E2D51
C2 = 0x1B873593
BLOCK_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35

# Every party id lives in one namespace, whatever channel the row came from.
PARTY_NAMESPACE = "Intrabank"

_U32 = np.uint32


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << _U32(r)) | (x >> _U32(32 - r))


def _scramble(k: np.ndarray) -> np.ndarray:
    return _rotl(k * _U32(C1), 15) * _U32(C2)


def _murmur_units(units: np.ndarray, starts: np.ndarray, lengths: np.ndarray, reverse: bool) -> np.ndarray:
    """Murmur3 of many code-unit strings at once.

    ``units`` holds all strings back to back; string ``i`` is
    ``units[starts[i]:starts[i] + lengths[i]]``.  Strings are visited longest
    first, so step ``j`` mixes block ``j`` of a prefix of the sorted strings and
    the total work is the total number of blocks.
    """
    n = len(lengths)
    nblocks = lengths // 2
    order = np.argsort(-nblocks, kind="stable")
    nb = nblocks[order]
    st = starts[order]
    ln = lengths[order]
    h = np.full(n, SEED, dtype=_U32)
    active = n
    for j in range(int(nb[0]) if n else 0):
        while active and nb[active - 1] <= j:
            active -= 1
        s = st[:active]
        if reverse:
            p = s + ln[:active] - 1 - 2 * j
            block = (units[p] << _U32(16)) | units[p - 1]
        else:
            p = s + 2 * j
            block = (units[p] << _U32(16)) | units[p + 1]
        x = h[:active] ^ _scramble(block)
        h[:active] = _rotl(x, 13) * _U32(5) + _U32(BLOCK_ADD)
    odd = (ln % 2) == 1
    if odd.any():
        last = st[odd] if reverse else st[odd] + ln[odd] - 1
        h[odd] ^= _scramble(units[last])
    h ^= ln.astype(_U32)
    h ^= h >> _U32(16)
    h *= _U32(FMIX1)
    h ^= h >> _U32(13)
    h *= _U32(FMIX2)
    h ^= h >> _U32(16)
    out = np.empty(n, dtype=_U32)
    out[order] = h
    return out


def fingerprint_array(values) -> np.ndarray:
    """Fingerprints of a sequence of texts as ``int64``; null and empty give 0."""
    texts = [v if isinstance(v, str) else "" for v in values]
    units = np.frombuffer("".join(texts).encode("utf-16-be"), dtype=">u2").astype(_U32)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    if lengths.sum() != len(units):  # some characters take two code units
        lengths = np.fromiter((len(t.encode("utf-16-be")) >> 1 for t in texts), dtype=np.int64, count=len(texts))
    starts = np.zeros(len(texts), dtype=np.int64)
    if len(texts) > 1:
        np.cumsum(lengths[:-1], out=starts[1:])
    with np.errstate(over="ignore"):
        high = _murmur_units(units, starts, lengths, reverse=False).astype(np.uint64)
        low = _murmur_units(units, starts, lengths, reverse=True).astype(np.uint64)
    fp = ((high << np.uint64(32)) | low).view(np.int64)
    fp[lengths == 0] = 0
    return fp


@F.pandas_udf(T.LongType())
def _fingerprint_udf(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprint_array(texts.to_numpy(dtype=object)), index=texts.index)


@F.pandas_udf(T.LongType())
def _party_id_udf(keys: pd.Series) -> pd.Series:
    texts = [PARTY_NAMESPACE + key if key else None for key in keys.to_numpy(dtype=object)]
    return pd.Series(fingerprint_array(texts), index=keys.index)


# Spark copies a deterministic function into every filter on its result, and so would hash each
# party of an edge twice.  Ids are stable all the same; this mark only keeps the function in one place.
_party_id_udf = _party_id_udf.asNondeterministic()


def fingerprint(text: Column | str) -> Column:
    """Column of 64-bit fingerprints of a string column (0 for null or empty)."""
    t = F.col(text) if isinstance(text, str) else text
    return _fingerprint_udf(t)


def party_id(key: Column | str) -> Column:
    """Party id of a key: fingerprint of namespace + key, or 0 for a null or empty key.

    Numbers enter as their decimal text, so account 1001, tax number ``"1001"``
    and the name ``"1001"`` are one party.
    """
    k = F.col(key) if isinstance(key, str) else key
    return _party_id_udf(k.cast("string"))
