"""Word shingles as hashed integer sets, and the signatures that near-equal
sets are certain to share. Plain numpy over one text at a time."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WORDS = 5
#: Buckets of the shingle frequency sketch; a power of two.
SLOTS = 1 << 22

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
#: Sets of fewer shingles than this are indexed by single shingles alone.
_SMALL = 32


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _FINAL
    return h ^ (h >> _SHIFT)


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """One 64-bit hash for each run of ``words`` words, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words gives one hash for its whole sequence; no words, no hash.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not parts:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(h))
    n = len(h) - width + 1
    out = np.full(n, np.uint64(width))
    for i in range(width):
        out = out * _MIX + h[i : i + n]
    return _scramble(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return distinct(shingle_hashes(text, words))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets have a Jaccard similarity of 0.8 or more."""
    if not len(a) or not len(b):
        return False
    union = len(distinct(np.concatenate((a, b))))
    return 100 * (len(a) + len(b) - union) >= 80 * union


def slots(hashes: np.ndarray) -> np.ndarray:
    """The frequency-sketch bucket of each hash."""
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _levels(n: int) -> list[int]:
    """Size classes of a set of n shingles. Class l holds sizes from 2**l to
    2.5 * 2**l, so two sets whose sizes differ by a quarter at most share one."""
    top = n.bit_length() - 1
    return [top] if 4 * n > 5 * (1 << top) or 1 << top <= _SMALL else [top - 1, top]


def signatures(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of a shingle set: any two sets with a Jaccard similarity of
    0.8 or more have one in common.

    Shingles are ordered with the rare ones first, each class by hash. At most
    a fifth of a set can be missing from its partner, so a prefix with one
    more shingle than that must hold a shared one. Rare shingles are indexed
    singly. A frequent one would lead to every text that holds it, so these
    are dealt into small subclasses and indexed as pairs; as one shared
    shingle in a subclass no longer shows, the prefix is extended until it
    has enough shingles beyond the first of each subclass.
    """
    n = len(tokens)
    if not n:
        return tokens
    need = n // 5 + 1
    hot = frequent[slots(tokens)]
    rare = tokens[~hot][:need]
    if len(rare) == need:
        return rare
    hot, need, out = tokens[hot], need - len(rare), [rare]
    for level in _levels(n):
        if 1 << level <= _SMALL:
            out.append(hot[:need])
            continue
        kind = (_scramble(hot ^ _MIX) % np.uint64((1 << level) // 8)).astype(np.int64)
        fresh = np.zeros(len(hot), np.int64)
        fresh[np.unique(kind, return_index=True)[1]] = 1
        end = int(np.searchsorted(np.arange(1, len(hot) + 1) - np.cumsum(fresh), need)) + 1
        order = np.argsort(kind[:end], kind="stable")
        kind, part, gap = kind[:end][order], hot[:end][order], 1
        while (same := kind[gap:] == kind[:-gap]).any():
            out.append(_scramble(part[gap:][same] * _MIX + part[:-gap][same] + np.uint64(level)))
            gap += 1
    return distinct(np.concatenate(out))


def parity(tokens: np.ndarray) -> bytes:
    """A bit for each of at least as many buckets as there are shingles:
    whether the bucket holds an odd number of them."""
    bits = max(64, 1 << len(tokens).bit_length())
    return np.packbits(np.bincount((tokens >> np.uint64(22)).astype(np.int64) & (bits - 1), minlength=bits) & 1).tobytes()


def short_parity(tokens: np.ndarray, bits: int = 9) -> np.ndarray:
    """The same over ``2**bits`` buckets, as whole numbers of 64 each."""
    buckets = (tokens >> np.uint64(64 - bits)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=1 << bits) & 1).view(np.int64)


def may_be_similar(n: int, a: bytes, m: int, b: bytes) -> bool:
    """False only if sets of n and m shingles with these parities cannot have
    a Jaccard similarity of 0.8: buckets of different parity bound the number
    of shingles in which the sets differ from below."""
    if 5 * min(n, m) < 4 * max(n, m):
        return False
    a, b = (np.frombuffer(x, np.uint8) for x in (a, b))
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return 9 * int(np.bitwise_count(a ^ b).sum()) <= n + m
