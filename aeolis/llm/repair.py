"""Re-Pair grammar compression of arrays of token ids."""

from __future__ import annotations

import numpy as np

_BITS = 18


def _frequent_pairs(seq: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of neighbours with ``least`` places or more, where they stand, and which of them stands there.

    Pairs are counted in hashed buckets first, and exactly where a bucket holds enough.
    """
    pairs = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
    bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int32)
    at = np.flatnonzero((np.bincount(bucket, minlength=1 << _BITS) >= least)[bucket])
    found, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
    frequent = counts >= least
    number = np.where(frequent, np.cumsum(frequent) - 1, -1)
    which = number[which]
    return found[frequent], at[which >= 0], which[which >= 0]


def compress(ids: np.ndarray, least: int = 8) -> tuple[int, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols, until no pair has ``least`` places.

    Returns the first new symbol, the rules (a pair for each new symbol, which may
    hold earlier ones) and the remaining sequence. Of overlapping pairs the left one
    is replaced.
    """
    seq = ids.astype(np.uint32)
    first = int(seq.max()) + 1 if len(seq) else 0
    rules: list[np.ndarray] = []
    made = 0
    while len(seq) > 1:
        chosen, at, which = _frequent_pairs(seq, least)
        if not len(chosen):
            break
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        left = (np.arange(len(at)) - run) % 2 == 0
        at, which = at[left], which[left]
        seq[at] = first + made + which
        kept = np.ones(len(seq), bool)
        kept[at + 1] = False
        seq = seq[kept]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        made += len(chosen)
    return first, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), seq


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """Number of ids that each new symbol stands for."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        sides = [np.where(side < first, 1, lengths[np.maximum(side.astype(np.int64) - first, 0)]) for side in rules.T]
        longer = sides[0] + sides[1] if len(rules) else lengths
        if (longer == lengths).all():
            return lengths
        lengths = longer


def pack(seq: np.ndarray, symbols: int) -> tuple[int, bytes]:
    """Bytes that a symbol below ``symbols`` takes, and the packed sequence; of three bytes, the highest stand at the end."""
    if symbols <= 1 << 16:
        return 2, seq.astype("<u2").tobytes()
    if symbols <= 1 << 24:
        return 3, (seq & 0xFFFF).astype("<u2").tobytes() + (seq >> 16).astype(np.uint8).tobytes()
    return 4, seq.astype("<u4").tobytes()


def unpack(width: int, packed: bytes) -> np.ndarray:
    """The sequence that ``pack`` made into bytes."""
    if width != 3:
        return np.frombuffer(packed, f"<u{width}")
    n = len(packed) // 3
    return np.frombuffer(packed, "<u2", n) | np.frombuffer(packed, np.uint8, n, 2 * n).astype(np.uint32) << 16


def expand(first: int, rules: np.ndarray, seq: np.ndarray) -> np.ndarray:
    """The ids that ``seq`` stands for."""
    seq = seq.astype(np.uint32)
    while (new := seq >= first).any() and len(rules):
        sides = rules[seq[new] - first]
        place = np.cumsum(new + 1) - (new + 1)
        out = np.empty(len(seq) + int(new.sum()), np.uint32)
        out[place] = seq
        out[place[new]], out[place[new] + 1] = sides[:, 0], sides[:, 1]
        seq = out
    return seq


def expand_range(first: int, rules: np.ndarray, lengths: np.ndarray, seq: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the expansion, expanding only the symbols that cover them."""
    seq = seq.astype(np.int64)
    each = np.ones(len(seq), np.int64)
    each[seq >= first] = lengths[seq[seq >= first] - first]
    ends = np.cumsum(each)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = ends[a - 1] if a else 0
    return expand(first, rules, seq[a:b])[start - before:stop - before]
