"""Sampled positions of a text, and suffix order induced from them."""

from __future__ import annotations

import numpy as np

# Bytes of the passage at a sampled position that names it. A hashed order replaces the byte
# order, so that the sampled positions are some 60 bytes apart, not three.
GRAM = 64
PLACE_BITS = 24
LONGEST = 1 << 23


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= (b + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position, by doubling."""
    hashes = np.empty(len(data) - 7, "<u8")
    for shift in range(8):
        words = data[shift : shift + (len(data) - shift) // 8 * 8].view("<u8")
        hashes[shift::8] = words
    size = 8
    while size < GRAM:
        hashes = _mix(hashes[:-size], hashes[size:])
        size *= 2
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def smallest_positions(text: bytes, width: int) -> tuple[np.ndarray, ...]:
    """The leftmost smallest position of every ``width``-byte string of ``text``.

    Returns one entry per position found: its gram's hash, the position, the first string that it
    is smallest in, and how many follow on from that one. Equal strings have the same smallest
    position and hash, wherever they start, so only strings that share both can be equal.
    """
    found = []
    for base in range(0, len(text) - width + 1, LONGEST):
        hashes = _gram_hashes(np.frombuffer(text, np.uint8)[base : base + LONGEST + width - 1])
        place = np.arange(len(hashes), dtype=np.uint64)
        mask = np.uint64((1 << PLACE_BITS) - 1)
        least = (_sliding_min((hashes & ~mask) | place, width - GRAM + 1) & mask).astype(np.int64)
        first = np.flatnonzero(np.diff(least, prepend=-1))
        count = np.diff(first, append=len(least))
        at = least[first]
        found.append((hashes[at].view(np.int64), at + base, first + base, count))
    if not found:
        return tuple(np.zeros((4, 0), np.int64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def repeated_strings(passages: list[bytes], before: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """Which ``width``-byte strings of the passages stand in another passage too.

    Passage ``i`` has its sampled position after ``before[i]`` bytes and holds ``count[i]`` strings,
    one starting at each byte. The suffixes at the sampled positions are sorted, with the common
    prefixes of neighbours. The order of the suffixes one byte further left follows by one stable
    pass over the bytes in front of them, and their common prefixes are one longer than the least
    between them; so on to the first byte. A string is repeated where its suffix shares ``width``
    bytes with a neighbour. Returns a row of flags per passage, false beyond its strings.
    """
    flags = np.zeros((len(passages), width - GRAM + 1), bool)
    if len(passages) < 2:
        return flags
    right = count + width - 1 - before
    tails = np.array([p[b:] for p, b in zip(passages, before.tolist(), strict=True)], f"S{width}")
    order = np.argsort(tails, kind="stable")
    bytes_of = tails[order].view(np.uint8).reshape(len(order), width)
    differs = bytes_of[1:] != bytes_of[:-1]
    common = np.zeros(len(order), np.int64)
    common[1:] = np.where(differs.any(1), differs.argmax(1), width)
    common[1:] = np.minimum(common[1:], np.minimum(right[order[1:]], right[order[:-1]]))
    family = np.empty(len(order), np.int64)
    family[order] = np.cumsum(common < GRAM)
    joined = np.frombuffer(b"".join(passages), np.uint8)
    anchor = np.cumsum([0, *map(len, passages[:-1])]) + before
    for back in range(int(before.max()) + 1):
        if back:
            live = np.flatnonzero(before[order] >= back)
            ahead = order[live]
            bucket = family[ahead] * 256 + joined[anchor[ahead] - back]
            moved = np.argsort(bucket, kind="stable")
            shared = np.zeros(len(moved), np.int64)
            if len(moved) > 1:
                together = np.flatnonzero(np.diff(bucket[moved]) == 0)
                pairs = np.column_stack([live[moved[together]] + 1, live[moved[together + 1]] + 1]).ravel()
                if len(pairs):
                    shared[together + 1] = 1 + np.minimum.reduceat(np.append(common, 0), pairs)[::2]
            order, common = ahead[moved], shared
        long = common >= width
        repeated = order[long | np.append(long[1:], False)]
        at = before[repeated] - back
        inside = at < count[repeated]
        flags[repeated[inside], at[inside]] = True
    return flags
