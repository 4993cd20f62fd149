"""Re-Pair grammar compression of token ids, in numpy.

Frequent pairs of neighbouring symbols are replaced by new symbols, the nonterminals, as
long as that pays.  Each round replaces every pair that is more frequent than the pairs it
overlaps, so a few passes over the ids do what one pair at a time would do in thousands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BUCKET_BITS = 18
LEAST_USES = 4  # a rule costs its two symbols and its length


@dataclass
class Grammar:
    """``symbols`` below ``first_rule`` are ids; symbol ``first_rule + i`` stands for the pair ``rules[i]``.

    Both symbols of a rule are ids or earlier rules.  ``lengths[i]`` is the number of ids
    that rule ``i`` expands to.
    """

    symbols: np.ndarray
    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray


def _chosen(p: np.ndarray) -> np.ndarray:
    """Places whose priority is above both neighbours'; of equal neighbours every second.  ``p`` has an edge of -1."""
    rising = p[1:] > p[:-1]
    chosen = rising[:-1] & ~rising[1:]
    same = np.flatnonzero(p[1:] == p[:-1])
    same = same[p[same] >= 0]
    if len(same):
        begins = np.ones(len(same), dtype=bool)
        begins[1:] = same[1:] != same[:-1] + 1
        place = same - same[begins][np.cumsum(begins) - 1] + 1
        chosen[same] = (place % 2 == 0) & ~rising[1:][same]
    return np.flatnonzero(chosen)


def compress(ids: np.ndarray, least_gain: float = 0.01) -> Grammar:
    """The grammar of ``ids``; rounds end when one shortens the symbols by less than ``least_gain``."""
    symbols, size = ids.astype(np.uint32), 1 << BUCKET_BITS
    first = number = int(symbols.max(initial=0)) + 1
    every, pairs = np.arange(size, dtype=np.int32), [np.empty(0, dtype=np.uint64)]
    before = 2 * len(symbols)
    while len(symbols) > 1 and before - len(symbols) >= least_gain * before:
        before = len(symbols)
        # Pairs are counted by a hash, another one each round, so that pairs which meet in a bucket part in the next.
        hashes = symbols[:-1] * np.uint32(0x9E3779B1 + 0x2468ACE * len(pairs) & 0xFFFFFFFF | 1)
        hashes += symbols[1:]
        hashes *= np.uint32(0x85EBCA6B)
        bucket = (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
        count = np.bincount(bucket, minlength=size)
        priority = np.minimum(count, (1 << 31 - BUCKET_BITS) - 1).astype(np.int32) << BUCKET_BITS | every
        priority[count < LEAST_USES] = -1
        p = np.full(len(symbols) + 1, -1, dtype=np.int32)
        priority.take(bucket, out=p[1:-1], mode="clip")
        at = _chosen(p)
        bucket, pair = bucket[at], symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        owner = np.zeros(size, dtype=np.uint64)
        owner[bucket] = pair
        own = np.flatnonzero(owner[bucket] == pair)
        at, bucket = at[own], bucket[own]
        new = np.flatnonzero(np.bincount(bucket, minlength=size) >= LEAST_USES)
        symbol_of = np.zeros(size, dtype=np.uint32)
        symbol_of[new] = number + np.arange(len(new))
        number += len(new)
        pairs.append(owner[new])
        put = symbol_of[bucket]
        used = np.flatnonzero(put)
        symbols[at[used]] = put[used]
        left = np.ones(len(symbols), dtype=bool)
        left[at[used] + 1] = False
        symbols = symbols[left]
    rules = np.concatenate(pairs)
    rules = np.stack([rules >> np.uint64(32), rules & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
    lengths, done = np.ones(first + len(rules), dtype=np.uint32), first
    for found in pairs:  # a round's rules use only symbols of the rounds before
        lengths[done : done + len(found)] = lengths[rules[done - first : done - first + len(found)]].sum(axis=1)
        done += len(found)
    return Grammar(symbols, first, rules, lengths[first:])


def _expanded(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The ids of a few symbols: rules are replaced by their pairs until none is left."""
    while len(inner := np.flatnonzero(symbols >= grammar.first_rule)):
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[inner] = 2
        ends = np.cumsum(sizes)
        pairs = grammar.rules[symbols[inner] - grammar.first_rule]
        symbols = np.repeat(symbols, sizes)
        symbols[ends[inner] - 2], symbols[ends[inner] - 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def expand(grammar: Grammar) -> np.ndarray:
    """All ids of a grammar; each rule is expanded once."""
    texts = np.concatenate([np.arange(grammar.first_rule, dtype=np.uint32), _expanded(np.arange(len(grammar.rules), dtype=np.uint32) + np.uint32(grammar.first_rule), grammar)])
    ends = np.cumsum(np.concatenate([[0], np.ones(grammar.first_rule, dtype=np.int64), grammar.lengths.astype(np.int64)])) * 4
    known = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(texts)])
    found = known.take(pa.array(grammar.symbols)).buffers()[2]
    return np.frombuffer(found or b"", dtype="<u4")


def expand_between(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, expanding only the symbols that cover them."""
    inner = grammar.symbols >= grammar.first_rule
    sizes = np.ones(len(grammar.symbols), dtype=np.int64)
    sizes[inner] = grammar.lengths[grammar.symbols[inner] - grammar.first_rule]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = start - int(ends[low - 1] if low else 0)
    return _expanded(grammar.symbols[low:high], grammar)[skipped : skipped + stop - start]
