"""Byte-pair merging of many short symbol sequences at once, on ragged numpy arrays.

Sequences lie end to end in one flat array.  Each round finds every sequence's
lowest-ranked neighbouring pair and merges it in all sequences together, so the
number of numpy calls depends on the longest sequence, not on how many there are.
"""

from __future__ import annotations

import numpy as np

NO_PAIR = np.int32(2**31 - 1)
#: Symbols of a sequence that is worth cutting.
LONG = 256


class PairMerges:
    """Merge rules ``left + right -> merged``, lower ranks first, ties leftmost."""

    def __init__(self, left, right, merged, rank, n_symbols: int):
        left, right = np.asarray(left, np.int64), np.asarray(right, np.int64)
        merged, rank = np.asarray(merged, np.int32), np.asarray(rank, np.int32)
        self.n_symbols = n_symbols
        keys = left * n_symbols + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.merged, self.rank = keys[order], merged[order], rank[order]
        # All places of a pair may merge in one round unless the new symbol can join a
        # neighbour at a lower rank than its own: then only the leftmost place may.
        own = np.full(n_symbols, -1, np.int64)
        own[merged] = rank
        self.one_by_one = np.zeros(n_symbols, bool)
        self.one_by_one[left[own[left] > rank]] = True
        self.one_by_one[right[own[right] > rank]] = True
        self._levels = _hash_levels(self.keys)
        self.side_by_side = np.unique(_ends(left, right, merged, n_symbols) @ np.array([n_symbols, 1]))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair's rule, -1 without one; negative symbols join nothing."""
        keys = left.astype(np.int64) * self.n_symbols + right
        keys[(left < 0) | (right < 0)] = -1
        found = np.full(len(keys), -1, np.int32)
        for multiplier, shift, slots in self._levels:
            at = slots[(keys.view(np.uint64) * multiplier) >> shift]
            hit = self.keys[at] == keys
            found[hit] = at[hit]
        return found

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of every sequence, end to end, and each sequence's number of them."""
        if len(lengths) and lengths.max() > LONG:
            # No merge crosses two symbols that stand side by side in no merged one: these cut a sequence
            # into many short ones, as rounds over a long one would take time with its length squared.
            sequence = np.repeat(np.arange(len(lengths)), lengths)
            pairs = symbols[:-1].astype(np.int64) * self.n_symbols + symbols[1:]
            apart = (sequence[1:] != sequence[:-1]) | ~np.isin(pairs, self.side_by_side)
            starts = np.flatnonzero(np.r_[True, apart])
            ids, left = self._merge(symbols, np.diff(np.r_[starts, len(symbols)]))
            return ids, np.bincount(sequence[starts], left, len(lengths)).astype(np.int64)
        return self._merge(symbols, lengths)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(lengths)
        out_lengths = np.zeros(n, np.int64)
        done_ids, done_owner = [], []
        owner = np.repeat(np.arange(n, dtype=np.int32), lengths)
        symbols = symbols.astype(np.int32)
        rule = self._rules(symbols, owner)
        while len(symbols):
            rank = np.where(rule >= 0, self.rank[rule], NO_PAIR)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            active = lowest != NO_PAIR
            if not active.all():
                over = ~np.repeat(active, sizes)
                done_ids.append(symbols[over])
                done_owner.append(owner[over])
                keep = ~over
                symbols, owner, rule, rank = symbols[keep], owner[keep], rule[keep], rank[keep]
                sizes, lowest = sizes[active], lowest[active]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            at = self._non_overlapping(at, owner, rule)
            symbols[at] = self.merged[rule[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, rule = symbols[keep], owner[keep], rule[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rule[changed] = self._rules_at(symbols, owner, changed)
        if not done_ids:
            return np.zeros(0, np.int32), out_lengths
        ids, who = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(who, kind="stable")], np.bincount(who, minlength=n)

    def _rules(self, symbols, owner):
        rule = np.full(len(symbols), -1, np.int32)
        if len(symbols) > 1:
            rule[:-1] = self._find(symbols[:-1], symbols[1:])
            rule[:-1][owner[:-1] != owner[1:]] = -1
        return rule

    def _rules_at(self, symbols, owner, at):
        after = np.minimum(at + 1, len(symbols) - 1)
        rule = self._find(symbols[at], symbols[after])
        rule[(owner[at] != owner[after]) | (after == at)] = -1
        return rule

    def _non_overlapping(self, at, owner, rule):
        """Of the places of each sequence's pair, those that a left-to-right pass would merge."""
        first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
        run_start = first | np.r_[True, np.diff(at) != 1]
        index = np.arange(len(at))
        offset = index - np.maximum.accumulate(np.where(run_start, index, 0))
        alone = self.one_by_one[self.merged[rule[at]]]
        return at[np.where(alone, first, offset % 2 == 0)]


def _ends(left: np.ndarray, right: np.ndarray, merged: np.ndarray, n_symbols: int) -> np.ndarray:
    """For each rule, the single symbols on both sides of where it joins its two."""
    first, last = np.arange(n_symbols), np.arange(n_symbols)
    while True:  # as often as merged symbols are nested
        new_first, new_last = first.copy(), last.copy()
        new_first[merged], new_last[merged] = first[left], last[right]
        if np.array_equal(first, new_first) and np.array_equal(last, new_last):
            return np.column_stack([last[left], first[right]])
        first, last = new_first, new_last


def _hash_levels(keys: np.ndarray):
    """Hash tables that hold every key's index: a key whose slot is taken goes to the next one."""
    levels, left, multiplier = [], np.arange(len(keys)), 0x9E3779B97F4A7C15
    while len(left):
        bits = max(4, int(len(left) * 4).bit_length())
        factor, shift = np.uint64(multiplier), np.uint64(64 - bits)
        slot = (keys[left].view(np.uint64) * factor) >> shift
        slots = np.zeros(1 << bits, np.int32)
        slots[slot] = left
        levels.append((factor, shift, slots))
        left = left[slots[slot] != left]
        multiplier = (multiplier * 0xD1342543DE82EF95 + 2) % 2**64 | 1
    return levels
