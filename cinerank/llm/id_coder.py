"""Range coder for token ids with mixed order-0 to order-2 predictions.

Ids are coded in blocks that don't depend on each other.  All blocks of a
section start from its statistics: how often every id occurs, which id follows
it most often and how surely.  For every id three predictions are mixed: the id
that last followed the two ids before it in this block, the usual follower of
the id before it, and the frequencies of single ids.  The first two get as much
of the code space as they deserve in the section: after as many hits in a row,
with an equally sure follower, and when they agree or don't.

As blocks are independent, numpy codes the n-th id of many blocks in one step.
What needs no step is done for all ids together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

BLOCK_IDS = 4096
#: Predictions get shares of 1024, single ids slots of 2 ** 20; both divide the code space.
SHARE_BITS, SLOT_BITS = 10, 20
SPACE_BITS = SHARE_BITS + SLOT_BITS
#: Places for order-2 predictions of a block, as a power of two, and what an empty one holds.
PLACE_BITS, EMPTY = 12, 0xFFFF
#: How many hits in a row and how many degrees of sureness are told apart.
RUNS, DEGREES = 4, 8
STATES = RUNS * 2 * DEGREES
#: Steps whose places in the code space are found together, few enough for the processor's cache.
STEPS_AT_ONCE = 64


@dataclass(frozen=True, eq=False)
class Statistics:
    """What all blocks of a section know from the start."""

    ids: np.ndarray
    #: Slots of each of these ids out of 2 ** SLOT_BITS, one at least.
    slots: np.ndarray
    #: The id that follows each of them most often, and how surely, in DEGREES.
    followers: np.ndarray
    degrees: np.ndarray
    #: Shares of the order-2 and the order-1 prediction in each state.
    shares: np.ndarray
    #: The ids that these statistics were taken from and their cases (see ``cases_of``), not stored.
    source: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> Statistics:
        counts = np.bincount(ids, minlength=1 << 16)
        found = np.flatnonzero(counts)
        slots = 1 + counts[found] * ((1 << SLOT_BITS) - len(found)) // max(len(ids), 1)
        slots[np.argsort(counts[found])[-1:]] += (1 << SLOT_BITS) - slots.sum()
        pairs, often = np.unique(ids[:-1].astype(np.uint32) << 16 | ids[1:], return_counts=True)
        follower, most = np.zeros((2, 1 << 16), np.int64)
        if len(pairs):
            firsts = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
            best = np.maximum.reduceat(often << 16 | pairs & 0xFFFF, firsts)
            follower[pairs[firsts] >> 16], most[pairs[firsts] >> 16] = best & 0xFFFF, best >> 16
        degrees = np.minimum(DEGREES * np.sqrt(most[found] / counts[found]), DEGREES - 1)
        first = cls(found.astype("<u2"), slots.astype("<u4"), follower[found].astype("<u2"), degrees.astype("u1"),
                    np.zeros((2, STATES), "<u2"))
        if not len(ids):
            return first
        cases = cases_of(in_columns(ids), first)
        return replace(first, shares=fair_shares(cases, len(ids)), source=(ids, cases))

    def to_bytes(self) -> bytes:
        return zlib.compress(b"".join(part.tobytes() for part in (
            self.shares, self.ids, self.followers, self.slots, self.degrees)))

    @classmethod
    def from_bytes(cls, data: bytes) -> Statistics:
        plain = zlib.decompress(data)
        at = 4 * STATES
        n = (len(plain) - at) // 9
        return cls(np.frombuffer(plain, "<u2", n, at), np.frombuffer(plain, "<u4", n, at + 4 * n),
                   np.frombuffer(plain, "<u2", n, at + 2 * n), np.frombuffer(plain, "u1", n, at + 8 * n),
                   np.frombuffer(plain, "<u2", 2 * STATES).reshape(2, STATES))

    def by_id(self, values: np.ndarray) -> np.ndarray:
        """A table of the values with a row for every possible id."""
        table = np.zeros(1 << 16, values.dtype)
        table[self.ids] = values
        return table

    @cached_property
    def size(self) -> np.ndarray:
        return self.by_id(self.slots)

    @cached_property
    def begin(self) -> np.ndarray:
        return self.by_id(np.cumsum(self.slots, dtype=np.uint32) - self.slots)

    @cached_property
    def follower(self) -> np.ndarray:
        return self.by_id(self.followers)

    @cached_property
    def degree(self) -> np.ndarray:
        return self.by_id(self.degrees)

    @cached_property
    def id_at(self) -> np.ndarray:
        """The id that owns each slot."""
        return np.repeat(self.ids, self.slots)

    @cached_property
    def spaces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By case (see ``cases_of``): where its code space begins, its size, and the units of each slot of single ids."""
        two, one = self.shares.astype(np.uint32)
        nothing = np.zeros_like(two)
        return tuple(np.stack(parts, 1).reshape(-1) for parts in (
            (nothing, two << SLOT_BITS, two + one << SLOT_BITS), (two << SLOT_BITS, one << SLOT_BITS, nothing),
            (nothing, nothing, (1 << SHARE_BITS) - two - one)))


def fair_shares(cases: np.ndarray, n: int) -> np.ndarray:
    """What the order-2 and order-1 predictions deserve by their hits in each state; every case keeps a share."""
    hits = np.bincount(cases.T.reshape(-1)[:n], minlength=3 * STATES).reshape(STATES, 3)
    return (1 + hits[:, :2] * ((1 << SHARE_BITS) - 3) // np.maximum(hits.sum(1, keepdims=True), 1)).T.astype("<u2")


def place_of(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where a block keeps what followed these two ids (uint16, wrapping around)."""
    return last * np.uint16(40503) + before * np.uint16(30011) >> np.uint16(16 - PLACE_BITS)


def in_columns(ids: np.ndarray) -> np.ndarray:
    """Ids with a column for each block; the last one is filled up with zeros."""
    steps = min(len(ids), BLOCK_IDS)
    table = np.zeros((-(-len(ids) // BLOCK_IDS), steps), np.uint16)
    table.reshape(-1)[:len(ids)] = ids
    return np.ascontiguousarray(table.T)


def cases_of(columns: np.ndarray, statistics: Statistics) -> np.ndarray:
    """For every id its state and which prediction it takes: 3 * state + 0 for order 2, 1 for order 1, 2 for order 0."""
    last, before = np.zeros((2, *columns.shape), np.uint16)
    last[1:], before[2:] = columns[:-1], columns[:-2]
    block = np.arange(columns.shape[1]) << PLACE_BITS
    seen = np.full(columns.shape[1] << PLACE_BITS, EMPTY, np.uint16)
    by_two = np.empty_like(columns)
    for came, place, found in zip(columns, place_of(last, before), by_two):
        place = block + place
        found[:] = seen.take(place)
        seen[place] = came
    by_one = statistics.follower.take(last)
    np.copyto(by_two, by_one, where=by_two == EMPTY)
    two = columns == by_two
    run, all_hit = np.zeros(columns.shape, np.uint8), np.ones(columns.shape, bool)
    for back in range(1, RUNS):
        all_hit[:back] = False
        all_hit[back:] &= two[:-back]
        run += all_hit
    state = (run * np.uint8(2) + (by_one == by_two)) * np.uint8(DEGREES) + statistics.degree.take(last)
    return state * np.uint8(3) + np.where(two, np.uint8(0), np.uint8(2) - (columns == by_one))


def encode_blocks(ids: np.ndarray, statistics: Statistics) -> list[bytes]:
    """Code ids (uint16) in blocks of BLOCK_IDS; the last one may be shorter."""
    if not len(ids):
        return []
    columns = in_columns(ids)
    source, cases = statistics.source or (None, None)
    if source is not ids:
        cases = cases_of(columns, statistics)
    steps, blocks = columns.shape
    final = len(ids) - (blocks - 1) * BLOCK_IDS
    first, fixed, share = statistics.spaces
    # Wider than the 32 bits of a word, so that carries can wait until the end.
    words = np.zeros((blocks, steps + 3), np.uint64)
    flat, end = words.reshape(-1), np.arange(blocks) * (steps + 3) + 1
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2 ** 64 - 1, np.uint64)
    for start in range(0, steps, STEPS_AT_ONCE):
        came, case = (x[start:start + STEPS_AT_ONCE].astype(np.intp) for x in (columns, cases))
        begins = (first.take(case) + share.take(case) * statistics.begin.take(came)).astype(np.uint64)
        sizes = (fixed.take(case) + share.take(case) * statistics.size.take(came)).astype(np.uint64)
        for step, (begin, size) in enumerate(zip(begins, sizes), start):
            n = blocks if step < final else blocks - 1
            now, width = low[:n], span[:n]
            width >>= SPACE_BITS
            added = begin[:n] * width
            now += added
            carried = np.flatnonzero(now < added)
            flat[end[carried] - 1] += 1
            width *= size[:n]
            full = np.flatnonzero(width < 1 << 32)
            flat[end[full]] = now[full] >> 32
            end[full] += 1
            now[full] <<= 32
            width[full] <<= 32
    flat[end] = low >> 32
    flat[end + 1] = low & 0xFFFFFFFF
    ends = end + 2 - np.arange(blocks) * (steps + 3)
    words = words[:, :ends.max()]
    while (over := words >> 32).any():
        words &= 0xFFFFFFFF
        words[:, :-1] += over[:, 1:]
    return [row[1:n].tobytes() for row, n in zip(words.astype("<u4"), ends)]


def decode_blocks(coded: list[bytes], total: int, statistics: Statistics) -> np.ndarray:
    """The ``total`` ids of consecutive blocks, of which only the last may be shorter."""
    blocks = len(coded)
    if not blocks:
        return np.zeros(0, np.uint16)
    width = max(map(len, coded)) // 4 + 1
    words = np.zeros((blocks, width), "<u4")
    for row, data in zip(words, coded):
        row[:len(data) // 4] = np.frombuffer(data, "<u4")
    flat, end = words.reshape(-1), np.arange(blocks) * width + 2
    final = total - (blocks - 1) * BLOCK_IDS
    columns = np.zeros((min(total, BLOCK_IDS), blocks), np.uint16)
    first, fixed, share = statistics.spaces
    # Where the spaces of order 1 and of order 0 begin in each state.
    one_at, none_at = first[1::3].astype(np.uint64), first[2::3].astype(np.uint64)
    block = np.arange(blocks) << PLACE_BITS
    seen = np.full(blocks << PLACE_BITS, EMPTY, np.uint16)
    code, span = words[:, 0].astype(np.uint64) << 32 | words[:, 1], np.full(blocks, 2 ** 64 - 1, np.uint64)
    first, fixed, share = (x.astype(np.uint64) for x in (first, fixed, share))
    last, before, run, row = np.zeros(blocks, np.uint16), np.zeros(blocks, np.uint16), *np.zeros((2, blocks), np.intp)
    for step, column in enumerate(columns):
        if step == final and blocks > 1:
            code, span, end, last, before, run, row, block = (
                x[:-1] for x in (code, span, end, last, before, run, row, block))
        place = block + place_of(last, before)
        by_one, by_two = statistics.follower.take(row), seen.take(place)
        by_two = np.where(by_two == EMPTY, by_one, by_two)
        state = (run * 2 + (by_one == by_two)) * DEGREES + statistics.degree.take(row)
        span >>= SPACE_BITS
        value = code // span
        rest = none_at.take(state)
        two, none = value < one_at.take(state), value >= rest
        case = state * 3 + none + ~two
        part = share.take(case)
        slot = (value - rest).astype(np.uint32) * none // np.maximum(part, 1).astype(np.uint32)
        came = np.where(none, statistics.id_at.take(slot), np.where(two, by_two, by_one))
        row = came.astype(np.intp)
        code -= (first.take(case) + part * statistics.begin.take(row)) * span
        span *= fixed.take(case) + part * statistics.size.take(row)
        full = np.flatnonzero(span < 1 << 32)
        code[full] = code[full] << 32 | flat[end[full]]
        end[full] += 1
        span[full] <<= 32
        seen[place] = column[:len(came)] = came
        run = np.minimum(run + 1, RUNS - 1) * two
        last, before = came, last
    return columns.T.reshape(-1)[:total]
