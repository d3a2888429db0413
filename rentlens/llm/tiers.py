"""Plan hierarchical sequence packing for one pool of documents, using only their lengths, not their tokens."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from typing import NamedTuple


class Piece(NamedTuple):
    """A document segment of `length` tokens at offset `start`. Segments sort by length."""

    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


@dataclass
class PackedSequence:
    """One training sequence of `size` tokens."""

    size: int
    used: int = 0
    pieces: list[Piece] = field(default_factory=list)

    @property
    def gap(self) -> int:
        return self.size - self.used

    @property
    def attention_cost(self) -> int:
        """The compute cost of attention when it is masked to stay within each segment."""
        return sum(segment.length**2 for segment in self.pieces)

    def add(self, segment: Piece) -> None:
        self.pieces.append(segment)
        self.used += segment.length


def _pack_best_fit(segments: Iterable[Piece], size: int) -> list[PackedSequence]:
    """Add each segment to the fullest sequence that has room for it."""
    sequences, free_capacities = [], []
    for segment in segments:
        fit_idx = bisect_left(free_capacities, (segment.length, 0))
        sequence_idx = (
            free_capacities.pop(fit_idx)[1]
            if fit_idx < len(free_capacities)
            else len(sequences)
        )
        if sequence_idx == len(sequences):
            sequences.append(PackedSequence(size))
        sequences[sequence_idx].add(segment)
        insort(free_capacities, (sequences[sequence_idx].gap, sequence_idx))
    return sequences


def _fill_with_whole_segments(sequence: PackedSequence, pending: list[Piece]) -> None:
    while num_fitting := bisect_right(
        pending, sequence.gap, key=lambda segment: segment.length
    ):
        sequence.add(pending.pop(num_fitting - 1))


def _fill_remaining_capacity(sequence: PackedSequence, pending: list[Piece]) -> None:
    """Fill the sequence, splitting one segment if no whole segment fits."""
    _fill_with_whole_segments(sequence, pending)
    if sequence.gap and pending:
        head, remainder = pending.pop(0).split(sequence.gap)
        sequence.add(head)
        insort(pending, remainder)


def _pack_tier(pending: list[Piece], size: int, next_size: int) -> list[PackedSequence]:
    """Pack pending segments longer than `next_size` into full sequences, filling gaps with shorter segments."""
    tier_start = bisect_right(pending, next_size, key=lambda segment: segment.length)
    tier_segments = [
        Piece(
            min(size, segment.length - offset), segment.document, segment.start + offset
        )
        for segment in pending[tier_start:]
        for offset in range(0, segment.length, size)
    ]
    pending[:] = sorted(
        pending[:tier_start]
        + [segment for segment in tier_segments if segment.length <= next_size]
    )
    sequences = _pack_best_fit(
        sorted(
            (segment for segment in tier_segments if segment.length > next_size),
            reverse=True,
        ),
        size,
    )
    for sequence in sequences:
        _fill_with_whole_segments(sequence, pending)
    sequences.sort(key=lambda sequence: sequence.gap)
    num_full = 0
    while num_full < len(sequences):
        _fill_remaining_capacity(sequences[num_full], pending)
        if sequences[num_full].gap:
            # No pending segments remain, so drop the least-filled sequence and requeue its segments.
            pending[:] = sorted(sequences.pop().pieces)
        else:
            num_full += 1
    return sequences


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Pack documents of the given lengths so that every token is in exactly one full sequence.

    Full sequences of the longest tier are split off first, and the rest of a document goes to the shortest tier that
    fits it. The final leftover is smaller than the shortest tier and is packed into decreasing power-of-two sizes.
    """
    tier_bounds = list(pairwise([*sorted(set(tiers), reverse=True), 0]))
    remainder_bounds = [
        (1 << bit, 0) for bit in reversed(range((min(tiers) - 1).bit_length()))
    ]
    pending = sorted(
        Piece(length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    )
    return [
        sequence
        for size, next_size in tier_bounds + remainder_bounds
        for sequence in _pack_tier(pending, size, next_size)
    ]


def schedule_training_steps(
    sequences: Sequence[PackedSequence], num_ranks: int, tokens_per_rank: int
) -> Iterator[list[tuple[int, PackedSequence]]]:
    """Yield load-balanced training steps, each a list of (rank, sequence) pairs.

    Each step takes sequences of equal size and similar attention cost, and assigns them to ranks in zigzag order.
    """
    sorted_sequences = sorted(
        sequences, key=lambda sequence: (-sequence.size, -sequence.attention_cost)
    )
    rank_order = [*range(num_ranks), *reversed(range(num_ranks))]
    for size, group in groupby(sorted_sequences, key=lambda sequence: sequence.size):
        tier, batch_size = list(group), num_ranks * (tokens_per_rank // size)
        for start in range(0, len(tier), batch_size):
            yield [
                (rank_order[i % len(rank_order)], sequence)
                for i, sequence in enumerate(tier[start : start + batch_size])
            ]
