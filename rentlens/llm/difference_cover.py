"""Task-local steps of the difference cover (DC3) suffix array algorithm (Kärkkäinen and Sanders, 2003).

The sample consists of the suffixes at positions 1 and 2 modulo 3. Their first three symbols are sorted and given
lexicographic names, which form a string two thirds as long whose suffixes are sorted recursively. Any two positions
both land in the sample after a common shift of at most two, so the sample ranks suffice to merge all suffixes.

Duplicate detection only needs suffixes sorted by a fixed-length prefix, called a window here. The window shrinks to
a third at each level, so the recursion depth is independent of the text. Three bytes distinguish few suffixes, so
the first level uses triples of machine words instead, which skips the largest recursion level.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from rentlens.llm.arrays import run_start_mask
from rentlens.llm.hashing import sliding_uint64
from rentlens.llm.text_blocks import Block

_WORD_BYTES = 4
# Indexed by the residues of two positions: the shift that puts both in the sample.
_STEPS_TO_SAMPLE = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])
# Indexed by residue: the shifts to the first (row 0) and second (row 1) sampled position among the next three.
_NEXT_IN_SAMPLE = np.array([[1, 0, 0], [2, 1, 2]])


@dataclass(frozen=True)
class Windows:
    """Windows of `width` symbols at one recursion level. `strides` holds the bytes per symbol of each level so far.

    Windows start at the byte positions that are in the sample at each of the first `sampled` levels. Their symbols
    are the lexicographic names of the `symbols` windows, or raw bytes if that is None. The names of the `inner`
    windows, one level down, rank the sample. Windows without `inner` are short enough to sort directly.
    """

    strides: tuple[int, ...]
    width: int
    sampled: int
    symbols: "Windows | None" = None
    inner: "Windows | None" = None

    @classmethod
    def plan(
        cls,
        width: int,
        strides: tuple[int, ...] = (1,),
        symbols: "Windows | None" = None,
    ) -> "Windows":
        """Build the plan for all windows of a level, including the recursion levels below it."""
        depth = len(strides) - 1
        num_triples = (width - 2) // 3
        if num_triples < 1:
            return cls(strides, width, depth, symbols)
        word_size = 1 if symbols else min(num_triples, _WORD_BYTES)
        triples = cls(strides, 3 * word_size, depth + 1, symbols)
        return cls(
            strides,
            width,
            depth,
            symbols,
            cls.plan(num_triples // word_size, (*strides, triples.byte_width), triples),
        )

    @property
    def stride(self) -> int:
        return self.strides[-1]

    @property
    def byte_width(self) -> int:
        return self.width * self.stride

    @property
    def column(self) -> str:
        """The block column that stores the lexicographic names of these windows."""
        return f"names_{self.stride}_{self.sampled}"

    def starts(self, block: Block) -> np.ndarray:
        """Return a mask of the byte positions in `block` where a window starts."""
        offsets = np.arange(3 * self.stride)
        in_sample = (
            offsets[:, None] // np.array(self.strides[: self.sampled]) % 3
        ).all(axis=1)
        return block.fits(self.byte_width) & _tile_pattern(in_sample, len(block.data))

    @property
    def _ranked_symbols(self) -> int:
        return self.inner.byte_width // self.stride

    def _symbol_bytes(self, name_bytes: int) -> int:
        return name_bytes if self.symbols else 1

    def _words(self, name_bytes: int) -> list[range]:
        """Return the symbols stored in the sort key, as ranges that fit a 64-bit word. `inner` covers the rest."""
        symbols_per_word = 8 // self._symbol_bytes(name_bytes)
        key_spans = (
            [range(2), range(self._ranked_symbols, self.width)]
            if self.inner
            else [range(self.width)]
        )
        return [
            span[start : start + symbols_per_word]
            for span in key_spans
            for start in range(0, len(span), symbols_per_word)
        ]

    def key_widths(self, name_bytes: int) -> list[int]:
        """Return the byte width of each column of `keys`."""
        word_widths = [
            len(span) * self._symbol_bytes(name_bytes)
            for span in self._words(name_bytes)
        ]
        return [1, name_bytes, name_bytes, *word_widths] if self.inner else word_widths

    def keys(
        self, block: Block, positions: np.ndarray, get_names: "NamesOf", name_bytes: int
    ) -> list[np.ndarray]:
        """Build the key columns that `sort` needs for the windows at `positions`."""
        if self.symbols:
            names = get_names(self.symbols)
            symbols = [
                [names[offset * self.stride :].take(positions) for offset in span]
                for span in self._words(name_bytes)
            ]
            words = [
                reduce(
                    lambda high, low: high.astype(np.uint64) << 8 * name_bytes | low,
                    group,
                )
                for group in symbols
            ]
        else:
            uint64_view = sliding_uint64(block.data)
            spans = self._words(name_bytes)
            words = [
                uint64_view[span.start :][positions].byteswap() >> 64 - 8 * len(span)
                for span in spans
            ]
        if not self.inner:
            return words
        residue = _tile_pattern(
            np.repeat(np.arange(3, dtype=np.uint8), self.stride), len(block.data)
        ).take(positions)
        ranks = get_names(self.inner)
        return [
            residue,
            *(
                ranks.take(positions + (self.stride * shifts).take(residue))
                for shifts in _NEXT_IN_SAMPLE
            ),
            *words,
        ]

    def sort(
        self, keys: Sequence[np.ndarray], name_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' sort order and a mask, in that order, of those that differ from their predecessor."""
        if not self.inner:
            return sort_rows(keys)
        (residue, first_rank, second_rank, *words), symbol_bits = (
            keys,
            8 * self._symbol_bytes(name_bytes),
        )

        def build_sort_key(shift: int, rows: np.ndarray) -> list[np.ndarray]:
            """Return the first `shift` symbols, the sample rank at that shift, and the symbols past the ranked span."""
            rank = (
                np.where(residue == 0, first_rank, second_rank)
                if shift == 1
                else second_rank if shift else first_rank
            )
            prefix = []
            suffix = []
            ranked_end = shift + self._ranked_symbols
            for span, word in zip(self._words(name_bytes), words, strict=True):
                if span.start < shift:
                    prefix.append(
                        word.take(rows) >> symbol_bits * max(0, span.stop - shift)
                    )
                elif span.stop > ranked_end:
                    suffix.append(
                        word.take(rows)
                        & (1 << symbol_bits * min(len(span), span.stop - ranked_end))
                        - 1
                    )
            return [*prefix, rank.take(rows), *suffix]

        return _merge_suffixes(residue, build_sort_key)


# Maps windows to their lexicographic names, indexed by byte position within a block.
NamesOf = Callable[[Windows], np.ndarray]


def _tile_pattern(pattern: np.ndarray, size: int) -> np.ndarray:
    return np.frombuffer(
        pattern.tobytes() * (size // len(pattern) + 1), pattern.dtype, size
    )


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of unsigned integer rows and a mask of sorted rows that differ from the previous.

    The leading bits in which the rows differ are packed into one word with the row index, which sorts much faster
    than an indirect comparison. Only runs with unresolved ties are sorted further.
    """
    num_rows = len(columns[0])
    if not num_rows:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    row_bits, packed, remaining = (
        num_rows.bit_length(),
        np.zeros(num_rows, np.uint64),
        list(columns),
    )
    free_bits = 64 - row_bits
    while remaining and free_bits:
        values = remaining.pop(0)
        values = values - values.min()
        bits = int(values.max()).bit_length()
        if bits > free_bits:
            remaining.insert(0, values & (1 << bits - free_bits) - 1)
            values = values >> bits - free_bits
            bits = free_bits
        packed <<= bits
        packed |= values
        free_bits -= bits
    packed <<= row_bits
    packed |= np.arange(num_rows, dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (1 << row_bits) - 1
    is_run_start = run_start_mask(packed >> row_bits)
    if remaining:
        remaining, run_ids = [column.take(order) for column in remaining], np.cumsum(
            is_run_start
        )
        is_unresolved = np.zeros(num_rows + 1, bool)
        is_unresolved[run_ids[run_start_mask(*remaining) & ~is_run_start]] = True
        tied_rows = np.flatnonzero(is_unresolved.take(run_ids))
        tie_order, is_run_start[tied_rows] = sort_rows(
            [column.take(tied_rows) for column in (run_ids.view(np.uint64), *remaining)]
        )
        order[tied_rows] = order[tied_rows[tie_order]]
    return order, is_run_start


def _merge_suffixes(
    residue: np.ndarray, build_sort_key: Callable[[int, np.ndarray], list]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-sample suffixes into the sorted sample and compare adjacent windows.

    Each pair of residues shares a sort key. The sample is one such pair and is sorted by its own key. A non-sample
    suffix is placed after the suffixes of each sampled residue that precede it under their shared key.
    """
    ranks = np.zeros((3, len(residue)), np.int32)
    orders = []
    for shift in range(3):
        pair_rows = np.flatnonzero(residue != -shift % 3)
        order, is_run_start = sort_rows(build_sort_key(shift, pair_rows))
        orders.append(pair_rows.take(order))
        ranks[shift][orders[-1]] = np.cumsum(is_run_start, dtype=np.int32)
    sample_order, order_01, order_02 = orders
    mod0_in_01, mod0_in_02 = (
        np.flatnonzero(residue.take(pair_order) == 0)
        for pair_order in (order_01, order_02)
    )
    is_non_sample = np.zeros(len(residue), bool)
    order = np.empty(len(residue), np.int64)
    is_non_sample[mod0_in_01 + mod0_in_02 - np.arange(len(mod0_in_01))] = True
    order[np.flatnonzero(is_non_sample)], order[np.flatnonzero(~is_non_sample)] = (
        order_01.take(mod0_in_01),
        sample_order,
    )
    sorted_residues = residue.take(order)
    rank_offsets = (len(residue) * _STEPS_TO_SAMPLE).take(
        3 * sorted_residues[:-1] + sorted_residues[1:]
    )
    return order, np.append(
        True,
        ranks.take(rank_offsets + order[:-1]) != ranks.take(rank_offsets + order[1:]),
    )
