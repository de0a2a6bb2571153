"""Bin-pack one pool of documents into sequences of multiple context sizes, using only the document lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens of a document, beginning at ``start``. Pieces sort by length."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """The pieces of one sequence and the context size it is padded to."""

    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """The sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Pack every token exactly once into sequences. All sequences except the last are completely full.

    ``tiers`` must be in ascending order. Documents are split into pieces no longer than the largest tier, and tiers are
    packed from largest to smallest. The longest pending piece starts a sequence in the smallest tier that fits it, and
    the remaining space is filled greedily with the longest pieces that fit, including those of smaller tiers. If no
    whole piece fits, the shortest is split and its prefix fills the sequence.
    """
    sequences, pending = [], []
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.append(Piece(min(tiers[-1], length - start), doc_index, start))
    pending.sort()

    while pending:
        pieces = [pending.pop()]
        tier = tiers[bisect_left(tiers, pieces[0].length)]
        remaining = tier - pieces[0].length
        while remaining and pending:
            num_fitting = bisect_right(pending, remaining, key=attrgetter("length"))
            piece = pending.pop(max(num_fitting - 1, 0))
            if not num_fitting:
                insort(
                    pending,
                    Piece(
                        piece.length - remaining,
                        piece.document,
                        piece.start + remaining,
                    ),
                )
                piece = piece._replace(length=remaining)
            pieces.append(piece)
            remaining -= piece.length
        sequences.append(PackedSequence(tier, pieces))
    return sequences


def balance_steps(
    sequences: Sequence[PackedSequence], ranks: int, rank_tokens: int
) -> Iterator[tuple[int, int, PackedSequence]]:
    """Assign each sequence to a training step and a data-parallel rank, yielding ``(step, rank, sequence)``.

    To avoid stragglers, a step contains sequences of the same tier and similar attention cost, with ``rank_tokens``
    tokens per rank. Sequences are assigned to ranks in zigzag order. The last step of a tier may be incomplete.
    """
    step = 0
    for tier, group in groupby(
        sorted(sequences, key=lambda seq: (seq.tier, seq.attention_cost)),
        attrgetter("tier"),
    ):
        tier_sequences = list(group)
        step_size = ranks * max(1, rank_tokens // tier)
        for start in range(0, len(tier_sequences), step_size):
            for position, sequence in enumerate(
                tier_sequences[start : start + step_size]
            ):
                round_index, rank_offset = divmod(position, ranks)
                yield step, (
                    ranks - 1 - rank_offset if round_index % 2 else rank_offset
                ), sequence
            step += 1
