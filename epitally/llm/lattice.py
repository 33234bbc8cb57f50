"""One chunk of a text as a max-plus matrix over the states at its two boundaries.

An encoding is the best path through the lattice of the vocabulary's pieces. Under a unigram model a step is worth
its piece's score. Under a BPE model a step is possible only if the two pieces, encoded alone, stay those two pieces;
exactly one path consists of such steps, and it is the one that merging gives (Berglund et al., "Constructing a BPE
Tokenization DFA", 2024). Either way a path needs to remember only its last piece, so the state at a boundary is the
last piece that starts before it.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

# A piece by the offsets of its start and end from a boundary. The empty piece comes before a text.
State = tuple[int, int]
Matrix = dict[tuple[State, State], float]
START: State = (0, 0)

# Protocol buffer fields that, put after a model, switch off its character map, leading space and space trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# How much worse than its worst piece a unigram model rates an unknown character.
_UNKNOWN_PENALTY = 10.0


class Chunk(NamedTuple):
    """The characters from `start` to `end` of `window`, which goes on by a piece's length on both sides."""

    window: str
    start: int
    end: int


def product(first: Matrix, second: Matrix) -> Matrix:
    """The max-plus product, which is associative. Absent entries are minus infinity."""
    onward, result = defaultdict(list), {}
    for (middle, leaving), score in second.items():
        onward[middle].append((leaving, score))
    for (entering, middle), score in first.items():
        for leaving, more in onward[middle]:
            result[entering, leaving] = max(
                score + more, result.get((entering, leaving), -math.inf)
            )
    return result


def best_states(
    matrices: Sequence[Matrix], first: State, last: State | None = None
) -> list[State]:
    """The states at all boundaries of the best path from `first` through `matrices`, to `last` or to any state."""
    reached = [{(first, first): 0.0}]
    for matrix in matrices:
        reached.append(product(reached[-1], matrix))
    at_end = reached.pop()
    states = [
        (
            max((score, state) for (_, state), score in at_end.items())[1]
            if last is None
            else last
        )
    ]
    for matrix, before in zip(reversed(matrices), reversed(reached)):
        ways = (
            (score + matrix.get((state, states[-1]), -math.inf), state)
            for (_, state), score in before.items()
        )
        states.append(max(ways)[1])
    return states[::-1]


class Lattice:
    """The pieces of a serialized SentencePiece model, for use within a task."""

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._inner = inner = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        ids = list(range(inner.get_piece_size()))
        special = zip(
            inner.is_control(ids),
            inner.is_byte(ids),
            inner.is_unknown(ids),
            inner.is_unused(ids),
        )
        ids = [number for number, marks in zip(ids, special) if not any(marks)]
        self._ids = dict(zip(inner.id_to_piece(ids), ids))
        self._longest = max(map(len, self._ids))
        self._scores = (
            dict(zip(self._ids, inner.get_score(ids))) if _is_unigram(inner) else None
        )
        self._unknown_score = (
            min(self._scores.values()) - _UNKNOWN_PENALTY if self._scores else None
        )

    def chunks(self, text: str, length: int) -> list[Chunk]:
        """The normalized text, cut every `length` characters."""
        text, margin = self._whole.normalize(text), self._longest
        bounds = (
            (start, min(start + length, len(text)))
            for start in range(0, max(len(text), 1), length)
        )
        return [
            Chunk(
                text[max(start - margin, 0) : end + margin],
                min(start, margin),
                min(start, margin) + end - start,
            )
            for start, end in bounds
        ]

    def transfer(self, chunk: Chunk) -> Matrix:
        """The best score from each state before the chunk to each state after it, up to a constant.

        Where no piece spans a position, all paths pass through it. Between the first and the last such position
        they all gain the same, so that stretch is skipped.
        """
        window, start, end = chunk
        step_score = cache(self._step_score)

        @cache
        def stops(begin: int) -> list[int]:
            longer = range(begin + 2, min(begin + self._longest, len(window)) + 1)
            return [
                begin + 1,
                *(stop for stop in longer if window[begin:stop] in self._ids),
            ]

        def pieces_reaching(position: int) -> list[tuple[int, int]]:
            begins = range(max(position - self._longest, 0), position)
            return [
                (begin, stop)
                for begin in begins
                for stop in stops(begin)
                if stop >= position
            ]

        def all_paths_pass(position: int) -> bool:
            return all(stop == position for _, stop in pieces_reaching(position))

        # By the end and then the beginning of a path's last piece: its best score from each entering state.
        paths = defaultdict(lambda: defaultdict(dict))
        for begin, stop in pieces_reaching(start) or [START]:
            paths[stop][begin] = {(begin - start, stop - start): 0.0}
        last_common = next(
            (place for place in range(end - 1, start, -1) if all_paths_pass(place)),
            start,
        )

        position = start
        while position < end:
            arrived = paths.pop(position, {})
            if position < last_common and all_paths_pass(position):
                position = last_common
                for scores in arrived.values():
                    _update_best_scores(paths[position][position], scores, 0.0)
                continue
            for begin, scores in arrived.items():
                for stop in stops(position):
                    gain = step_score(window[begin:position], window[position:stop])
                    if gain is not None:
                        _update_best_scores(paths[stop][position], scores, gain)
            position += 1
        return {
            (entering, (begin - end, stop - end)): score
            for stop, by_beginning in paths.items()
            for begin, scores in by_beginning.items()
            for entering, score in scores.items()
        }

    def backtrace(self, chunk: Chunk, entering: State, leaving: State) -> list[int]:
        """The ids of the best path between two known states, which is the best encoding of the text between them."""
        window, start, end = chunk
        ids = self._inner.encode(window[start + entering[1] : end + leaving[1]])
        before = self._inner.encode(window[start + entering[0] : start + entering[1]])
        # A run of unknown characters is one token, also across a boundary.
        return ids[1:] if ids[:1] == before == [self._inner.unk_id()] else ids

    def _step_score(self, previous: str, piece: str) -> float | None:
        if self._scores:
            return self._scores.get(piece, self._unknown_score)
        known = [part for part in (previous, piece) if part in self._ids]
        return (
            -1.0
            if self._inner.encode("".join(known)) == [self._ids[part] for part in known]
            else None
        )


def _update_best_scores(
    best: dict[State, float], scores: dict[State, float], gain: float
) -> None:
    for state, score in scores.items():
        best[state] = max(score + gain, best.get(state, -math.inf))


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Only unigram models can rank several encodings."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
