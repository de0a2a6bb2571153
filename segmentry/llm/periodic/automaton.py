"""Find maximal repetitions in a word sequence using a suffix automaton with a link-cut tree over its suffix links.

Each state is coloured with the end position of the last occurrence of its strings. The suffixes of the current prefix
form one path in the suffix link tree, so appending a word recolours that path. A link-cut access (Sleator and Tarjan,
1983) does this one segment at a time, visiting amortised O(log n) segments per word. If the distance to a segment's
previous end position is at most the length of its longest string, the two occurrences are adjacent or overlap, so the
text ends in a square (tandem repeat) with that distance as its period. The period is minimal, since a smaller one would
imply a later occurrence.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

# The state for the empty string. It never ends a square, so the link-cut tree also uses it as its null sentinel.
_INITIAL_STATE = 0


def find_maximal_repetitions(words: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Return ``(start, length, minimal period)`` for every non-extendable span that covers at least two periods."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    tree = _LinkCutTree()
    last, run_ends = _INITIAL_STATE, {}
    for end, word in enumerate(words, 1):
        state, last = last, tree.add()
        transitions.append({})
        suffix_links.append(_INITIAL_STATE)
        max_lengths.append(end)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = last
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[last] = transitions[state][word]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = tree.add_above(target)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]

        # A square is reported with its leftmost start, and again for each later word that continues its period.
        for deepest_state, prev_end in tree.recolour(last, suffix_links[last], end):
            if end - prev_end <= max_lengths[deepest_state]:
                run_ends[prev_end - max_lengths[deepest_state], end - prev_end] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


class _LinkCutTree:
    """The suffix link tree, decomposed into single-colour preferred paths.

    Each path is a splay tree keyed by depth, with the colour stored at its root. The ``parent`` of a splay tree's root
    is its path-parent pointer.
    """

    def __init__(self) -> None:
        self.left = [_INITIAL_STATE]
        self.right = [_INITIAL_STATE]
        self.parent = [_INITIAL_STATE]
        self.colour = [0]

    def add(self) -> int:
        """Create and return a state that is not yet linked into the tree."""
        self.left.append(_INITIAL_STATE)
        self.right.append(_INITIAL_STATE)
        self.parent.append(_INITIAL_STATE)
        self.colour.append(0)
        return len(self.colour) - 1

    def add_above(self, state: int) -> int:
        """Insert and return a new state between ``state`` and its suffix link, on the same path."""
        self._splay(state)
        new_state = self.add()
        left_child = self.left[state]
        self.left[new_state], self.parent[left_child] = left_child, new_state
        self.left[state], self.parent[new_state] = new_state, state
        return new_state

    def recolour(
        self, new_state: int, suffix_link: int, colour: int
    ) -> Iterator[tuple[int, int]]:
        """Link ``new_state`` under ``suffix_link`` and assign ``colour`` to it and all its ancestors.

        Yields the deepest state and the previous colour of each path segment visited.
        """
        right = self.right
        parent = self.parent
        colours = self.colour
        parent[new_state], child = suffix_link, new_state
        while state := parent[child]:
            self._splay(state)
            yield state, colours[state]
            colours[right[state]] = colours[state]
            right[state], child = child, state
        self._splay(new_state)
        colours[new_state] = colour

    def _splay(self, state: int) -> None:
        left = self.left
        right = self.right
        parent = self.parent
        while (
            left[parent_state := parent[state]] == state or right[parent_state] == state
        ):
            if (
                left[grandparent := parent[parent_state]] == parent_state
                or right[grandparent] == parent_state
            ):
                self._rotate(
                    parent_state
                    if (left[grandparent] == parent_state)
                    == (left[parent_state] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        left = self.left
        right = self.right
        parent = self.parent
        grandparent = parent[parent_state := parent[state]]
        if left[grandparent] == parent_state:
            left[grandparent] = state
        elif right[grandparent] == parent_state:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent_state] == state else (right, left)
        )
        inner_child = same_side[parent_state] = opposite_side[state]
        opposite_side[state] = parent[inner_child] = parent_state
        parent[parent_state], parent[state] = state, grandparent
        self.colour[state] = self.colour[parent_state]
