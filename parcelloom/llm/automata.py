"""Compilation of regular expressions to minimal deterministic finite automata (DFAs) over bytes."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit concatenated texts.
SEPARATOR = b"\xff"
MAX_PATTERNS = 63
MAX_STATES = 100_000

_WINDOW_BYTES = 1 << 21
_LANE_BYTES = 128
_MIN_VECTORIZED_LANES = 8


@dataclass(frozen=True)
class Automaton:
    """A byte-level DFA whose next state is `table[state, classes[byte]]`.

    Bit `i` of `accepts[state]` is set if the state accepts pattern `i`.
    """

    classes: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int  # State from which no match is possible, or -1 if there is none.

    def scan(self, data: np.ndarray, initial_state: int | None = None) -> np.ndarray:
        """Return the state after each byte of `data`, resuming from `initial_state` if given.

        The input is split into lanes that are scanned speculatively in parallel from the start
        state. A lane whose actual entry state differs is then rescanned until it converges with
        the speculative run, which usually takes one or two bytes.
        """
        # All runs converge at a separator, so a trailing one ensures that every rescan terminates.
        padding = (0, _LANE_BYTES - len(data) % _LANE_BYTES)
        symbols = self.classes.take(np.pad(data, padding, constant_values=SEPARATOR[0]))
        steps = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, np.int32)
        state = np.full(steps.shape[1], self.start, np.int32)
        num_classes = self.table.shape[1]
        state[0] = self.start if initial_state is None else initial_state
        for step, symbol in enumerate(steps):
            state = states[step] = self.table.take(state * num_classes + symbol)
        states = states.T.ravel()
        rescan_offsets = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(rescan_offsets) > _MIN_VECTORIZED_LANES:
            corrected = self.table[states[rescan_offsets - 1], symbols[rescan_offsets]]
            is_mismatch = corrected != states[rescan_offsets]
            states[rescan_offsets] = corrected
            rescan_offsets = rescan_offsets[is_mismatch] + 1
        for offset in rescan_offsets.tolist():
            while (
                corrected := self.table[states[offset - 1], symbols[offset]]
            ) != states[offset]:
                states[offset] = corrected
                offset += 1
        return states[: len(data)]

    def match_ends(
        self, data: np.ndarray, window_size: int = _WINDOW_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offsets and `accepts` bitmasks of matches in non-empty `data`.

        Scans `window_size` bytes at a time to bound state memory regardless of the input length.
        """
        state = self.start
        end_offsets = []
        accept_masks = []
        for offset in range(0, len(data), window_size):
            states = self.scan(data[offset : offset + window_size], state)
            match_indices = np.flatnonzero((self.accepts != 0).take(states))
            end_offsets.append(offset + match_indices + 1)
            accept_masks.append(self.accepts[states[match_indices]])
            state = states[-1]
        return np.concatenate(end_offsets), np.concatenate(accept_masks)

    def step(self, state: int, byte: int) -> int:
        return self.table.item(state, self.classes.item(byte))

    def match_lengths(self, data: Iterable[int]) -> Iterator[int]:
        """Yield the lengths of the accepted prefixes of `data` in ascending order."""
        state = self.start
        if self.accepts[state]:
            yield 0
        for length, byte in enumerate(data, 1):
            state = self.step(state, byte)
            if state == self.dead:
                return
            if self.accepts[state]:
                yield length


class _Fragment(NamedTuple):
    """A subpattern's first and last position bitsets, and whether it matches the empty string."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte set occurrence in the patterns, plus start state 0."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.matches = [[False] * 256]
        self.follow = [0]

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return its accepting positions as a bitset."""
        parsed = _parser.parse(pattern.encode())
        return self._then(
            _Fragment(False, 1, 1), self._sequence(parsed, parsed.state.flags)
        ).last

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
        )

    def _sequence(self, nodes: Iterable[tuple], flags: int) -> _Fragment:
        fragment = _Fragment()
        for node in list(nodes)[:: -1 if self.backwards else 1]:
            fragment = self._then(fragment, self._node(node, flags))
        return fragment

    def _node(self, node: tuple, flags: int) -> _Fragment:
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.ANY | _parser.IN, _):
                return self._byte_set(node, flags)
            case (_parser.SUBPATTERN, (_, added_flags, removed_flags, body)):
                return self._sequence(body, (flags | added_flags) & ~removed_flags)
            case (_parser.BRANCH, (_, branches)):
                alternation = _Fragment(optional=False)
                for branch in branches:
                    fragment = self._sequence(branch, flags)
                    alternation = _Fragment(
                        *(old | new for old, new in zip(alternation, fragment))
                    )
                return alternation
            case (_parser.MAX_REPEAT, (min_count, max_count, body)):
                return self._repeat(body, min_count, max_count, flags)
        raise ValueError(f"{node[0]} cannot be part of a deterministic automaton")

    def _byte_set(self, node: tuple, flags: int) -> _Fragment:
        regex = _compiler.compile(_parser.SubPattern(_parser.State(), [node]), flags)
        all_bytes = (bytes([value]) for value in range(256))
        self.matches.append(
            [byte != SEPARATOR and bool(regex.match(byte)) for byte in all_bytes]
        )
        position_mask = 1 << len(self.follow)
        self.follow.append(0)
        return _Fragment(False, position_mask, position_mask)

    def _repeat(
        self, body: Iterable[tuple], min_count: int, max_count: int, flags: int
    ) -> _Fragment:
        is_unbounded = max_count == _parser.MAXREPEAT
        num_copies = max(min_count, 1) if is_unbounded else max_count
        suffix = _Fragment()
        for index in reversed(range(num_copies)):
            fragment = self._sequence(body, flags)
            if is_unbounded and index == num_copies - 1:
                self._then(fragment, fragment)
            suffix = self._then(fragment, suffix)
            suffix = suffix._replace(optional=suffix.optional or index >= min_count)
        return suffix


def _determinize(
    follow: Sequence[int], class_masks: Sequence[int], restart: int
) -> tuple[list[int], np.ndarray]:
    """Return the reachable position sets and their transition table, using subset construction.

    `class_masks` contains the bitset of matching positions for each byte class.
    """
    subsets, state_ids, table = [1], {1: 0}, []
    while len(table) < len(subsets):
        reachable = 0
        for position in _iter_set_bits(subsets[len(table)]):
            reachable |= follow[position]
        targets = [reachable & class_mask | restart for class_mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"over {MAX_STATES} states are needed; use fewer counted repeats"
            )
        table.append([state_ids[target] for target in targets])
    return subsets, np.array(table, np.int32)


def _find_equivalent_states(table: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Return the equivalence class ID of each state, using Moore's partition refinement."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([blocks, blocks[table]])
        ids: dict[bytes, int] = {}
        refined = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
        if refined.max() == blocks.max():
            return refined
        blocks = refined


def compile_automaton(
    patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile `patterns` into a single minimal DFA using subset construction.

    Patterns use Python's bytes regex syntax. Anchors, lookarounds, backreferences and lazy
    quantifiers are not supported. With `anywhere`, a match may start at any offset. With
    `backwards`, the automaton matches reversed input.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(backwards)
    end_masks = [nfa.add_pattern(pattern) for pattern in patterns]
    columns, classes = np.unique(np.array(nfa.matches).T, axis=0, return_inverse=True)
    class_masks = [
        sum(1 << pos for pos in np.flatnonzero(column).tolist()) for column in columns
    ]
    subsets, table = _determinize(nfa.follow, class_masks, restart=int(anywhere))
    accepts = np.array(
        [
            sum(1 << bit for bit, mask in enumerate(end_masks) if mask & subset)
            for subset in subsets
        ]
    )
    blocks = _find_equivalent_states(table, accepts)
    representatives = np.unique(blocks, return_index=True)[1]
    return Automaton(
        classes=classes.astype(np.uint8),
        table=blocks[table[representatives]].astype(np.int32),
        accepts=accepts[representatives],
        start=int(blocks[0]),
        dead=-1 if anywhere else int(blocks[subsets.index(0)]),
    )
