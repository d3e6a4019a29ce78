"""Compile multiple regular expressions into a single minimal byte-level DFA."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern accepts it, so it is a safe text delimiter.
SEPARATOR = 0xFF
LANE_BYTES = 509
MAX_PATTERNS = 63
MAX_STATES = 50_000


@dataclass(frozen=True)
class Automaton:
    """A table-driven deterministic finite automaton (DFA) with start state 0.

    Attributes:
        classes: Maps each byte value to its column in `transitions`.
        transitions: The next state, indexed by current state and byte class.
        accepts: For each state, a bitmask of the patterns it accepts.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes for a vectorized pass that speculatively runs each lane from
        the start state. Lanes whose actual entry state differs are then recomputed until they
        converge with the speculative result.
        """
        num_lanes = len(data) // LANE_BYTES + 1
        classes = np.frombuffer(
            data.ljust(num_lanes * LANE_BYTES).translate(self.classes), np.uint8
        )
        num_classes = self.transitions.shape[1]
        table = self.transitions.ravel()
        lane_states = np.empty((LANE_BYTES, num_lanes), np.int32)
        state = np.zeros(num_lanes, np.int32)
        for step, column in enumerate(classes.reshape(num_lanes, LANE_BYTES).T):
            lane_states[step] = state = table.take(state * num_classes + column)

        states = lane_states.T.ravel()[: len(data)]
        offset = 0
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            offset = max(offset, lane_start)
            while offset < len(data):
                actual_state = table.item(
                    states.item(offset - 1) * num_classes + classes.item(offset)
                )
                if actual_state == states.item(offset):
                    break
                states[offset] = actual_state
                offset += 1
        return states


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile an anchored DFA that runs from a match start and accepts at every possible end."""
    return _minimize(
        _determinize(_GlushkovAutomaton(patterns, backward=False), restart=False)
    )


def compile_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that takes reversed input and accepts at the first byte of every match."""
    return _minimize(
        _determinize(_GlushkovAutomaton(patterns, backward=True), restart=True)
    )


class _GlushkovAutomaton:
    """A Glushkov NFA, with one state per byte set in the patterns and no epsilon transitions."""

    def __init__(self, patterns: Sequence[str], backward: bool) -> None:
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
        self._direction = -1 if backward else 1
        self.reads: list[set[int]] = [set()]
        self.follows: list[set[int]] = [set()]
        self.accepts: dict[int, int] = {}
        for pattern_index, pattern in enumerate(patterns):
            tree = syntax.parse(pattern.encode("ascii"))
            last_states = self._add(tree, {0}, bool(tree.state.flags & re.IGNORECASE))
            if 0 in last_states:
                raise ValueError(f"{pattern!r} matches the empty text")
            self.accepts |= dict.fromkeys(last_states, 1 << pattern_index)

    def _add(
        self, nodes: Sequence, last_states: set[int], ignore_case: bool
    ) -> set[int]:
        """Append `nodes` to the NFA after `last_states`, and return their possible end states."""
        for opcode, value in list(nodes)[:: self._direction]:
            if opcode is syntax.SUBPATTERN and not (value[1] or value[2]):
                last_states = self._add(value[3], last_states, ignore_case)
            elif opcode is syntax.BRANCH:
                last_states = set().union(
                    *(
                        self._add(branch, last_states, ignore_case)
                        for branch in value[1]
                    )
                )
            elif opcode is syntax.MAX_REPEAT:
                last_states = self._add_repeat(*value, last_states, ignore_case)
            else:
                state = self._new_state(
                    _byte_set(opcode, value, ignore_case) - {SEPARATOR}
                )
                for predecessor in last_states:
                    self.follows[predecessor].add(state)
                last_states = {state}
        return last_states

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        nodes: Sequence,
        last_states: set[int],
        ignore_case: bool,
    ) -> set[int]:
        is_unbounded = max_count is syntax.MAXREPEAT
        for _ in range(min_count - is_unbounded):
            last_states = self._add(nodes, last_states, ignore_case)
        if is_unbounded:
            entry = self._new_state(set())
            end_states = self._add(nodes, {entry}, ignore_case)
            for state in last_states | end_states:
                self.follows[state] |= self.follows[entry]
            return (
                end_states
                if min_count and entry not in end_states
                else end_states | last_states
            )
        for _ in range(max_count - min_count):
            last_states = last_states | self._add(nodes, last_states, ignore_case)
        return last_states

    def _new_state(self, byte_set: set[int]) -> int:
        self.reads.append(byte_set)
        self.follows.append(set())
        return len(self.reads) - 1


def _byte_set(opcode: object, value: object, ignore_case: bool) -> set[int]:
    members = set()
    negated = opcode is syntax.NOT_LITERAL
    for item_opcode, item_value in value if opcode is syntax.IN else [(opcode, value)]:
        if item_opcode in (syntax.LITERAL, syntax.NOT_LITERAL):
            members.add(item_value)
        elif item_opcode is syntax.RANGE:
            members.update(range(item_value[0], item_value[1] + 1))
        elif item_opcode is syntax.NEGATE:
            negated = True
        else:
            raise ValueError(
                f"only literals, sets, groups and greedy repeats compile, not {item_opcode}"
            )
    if ignore_case:
        members.update(bytes(members).swapcase())
    return set(range(256)) - members if negated else members


def _determinize(nfa: _GlushkovAutomaton, restart: bool) -> Automaton:
    """Convert the NFA to a DFA using subset construction over byte equivalence classes."""
    states_by_byte = [
        frozenset(state for state, byte_set in enumerate(nfa.reads) if byte in byte_set)
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(states_by_byte))
    restart_states = frozenset({0} if restart else ())
    subsets = [frozenset({0})]
    subset_ids = {frozenset({0}): 0}
    transitions = []
    for subset in subsets:
        reachable = frozenset().union(*(nfa.follows[state] for state in subset))
        targets = [
            reachable & class_states | restart_states for class_states in classes
        ]
        for target in targets:
            if subset_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "too many states; check lengths afterwards instead of counting them"
            )
        transitions.append([subset_ids[target] for target in targets])
    accepts = [
        sum({nfa.accepts.get(state, 0) for state in subset}) for subset in subsets
    ]
    return Automaton(
        bytes(map(classes.index, states_by_byte)),
        np.array(transitions),
        np.array(accepts),
    )


def _minimize(automaton: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm: partition states by accept mask, then transitions."""
    signatures, num_blocks = automaton.accepts[:, None], 0
    while True:
        block_ids: dict[bytes, int] = {}
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if len(block_ids) == num_blocks:
            break
        signatures = np.column_stack([blocks, blocks[automaton.transitions]])
        num_blocks = len(block_ids)
    _, representatives = np.unique(blocks, return_index=True)
    transitions = blocks[automaton.transitions[representatives]].astype(np.int32)
    return Automaton(automaton.classes, transitions, automaton.accepts[representatives])
