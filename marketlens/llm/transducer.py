"""A minimal acyclic transducer (Mihov and Maurel, 2001) that maps words to lists of ids, stored in one flat file.

Each word is a path with one arc per byte plus an end-of-word arc, and its ids are the outputs along that path. Outputs
are pushed towards the start state and equivalent states are merged, so words share suffixes as well as prefixes. The
file is memory-mapped, so all workers on a machine share a single copy.

The file contains little-endian 32-bit integers: the start state and the number of arcs; the arc keys (state and label)
in ascending order; the arc targets; the output offsets; and the outputs.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    get_string_buffers,
)

# Label 0 is reserved for the end of a word, so a byte's label is its value plus one.
_END_OF_WORD = 0
_NUM_LABELS = 257


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of words to ids into a serialized transducer."""
    # Ids of finalized states, keyed by their (label, output, target) arcs. State 0 is the accepting state.
    state_ids: dict[tuple, int] = {(): 0}
    # Arcs of the pending states along the previous word. Words are sorted, so a popped state never changes again.
    pending_states, previous_word = [[]], b""

    def finalize_states(depth: int) -> None:
        while len(pending_states) > depth + 1:
            arcs = pending_states.pop()
            common_output = commonprefix([output for _, output, _ in arcs])
            state = tuple(
                [
                    (label, output[len(common_output) :], target)
                    for label, output, target in arcs
                ]
            )
            pending_states[-1].append(
                (
                    previous_word[len(pending_states) - 1] + 1,
                    common_output,
                    state_ids.setdefault(state, len(state_ids)),
                )
            )

    for word in sorted(entries):
        depth = len(commonprefix([previous_word, word]))
        finalize_states(depth)
        pending_states += [[] for _ in word[depth:]]
        pending_states[-1].append((_END_OF_WORD, tuple(entries[word]), 0))
        previous_word = word
    finalize_states(0)
    start_state = state_ids.setdefault(tuple(pending_states[0]), len(state_ids))

    keys = [
        state_id * _NUM_LABELS + label
        for arcs, state_id in state_ids.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in state_ids for _, _, target in arcs]
    outputs = [output for arcs in state_ids for _, output, _ in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs])
    ids = [token_id for output in outputs for token_id in output]
    return b"".join(
        np.array(section, "<u4").tobytes()
        for section in ([start_state, len(keys)], keys, targets, offsets, ids)
    )


class Transducer:
    """A compiled transducer backed by a memory-mapped file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<u4", "r"))
        self._start, self.arcs = data[:2].tolist()
        sections = np.split(data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1])
        self._keys, self._targets, self._offsets, self._ids = sections

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the id count per word (0 if unknown), using a vectorized traversal."""
        utf8, offsets = get_string_buffers(words)
        labels = np.insert(utf8.astype(np.uint32) + 1, offsets[1:], _END_OF_WORD)
        label_offsets = offsets + np.arange(len(offsets))
        # Track the arc followed for each label and whether each word was found.
        label_arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words))
        states = np.full(len(words), self._start, np.uint32)
        positions = label_offsets[:-1]
        while len(active_words) and self.arcs:
            search_keys = states * _NUM_LABELS + labels[positions]
            arcs = label_arcs[positions] = np.minimum(
                np.searchsorted(self._keys, search_keys), self.arcs - 1
            )
            has_arc = self._keys[arcs] == search_keys
            at_end = labels[positions] == _END_OF_WORD
            is_known[active_words[has_arc & at_end]] = True
            is_active = has_arc & ~at_end
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        path_lengths = np.diff(label_offsets) * is_known
        path = label_arcs[concat_ranges(label_offsets[:-1], path_lengths)]
        output_starts = self._offsets[path].astype(np.int64)
        output_lengths = self._offsets[path + 1] - output_starts
        return self._ids[concat_ranges(output_starts, output_lengths)], row_sums(
            output_lengths, lengths_to_offsets(path_lengths)
        )
