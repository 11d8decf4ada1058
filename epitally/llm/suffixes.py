"""A sparse suffix array for finding repeated windows within a single task.

A *window* is a substring of the minimum repeat length. Sorting one suffix per window would shuffle
hundreds of times the corpus size. Instead, each window selects a content-defined *anchor* (a
minimizer), so identical windows select the same offset. Adjacent windows usually share an anchor,
and the suffix starting there represents them all. Its *key* is the longest prefix contained in
every window that it can represent.

When many suffixes share a key, each is split into two that represent half as many windows and so
have longer keys. After the last split, a suffix represents one window, and its key is that window.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from epitally.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    concat_ranges,
    run_lengths,
    mark_run_starts,
)

ANCHOR_BYTES = 24
# A suffix starts at ``head`` in the task's buffer and at ``position`` in its document. Its windows
# start ``nearest`` to ``farthest`` bytes before it. ``level`` is the number of times it was split.
SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("checksum", "<u4"),
        ("position", "<i4"),
        ("head", "<i8"),
        ("nearest", "<i4"),
        ("farthest", "<i4"),
        ("level", "i1"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("checksum", "<u4"), ("start", "<i4"), ("end", "<i4")]
)
BYTE_STEPS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def max_windows_per_level(window: int) -> list[int]:
    """Return the maximum number of windows per suffix at each level. The last entry is 1."""
    max_windows = [window - min(window, ANCHOR_BYTES) + 1]
    while max_windows[-1] > 1:
        max_windows.append((max_windows[-1] + 1) // 2)
    return max_windows


def multikey_quicksort(
    view: np.ndarray, offsets: np.ndarray, key_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Argsort suffixes by their first ``key_bytes`` bytes and mark where each new key starts.

    This is Bentley and Sedgewick's three-way radix quicksort with eight-byte characters. All
    unsorted segments are partitioned at once. Suffixes equal to their pivot advance to the next
    character, and the rest are compared with a new pivot at the same depth.
    """
    order = np.arange(len(offsets))
    depth = np.zeros(len(offsets), np.int64)
    is_start = order == 0
    rng = np.random.default_rng(0)
    active = order.copy()
    while len(active):
        segment_starts = np.flatnonzero(is_start[active])
        sizes = np.diff(segment_starts, append=len(active))
        excess_bytes = np.maximum(0, depth[active] + 8 - key_bytes).astype(np.uint64)
        characters = view[offsets[order[active]] + depth[active]] >> excess_bytes * 8
        pivot = np.repeat(characters[segment_starts + rng.integers(sizes)], sizes)
        side = (characters >= pivot).astype(np.int64) + (characters > pivot)
        partition_ids = np.repeat(3 * segment_starts, sizes) + side
        permutation = np.argsort(partition_ids, kind="stable")
        order[active] = order[active][permutation]
        is_start[active] = mark_run_starts(partition_ids[permutation])
        depth[active] += 8 * (side[permutation] == 1)
        active = active[
            (run_lengths(is_start[active]) > 1) & (depth[active] < key_bytes)
        ]
    return order, is_start


@dataclass(frozen=True)
class TextBuffer:
    """The byte buffer that a task's suffixes point into."""

    data: bytes

    @cached_property
    def forward(self) -> np.ndarray:
        """A big-endian uint64 view of the eight bytes starting at each position."""
        return self._padded[8:]

    @cached_property
    def backward(self) -> np.ndarray:
        """A little-endian uint64 view of the eight bytes preceding each position."""
        return self._padded.view("<u8")

    @cached_property
    def _padded(self) -> np.ndarray:
        return sliding_uint64_view(bytes(8) + self.data, ">")


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes at the same split level."""

    text: TextBuffer
    rows: np.ndarray
    window: int
    level: int = 0

    @classmethod
    def anchored(
        cls, data: bytes, offsets: np.ndarray, window: int
    ) -> tuple["Suffixes", np.ndarray]:
        """Return suffixes for all windows between consecutive offsets, and their segment indices."""
        window_counts = np.maximum(0, np.diff(offsets) - window + 1)
        window_starts = concat_ranges(offsets[:-1], window_counts)
        anchors = (
            _select_anchors(data, window)[window_starts]
            if len(window_starts)
            else window_starts
        )
        is_run_start = mark_run_starts(anchors)
        rows = np.zeros(is_run_start.sum(), SUFFIX_DTYPE)
        rows["head"] = anchors[is_run_start]
        rows["farthest"] = rows["head"] - window_starts[is_run_start]
        rows["nearest"] = rows["head"] - window_starts[np.roll(is_run_start, -1)]
        return (
            cls(TextBuffer(data), rows, window),
            np.searchsorted(offsets, rows["head"], "right") - 1,
        )

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, index: np.ndarray) -> "Suffixes":
        return replace(self, rows=self.rows[index])

    @property
    def key_bytes(self) -> int:
        """The key length in bytes at this level."""
        return self.window - max_windows_per_level(self.window)[self.level] + 1

    @property
    def whole(self) -> bool:
        """Whether each key covers a full window, so that equal keys are repeats."""
        return self.key_bytes == self.window

    def keys(self) -> np.ndarray:
        """Return the keys as fixed-width byte strings."""
        if not len(self):
            return np.empty(0, f"S{self.key_bytes}")
        substrings = sliding_window_view(
            np.frombuffer(self.text.data, np.uint8), self.key_bytes
        )
        return substrings[self.rows["head"]].view(f"S{self.key_bytes}").ravel()

    def contexts(self) -> list[bytes]:
        """Return the bytes covered by each suffix's windows."""
        starts = self.rows["head"] - self.rows["farthest"]
        ends = self.rows["head"] - self.rows["nearest"] + self.window
        return [
            self.text.data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def halved(self) -> "Suffixes":
        """Split the suffixes into next-level suffixes that represent the same windows."""
        half = max_windows_per_level(self.window)[self.level + 1]
        near = self.rows[self.rows["nearest"] < half]
        far = self.rows[self.rows["farthest"] >= half]
        near["farthest"] = np.minimum(near["farthest"], half - 1)
        far["nearest"] = np.maximum(far["nearest"], half)
        for field in ("position", "head", "nearest", "farthest"):
            far[field] -= half
        rows = np.concatenate([near, far])
        rows["level"] = self.level + 1
        return replace(self, rows=rows, level=self.level + 1)

    def compared(self) -> tuple[np.ndarray, "Suffixes", np.ndarray]:
        """Sort by key and extend matches between adjacent suffixes in both directions.

        Returns the spans of windows shared by adjacent suffixes; the suffixes in key order, except
        those whose windows all occur in their predecessor; and a mask of the remaining suffixes
        that may still share a window with a non-adjacent suffix.
        """
        order, is_run_start = multikey_quicksort(
            self.text.forward, self.rows["head"], self.key_bytes
        )
        rows = self.rows[order]
        right_indices = np.flatnonzero(~is_run_start)
        left = rows[right_indices - 1]
        right = rows[right_indices]
        offsets = left["head"], right["head"]
        forward_limits = self.window - np.maximum(left["nearest"], right["nearest"])
        backward_limits = np.minimum(left["farthest"], right["farthest"])
        nearest = self.window - _count_matching_bytes(
            self.text.forward, *offsets, forward_limits, step=8
        )
        farthest = _count_matching_bytes(
            self.text.backward, *offsets, backward_limits, step=-8
        )
        has_match = nearest <= farthest
        spans = [
            self._spans(side, nearest, farthest)[has_match] for side in (left, right)
        ]
        keep_mask = np.ones(len(rows), bool)
        keep_mask[right_indices] = (nearest > right["nearest"]) | (
            farthest < right["farthest"]
        )
        is_unresolved = (run_lengths(is_run_start) > 2)[keep_mask] & (
            run_lengths(is_run_start[keep_mask]) > 1
        )
        return np.concatenate(spans), replace(self, rows=rows[keep_mask]), is_unresolved

    def _spans(
        self, rows: np.ndarray, nearest: np.ndarray, farthest: np.ndarray
    ) -> np.ndarray:
        spans = np.zeros(len(rows), SPAN_DTYPE)
        spans["doc_id"], spans["checksum"] = rows["doc_id"], rows["checksum"]
        spans["start"] = rows["position"] - farthest
        spans["end"] = rows["position"] - nearest + self.window
        return spans


def _select_anchors(data: bytes, window: int) -> np.ndarray:
    """Return each window's minimizer: the leftmost candidate anchor with the smallest hash."""
    n_candidates = max_windows_per_level(window)[0]
    excess_bits = 8 * max(0, 8 - window)
    minimizers = (sliding_uint64_view(data) << excess_bits) * GOLDEN_GAMMA
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return minimizers.astype(np.uint32)


def _count_matching_bytes(
    view: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Count matching bytes from each offset pair in the direction of ``step``, up to ``limits``."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    shift = 0
    while len(active):
        difference = view[left[active] + shift] ^ view[right[active] + shift]
        lengths[active] += 8 - np.searchsorted(BYTE_STEPS, difference, "right")
        active = active[(difference == 0) & (lengths[active] < limits[active])]
        shift = shift + step
    return np.minimum(lengths, limits)
