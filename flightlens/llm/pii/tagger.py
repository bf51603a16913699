"""Character-level PII tagger: training on labelled spans and inference on texts of any length."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flightlens.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from flightlens.llm.pii.network import Network, viterbi
from flightlens.llm.pii.patterns import PII_KINDS, Span

# Major Unicode categories. Non-ASCII characters are encoded by category only, and all ASCII digits share one id.
_UNICODE_CATEGORIES = "LMNPSZC"
_PADDING_ID = 128 + len(_UNICODE_CATEGORIES)
# BIO tagging: tag 0 is "outside", followed by a "begin" and an "inside" tag for each PII kind.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
_WINDOWS_PER_BATCH = 1024


class Example(NamedTuple):
    """A training text with all of its PII spans labelled."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Training:
    """Network and Adam hyperparameters. Each step uses a batch of ``windows`` windows of ``window`` characters."""

    embedding: int = 7
    hidden: int = 12
    steps: int = 400
    windows: int = 48
    window: int = 72
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class Tagger:
    """A trained tagger that processes windows of ``core`` characters with ``margin`` characters of context per side."""

    network: Network
    core: int = 288
    margin: int = 24

    @classmethod
    def train(
        cls, examples: Sequence[Example], config: Training = Training()
    ) -> Tagger:
        """Fit the network by maximum likelihood, sampling half of each batch around labelled spans."""
        rng = np.random.default_rng(config.seed)
        char_ids, text_starts = _encode_with_padding(
            [example.text for example in examples], config.window
        )
        tags = np.zeros(len(char_ids), np.int8)
        for offset, example in zip(text_starts, examples):
            for kind, start, end in example.spans:
                tags[offset + start : offset + end] = 2 + 2 * PII_KINDS.index(kind)
                tags[offset + start] -= 1
        pools = [
            np.flatnonzero(np.r_[True, mask[1:]])
            for mask in (tags > 0, char_ids != _PADDING_ID)
        ]
        window_offsets = np.arange(config.window)[:, None] - config.window // 2

        network = Network.initial(
            _PADDING_ID + 1, _NUM_TAGS, config.embedding, config.hidden, rng
        )
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            positions = window_offsets + np.concatenate(
                [rng.choice(pool, config.windows // 2) for pool in pools]
            )
            _, gradients = network.loss_and_gradient(
                char_ids[positions], tags[positions]
            )
            clip_scale = 5 / max(
                5,
                np.sqrt(
                    sum(float(np.square(gradient).sum()) for gradient in gradients)
                ),
            )
            lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += 0.1 * (clip_scale * gradient - m)
                v += 0.01 * ((clip_scale * gradient) ** 2 - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )
        return cls(network)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted PII spans for each text.

        Each window is first decoded independently. Overlapping windows may disagree, so every contiguous region that
        any window tagged is decoded again as a whole, even if it crosses several windows. In this second pass, each
        character uses the emission scores from the window whose core contains it.
        """
        char_ids, text_starts = _encode_with_padding(texts, self.core + self.margin)
        window_counts = np.array(
            [-(-len(text) // self.core) for text in texts], np.int64
        )
        core_starts = (
            np.repeat(text_starts, window_counts)
            + concat_ranges(0, window_counts) * self.core
        )
        positions = self._proposed_places(char_ids, core_starts)
        scores = self._scores_at(positions, char_ids, core_starts)
        spans: list[list[Span]] = [[] for _ in texts]
        bounds = [
            *np.flatnonzero(run_start_mask(positions - np.arange(len(positions)))),
            len(positions),
        ]
        for start, end in zip(bounds, bounds[1:]):
            text_idx = np.searchsorted(text_starts, positions[start], "right") - 1
            tags = viterbi(scores[start:end, :, None], self.network.transitions)[:, 0]
            spans[text_idx] += _tags_to_spans(
                tags, int(positions[start] - text_starts[text_idx])
            )
        return spans

    def _proposed_places(
        self, char_ids: np.ndarray, core_starts: np.ndarray
    ) -> np.ndarray:
        """Return the character positions that fall inside a span on the Viterbi path of any window."""
        is_candidate = np.zeros(len(char_ids), bool)
        for window_starts, scores in self._windows(char_ids, core_starts):
            step, window_idx = np.nonzero(viterbi(scores, self.network.transitions))
            is_candidate[window_starts[window_idx] + step] = True
        return np.flatnonzero(is_candidate & (char_ids != _PADDING_ID))

    def _scores_at(
        self, positions: np.ndarray, char_ids: np.ndarray, core_starts: np.ndarray
    ) -> np.ndarray:
        """Return the emission scores at ``positions``, recomputed to avoid storing scores for every character."""
        needed_cores, window_idx = np.unique(
            core_starts[np.searchsorted(core_starts, positions, "right") - 1],
            return_inverse=True,
        )
        result = np.empty((len(positions), _NUM_TAGS), np.float32)
        batch_start = 0
        for window_starts, scores in self._windows(char_ids, needed_cores):
            batch_slice = slice(
                *np.searchsorted(
                    window_idx, [batch_start, batch_start + len(window_starts)]
                )
            )
            local_idx = window_idx[batch_slice] - batch_start
            batch_start = batch_start + len(window_starts)
            result[batch_slice] = scores[
                positions[batch_slice] - window_starts[local_idx], :, local_idx
            ]
        return result

    def _windows(
        self, char_ids: np.ndarray, core_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and emission scores for the windows around the given cores."""
        windows = np.lib.stride_tricks.sliding_window_view(
            char_ids, self.core + 2 * self.margin
        )
        for batch_start in range(0, len(core_starts), _WINDOWS_PER_BATCH):
            window_starts = (
                core_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
                - self.margin
            )
            yield window_starts, self.network.emissions(
                np.ascontiguousarray(windows[window_starts].T)
            )


def _encode_with_padding(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one array of character ids, with ``padding`` pad ids around each text, and each text's start offset."""
    code_points = to_code_points("".join(texts))
    char_ids = code_points.astype(np.uint8)
    char_ids[(code_points >= ord("0")) & (code_points <= ord("9"))] = ord("0")
    non_ascii, inverse = np.unique(code_points[code_points >= 128], return_inverse=True)
    categories = [
        128 + _UNICODE_CATEGORIES.index(unicodedata.category(chr(code_point))[0])
        for code_point in non_ascii
    ]
    char_ids[code_points >= 128] = np.array(categories, np.uint8)[inverse]
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    text_starts = offsets[:-1] + padding * np.arange(1, len(offsets))
    padded = np.full(len(char_ids) + padding * (len(texts) + 2), _PADDING_ID, np.uint8)
    for text_start, start, end in zip(text_starts, offsets, offsets[1:]):
        padded[text_start : text_start + end - start] = char_ids[start:end]
    return padded, text_starts


def _tags_to_spans(tags: np.ndarray, offset: int) -> Iterator[Span]:
    kinds = (tags + 1) // 2
    bounds = [
        *np.flatnonzero(run_start_mask(kinds) | (tags % 2 == 1)).tolist(),
        len(tags),
    ]
    for start, end in zip(bounds, bounds[1:]):
        if kinds[start]:
            yield Span(PII_KINDS[kinds[start] - 1], offset + start, offset + end)
