"""Unigram subword model (Kudo 2018), marginalised over all segmentations of a word.

A lattice has a state before each byte and an edge for each piece that matches at that position.
Every byte is also a piece, so every word has a path. Lattices are batched into one flat array.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from moodline.llm.words import raw_bytes

# SentencePiece encodes the space before a word as this character.
_WORD_START = "▁"
_WORD_PATTERN = re.compile(rb" ?\S*")
_BYTES_PER_LATTICE = 1 << 17
_SECTION_BYTES = 4096


@dataclass(frozen=True)
class SubwordModel:
    """Subword pieces stored in a byte trie, with a natural log probability for each node.

    The root is node 0, and ``steps[i]`` is the transition to node ``i + 1``, encoded as
    ``parent_id * 256 + byte``. A node that is only a prefix of other pieces has probability 0.
    """

    steps: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> SubwordModel:
        """Build a model from relative piece weights. A leading space marks the start of a word.

        Missing single bytes get the minimum weight. Pieces containing any other whitespace cannot
        match a word and are dropped.
        """
        pieces = {bytes([byte]): min(weights.values()) for byte in range(256)} | dict(
            weights
        )
        pieces = {
            piece: weight
            for piece, weight in pieces.items()
            if _WORD_PATTERN.fullmatch(piece)
        }
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        bfs_order = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node_id for node_id, prefix in enumerate(bfs_order)}
        edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        log_weights = np.full(len(nodes), -np.inf)
        log_weights[[nodes[piece] for piece in pieces]] = np.log(list(pieces.values()))
        return cls(edges, log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> SubwordModel:
        """Load pieces and scores from a local SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=str(path))
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        scores = np.array(sp.get_score(ids))
        if np.all(scores == np.round(scores)):
            weights = 1 / (1 + np.searchsorted(np.sort(-scores), -scores))
        else:
            weights = np.exp(scores)
        pieces = (
            piece.replace(_WORD_START, " ").encode() for piece in sp.id_to_piece(ids)
        )
        return cls.from_weights(dict(zip(pieces, weights, strict=True)))

    def reweighted(self, counts: np.ndarray, prior_strength: float) -> SubwordModel:
        """Re-estimate weights from counts plus ``prior_strength`` pseudocounts from this model."""
        weights = counts + prior_strength * np.exp(self.log_weights)
        with np.errstate(divide="ignore"):
            return replace(self, log_weights=np.log(weights / weights.sum()))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        batch_log_probs = [
            lattice.forward()[lattice.ends] for _, lattice in self._lattices(words)
        ]
        return np.concatenate([np.zeros(0), *batch_log_probs])

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each node's piece over all segmentations of the words."""
        counts = np.zeros(len(self.log_weights))
        for batch_slice, lattice in self._lattices(words):
            log_alpha = lattice.forward()
            log_beta = lattice.backward()
            log_scales = np.log(word_counts[batch_slice]) - log_alpha[lattice.ends]
            log_alpha += np.repeat(log_scales, lattice.ends - lattice.starts + 1)
            for length, nodes in enumerate(lattice.nodes, 1):
                pos = np.flatnonzero(nodes)
                edge_counts = np.exp(
                    log_alpha[pos]
                    + self.log_weights[nodes[pos]]
                    + log_beta[pos + length]
                )
                counts += np.bincount(nodes[pos], edge_counts, len(counts))
        return counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        batch_ids = (
            lengths_to_offsets(pc.binary_length(words).to_numpy() + 2)[:-1]
            // _BYTES_PER_LATTICE
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch_ids)), len(words)]
        ):
            yield slice(start, end), _Lattice(self, words[start:end])


class _Lattice:
    """Batched segmentation lattice. Each word's states span ``starts`` to ``ends``, inclusive.

    ``nodes[length - 1, state]`` is the trie node matching ``length`` bytes from ``state``, or 0.
    """

    def __init__(self, model: SubwordModel, words: pa.Array) -> None:
        # No piece contains a newline, so edges never cross word boundaries.
        data, offsets = raw_bytes(pc.binary_join_element_wise(" ", words, "\n", ""))
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self._log_weights = model.log_weights

        children = np.arange(1, len(model.steps) + 1)
        layers = []
        pos = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(pos):
            nodes = lookup_sorted(
                model.steps, children, nodes * 256 + data[pos + len(layers)], 0
            )
            pos, nodes = pos[nodes > 0], nodes[nodes > 0]
            layers.append(np.zeros(len(data), np.int32))
            layers[-1][pos] = nodes
        self.nodes = np.array(layers[:-1])

    def forward(self) -> np.ndarray:
        """Return the log of the total weight of all paths from the word start to each state."""
        return self._sweep(self.starts, 1)

    def backward(self) -> np.ndarray:
        """Return the log of the total weight of all paths from each state to the word end."""
        return self._sweep(self.ends, -1)

    def _sweep(self, origins: np.ndarray, direction: int) -> np.ndarray:
        """Run a vectorised pass over all words, one byte per step, skipping finished words.

        Very long words would become stragglers, so they are split into sections processed together.
        """
        log_probs = np.zeros(self.nodes.shape[1] + len(self.nodes))
        n_sections, sizes = np.divmod(self.ends - self.starts, _SECTION_BYTES)
        stride = direction * _SECTION_BYTES
        sections = np.repeat(origins, n_sections) + stride * concat_ranges(
            0, n_sections
        )
        if len(sections):
            self._bridge(log_probs, sections, direction)

        sort_idx = np.argsort(sizes)
        origins = np.append((origins + stride * n_sections)[sort_idx], sections)
        sizes = np.append(sizes[sort_idx], np.full(len(sections), _SECTION_BYTES))
        for step in range(1, sizes[-1] + 1):
            targets = origins[sizes.searchsorted(step) :] + direction * step
            sources, log_weights = self._edges(
                targets, direction, None if len(sections) else step
            )
            path_scores = log_probs[sources] + log_weights
            max_scores = path_scores.max(axis=0)
            log_probs[targets] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_probs[: self.nodes.shape[1]]

    def _bridge(
        self, log_probs: np.ndarray, sections: np.ndarray, direction: int
    ) -> None:
        """Fill in ``log_probs`` for each section's final states, which seed the next section.

        ``transfer[i, j, section]`` sums the paths from the j-th state before a section to its i-th
        last state. These matrices are computed for all sections at once, then applied sequentially.
        """
        lags = np.arange(len(self.nodes))
        transfer = np.where(lags[:, None] == lags, 0.0, -np.inf)[..., None].repeat(
            len(sections), 2
        )
        for step in range(1, _SECTION_BYTES + 1):
            _, log_weights = self._edges(sections + direction * step, direction)
            new_row = np.logaddexp.reduce(
                transfer + log_weights[:, None], axis=0, keepdims=True
            )
            transfer = np.concatenate([new_row, transfer[:-1]])
        for idx, entries in enumerate(sections[:, None] - direction * lags):
            exits = entries + direction * _SECTION_BYTES
            log_probs[exits] = np.logaddexp.reduce(
                transfer[..., idx] + log_probs[entries], axis=1
            )

    def _edges(
        self, targets: np.ndarray, direction: int, max_length: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the source states and log weights of edges into ``targets``, by piece length."""
        lengths = np.arange(1, len(self.nodes) + 1)[:max_length, None]
        sources = targets - direction * lengths
        return (
            sources,
            self._log_weights[self.nodes[lengths - 1, np.minimum(targets, sources)]],
        )
