"""Lattices of vocabulary pieces over many short tokens at once.

A text is cut into tokens that no piece needs to cross: a word with the spaces
before it, or white space.  The lattice of a token has a node between any two
bytes and an edge for every piece that fits.  Each single byte is a piece too,
so every text has a segmentation.  Equal tokens share one lattice, and numpy
walks all lattices of a block of texts side by side.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece

TOKEN_CHARS = 32
TOKEN = re.compile(rf" {{0,{TOKEN_CHARS // 2}}}\S{{1,{TOKEN_CHARS}}}|\s{{1,{TOKEN_CHARS}}}")
SPACE = "▁"
# Smaller sums of weights may have lost digits.
SMALLEST = 1e-280


@dataclass
class Vocabulary:
    """Pieces of a public SentencePiece model as a byte trie.

    ``pieces`` has the bytes of each id, with plain spaces; control pieces are
    empty and never used.  ``rank`` orders the pieces from common to rare: the
    model lists them in the order in which they were merged, with the single
    bytes last, as a fallback.
    """

    pieces: list[bytes]
    rank: np.ndarray
    step: np.ndarray
    piece_at: np.ndarray

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids = [], []
        for i in range(model.vocab_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids.append(i)
                pieces.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                pieces.append(name.replace(SPACE, " ").encode())
        usual = [i for i in range(len(pieces)) if pieces[i] and i not in set(byte_ids)]
        usual.sort(key=lambda i: -model.get_score(i))
        rank = np.zeros(len(pieces), np.int64)
        rank[usual + byte_ids] = np.concatenate(
            [np.arange(1, len(usual) + 1), np.full(len(byte_ids), 8 * len(pieces))]
        )
        # Children of inner nodes only get rows, so inner nodes come first.
        known = {pieces[i]: i for i in [*byte_ids, *usual]}
        prefixes = {p[:k] for p in known for k in range(len(p))}
        nodes = {p: i for i, p in enumerate([b"", *sorted(prefixes - {b""}), *sorted(set(known) - prefixes)])}
        step = np.zeros((len(prefixes), 256), np.int32)
        piece_at = np.full(len(nodes), -1, np.int32)
        for p, node in nodes.items():
            piece_at[node] = known.get(p, -1)
            if p:
                step[nodes[p[:-1]], p[-1]] = node
        return Vocabulary(pieces, rank, step, piece_at)


def tokens(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct tokens, index of each token in them, tokens in each text)."""
    found = [TOKEN.findall(t) for t in texts]
    counts = np.array([len(x) for x in found], np.int64)
    held = np.empty(int(counts.sum()), object)
    held[:] = [w for x in found for w in x]
    index, distinct = pd.factorize(held)
    return [w.encode() for w in distinct], index, counts


@dataclass
class Lattice:
    """Edges (start, end, piece), sorted by their distance from the token's
    first node and by end; ``levels`` cuts them by that distance."""

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    levels: np.ndarray

    @staticmethod
    def build(distinct: list[bytes], vocabulary: Vocabulary) -> Lattice:
        sizes = np.array([len(w) for w in distinct], np.int64)
        text = np.frombuffer(b"".join(distinct), np.uint8)
        # A token of n bytes has n + 1 nodes.
        first = np.cumsum(sizes + 1) - sizes - 1
        token = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        begin = np.arange(len(text), dtype=np.int32)
        left = np.cumsum(sizes).astype(np.int32)[token] - begin
        node = begin + token
        steps, inner, state, edges = vocabulary.step.ravel(), len(vocabulary.step), np.zeros(len(text), np.int32), []
        length = 0
        while len(begin):
            state = steps.take(state * 256 + text.take(begin + length))
            length += 1
            piece = vocabulary.piece_at.take(state)
            hit = np.flatnonzero((piece >= 0) & (state > 0))
            edges.append((node.take(hit), np.full(len(hit), length, np.int32), piece.take(hit)))
            on = np.flatnonzero((state > 0) & (state < inner) & (left > length))
            begin, node, left, state = begin.take(on), node.take(on), left.take(on), state.take(on)
        start, size, piece = (np.concatenate([e[i] for e in edges] or [np.empty(0, np.int32)]) for i in range(3))
        end = start + size
        home = np.repeat(first.astype(np.int32), sizes + 1)
        # Stable sorts of small numbers are linear: by low, then high half of
        # the node, then by depth.
        order = np.argsort((end & 0xFFFF).astype(np.uint16), kind="stable")
        order = order.take(np.argsort((end >> 16).astype(np.uint16).take(order), kind="stable"))
        depth = (end - home.take(end)).astype(np.uint16)
        order = order.take(np.argsort(depth.take(order), kind="stable"))
        start, end, piece, depth = (x.take(order) for x in (start, end, piece, depth))
        levels = np.searchsorted(depth, np.arange(1, (int(depth[-1]) if len(depth) else 0) + 2, dtype=np.uint16))
        return Lattice(first, first + sizes, start, end, piece, levels)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Logarithm of the summed weight of all segmentations up to each node;
        ``weights`` has a row for each piece and a column for each model."""
        nodes = int(self.last[-1]) + 1 if len(self.last) else 0
        total = np.zeros((nodes, weights.shape[1]))
        total[self.first] = 1.0
        for a, b in zip(self.levels[:-1], self.levels[1:], strict=True):
            end = self.end[a:b]
            if len(end):
                cut = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
                total[end[cut]] = np.add.reduceat(total[self.start[a:b]] * weights[self.piece[a:b]], cut, axis=0)
        small = np.zeros(nodes, bool)
        for column in total.T:
            small |= column < SMALLEST
        np.log(total, out=total, where=total > 0)
        if small.any():
            self._forward_logarithms(total, weights, np.logical_or.reduceat(small, self.first))
        return total

    def _forward_logarithms(self, total: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> None:
        """Sum the ``chosen`` tokens again, as logarithms: products of many rare
        pieces are too small for a float."""
        again = np.repeat(chosen, self.last - self.first + 1)
        for a, b in zip(self.levels[:-1], self.levels[1:], strict=True):
            edge = a + np.flatnonzero(again[self.end[a:b]])
            if len(edge):
                end = self.end[edge]
                cut = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
                way = total[self.start[edge]] + np.log(weights[self.piece[edge]])
                most = np.maximum.reduceat(way, cut, axis=0)
                way -= np.repeat(most, np.diff(np.r_[cut, len(end)]), axis=0)
                total[end[cut]] = most + np.log(np.add.reduceat(np.exp(way), cut, axis=0))
