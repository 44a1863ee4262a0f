"""A small causal self-attention model over subword ids, trained and run in numpy.

Each subword is predicted from those before it. Its query comes from the subword before; a key comes from an earlier
subword and the one before that; a learned bias weighs distance. The attention weights are the
chances that the subword repeats an attended one. One more key stands for none of them, and its weight
goes to how frequent the subword is in the corpus. The chances of all subwords add up to one.

Texts are scored in blocks of ``BLOCK`` subwords. Each block sees itself and the block before, so windows overlap and each
subword is scored once, with at least ``BLOCK`` subwords of context where the text has them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK, SEEN = 32, 64
#: Rows of the embedding tables, which subwords share by their id, and their width.
ROWS, WIDTH = 2048, 8
#: Fills blocks up; no subword has this id.
NONE = 0xFFFF
#: Blocks that are worked on at a time.
BLOCKS = 1024
_NEVER = -1e4

_POSITION = BLOCK + np.arange(BLOCK)[:, None] - np.arange(SEEN)  # how far back a key is from a query


@dataclass
class Parameters:
    """Embedding tables of queries and of both parts of keys, the bias of each distance, and of the key for none."""

    query: np.ndarray
    before: np.ndarray
    itself: np.ndarray
    distance: np.ndarray
    none: np.ndarray

    @classmethod
    def initial(cls, seed: int = 5) -> "Parameters":
        """Queries and keys that start alike, so that a subword attends to what followed the same one earlier."""
        same = np.random.default_rng(seed).normal(0, 1, (ROWS, WIDTH)).astype(np.float32)
        return cls(same, same.copy(), np.zeros_like(same), np.zeros(SEEN, np.float32), np.full(ROWS, 4, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in vars(self).values()])

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> "Parameters":
        like = vars(cls.initial()).values()
        ends = np.cumsum([x.size for x in like])[:-1]
        return cls(*[part.reshape(x.shape).astype(np.float32) for part, x in zip(np.split(flat, ends), like)])


def laid_out(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in blocks, each text after an empty one, and the number of the text that each block belongs to."""
    parts, owner = [], []
    for i, ids in enumerate(texts):
        blocks = -(-len(ids) // BLOCK)
        parts += [np.full(BLOCK, NONE, np.uint16), ids, np.full(blocks * BLOCK - len(ids), NONE, np.uint16)]
        owner += [-1] + [i] * blocks
    laid = np.concatenate(parts) if parts else np.zeros(0, np.uint16)
    return laid.reshape(-1, BLOCK), np.array(owner, np.int64)


class Windows:
    """The scores of some ``blocks`` (numbers of rows in ``laid``) with all that a gradient needs."""

    def __init__(self, model: Parameters, share: np.ndarray, laid: np.ndarray, blocks: np.ndarray):
        flat = laid.ravel()
        last = np.concatenate([[NONE], flat[:-1]]).reshape(laid.shape)  # the subword before each
        self.ids, self.last = laid[blocks], last[blocks] % ROWS
        seen = np.concatenate([laid[blocks - 1], self.ids], axis=1)
        self.seen, self.seen_last = seen % ROWS, np.concatenate([last[blocks - 1], last[blocks]], axis=1) % ROWS
        self.real = self.ids != NONE

        bias = np.where(_POSITION > 0, model.distance[np.maximum(_POSITION, 0)], _NEVER).astype(np.float32)
        self.q = np.ones((*self.ids.shape, WIDTH + 1), np.float32)
        self.q[:, :, :WIDTH] = model.query.take(self.last, axis=0)
        self.k = np.empty((len(blocks), WIDTH + 1, SEEN), np.float32)
        keys = model.before.take(self.seen_last, axis=0) + model.itself.take(self.seen, axis=0)
        self.k[:, :WIDTH] = keys.transpose(0, 2, 1) / np.float32(np.sqrt(WIDTH))
        self.k[:, WIDTH] = np.where(seen == NONE, _NEVER, 0)
        weight = np.matmul(self.q, self.k)
        weight += bias
        self.weight = np.exp(weight, out=weight)
        self.none = np.exp(model.none.take(self.last))
        self.total = (weight.reshape(-1, SEEN) @ np.ones(SEEN, np.float32)).reshape(self.ids.shape) + self.none
        self.match = self.ids[:, :, None] == seen[:, None, :]
        self.rest = self.none * share.take(self.ids, mode="clip")
        self.hit = np.einsum("bqk,bqk->bq", self.weight, self.match) + self.rest

    def log10(self) -> np.ndarray:
        """log10 of the chance of every subword, 0 where there is none."""
        return np.where(self.real, np.log10(self.hit / self.total), 0.0)

    def gradient(self) -> Parameters:
        """How the sum of the log chances changes with each parameter."""
        hit, total = (np.where(self.real, 1 / x, 0).astype(np.float32) for x in (self.hit, self.total))
        slope = self.weight * (self.match * hit[:, :, None] - total[:, :, None])
        to_query = np.matmul(slope, self.k.transpose(0, 2, 1))[:, :, :WIDTH]
        to_key = np.matmul(slope.transpose(0, 2, 1), self.q)[:, :, :WIDTH] / np.float32(np.sqrt(WIDTH))
        grown = Parameters(*[np.zeros_like(x) for x in vars(Parameters.initial()).values()])
        np.add.at(grown.query, self.last, to_query)
        np.add.at(grown.before, self.seen_last, to_key)
        np.add.at(grown.itself, self.seen, to_key)
        np.add.at(grown.distance, np.maximum(_POSITION, 0), np.where(_POSITION > 0, slope.sum(axis=0), 0))
        np.add.at(grown.none, self.last, self.rest * hit - self.none * total)
        return grown


def scores(model: Parameters, share: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """log10 of the chance of each text; ``share`` is how frequent every subword is in the corpus."""
    laid, owner = laid_out(texts)
    found = np.zeros(len(texts))
    blocks = np.flatnonzero(owner >= 0)
    for at in range(0, len(blocks), BLOCKS):
        some = blocks[at:at + BLOCKS]
        low = some[0] - 1
        chances = Windows(model, share, laid[low:some[-1] + 1], some - low).log10()
        found += np.bincount(owner[some], chances.sum(axis=1), len(texts))
    return found


def trained(model: Parameters, share: np.ndarray, samples: Iterator[tuple[np.ndarray, np.ndarray]],
            rate: float = 0.1) -> tuple[Parameters, int]:
    """``model`` after one pass of Adagrad over ``samples`` (blocks laid out, and the numbers of those to learn from).

    Returns also how many subwords it saw.
    """
    flat, squares, seen = model.flat(), np.full(model.flat().shape, 1e-2), 0
    limit = np.where(np.arange(len(flat)) < 3 * ROWS * WIDTH, 2.5, 12.0)  # keeps exp() in range
    for laid, blocks in samples:
        windows = Windows(Parameters.from_flat(flat), share, laid, blocks)
        slope = windows.gradient().flat()
        squares += slope ** 2
        flat = np.clip(flat + rate * slope / np.sqrt(squares), -limit, limit)
        seen += int(windows.real.sum())
    return Parameters.from_flat(flat), seen
