"""A causal self-attention language model over any number of symbols, in numpy.

One layer with one head: each position looks at itself and those before it in a
window. Windows overlap, so that every symbol but the first ones of a text has at
least ``OVERLAP`` symbols before it, and each symbol is scored once.

Every symbol has an embedding of its own. The next symbol is found by a walk
through a binary tree in which frequent symbols lie near the root (Huffman's
code); what attention found decides at each branch. So the chances of all
symbols add up to 1, and a symbol costs as many products as its walk is long.
Before training, the branches give each symbol its share of the counts.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

#: The symbol that ends a text; window length, and what it shares with the last window.
END, WINDOW, OVERLAP, WIDTH = 0, 32, 8, 16
#: Windows that are computed at once.
BATCH = 64
SEEN = np.tri(WINDOW, dtype=np.float32)
ONES = np.ones(WINDOW, np.float32)
HIDDEN = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


class Tree(NamedTuple):
    """Walks to all symbols: symbol i's are the steps from ``first[i]`` to ``first[i + 1]``.

    A step takes a branch to one side (1) or the other (-1); ``odds`` are each branch's log odds of side 1 by the counts.
    """

    first: np.ndarray
    branch: np.ndarray
    side: np.ndarray
    odds: np.ndarray


class Weights(NamedTuple):
    """Rows of ``WIDTH`` numbers."""

    symbol: np.ndarray
    branch: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    tree: Tree
    weights: Weights


def new_tree(counts: np.ndarray) -> Tree:
    """Huffman's tree for at least two symbols that occur ``counts`` times, each more than 0."""
    n = len(counts)
    heap = [(float(count), i) for i, count in enumerate(counts)]
    heapq.heapify(heap)
    parent, side, odds = np.full(2 * n - 1, -1), np.ones(2 * n - 1, np.float32), np.empty(n - 1, np.float32)
    for node in range(n, 2 * n - 1):
        (a, one), (b, other) = heapq.heappop(heap), heapq.heappop(heap)
        parent[one] = parent[other] = node
        side[other], odds[node - n] = -1, np.log(a / b)
        heapq.heappush(heap, (a + b, node))
    symbols, at, steps = np.arange(n), np.arange(n), []
    while len(at):
        steps.append((symbols, parent[at] - n, side[at]))
        inner = parent[parent[at]] >= 0
        symbols, at = symbols[inner], parent[at][inner]
    symbols, branch, side = map(np.concatenate, zip(*steps, strict=True))
    order = np.argsort(symbols, kind="stable")
    return Tree(np.append(0, np.cumsum(np.bincount(symbols))), branch[order].astype(np.int32), side[order], odds)


def new_model(counts: np.ndarray, seed: int = 0) -> Model:
    """A model that gives each symbol its share of ``counts``, whatever stands before it."""
    random, n = np.random.default_rng(seed), len(counts)
    shapes = n, n - 1, WINDOW, WIDTH, WIDTH, WIDTH
    weights = Weights(*(random.normal(0, 0.2, (rows, WIDTH)).astype(np.float32) for rows in shapes))
    return Model(new_tree(counts), weights._replace(branch=np.zeros((n - 1, WIDTH), np.float32)))


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of all windows, which targets count there, and each window's text.

    A text's targets are its symbols and the end; its inputs are the same, one place later, after an end.
    """
    step = WINDOW - OVERLAP
    lengths = np.array([len(text) + 1 for text in texts])
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    parts = [part for text in texts for part in ([END], text)]
    flat = np.concatenate([*parts, np.full(WINDOW + 1, END)]).astype(np.int32)
    flat_end = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), counts)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (turn * step)[:, None] + np.arange(WINDOW)
    counted = (at < lengths[owner][:, None]) & ((np.arange(WINDOW) >= OVERLAP) | (turn == 0)[:, None])
    at += (flat_end - lengths)[owner][:, None]
    np.minimum(at, len(flat) - 2, out=at)
    return flat[at], flat[1:][at], counted, owner


def walks(model: Model, h: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The steps to all targets: where each target's begin, whose they are, their branches, sides and log odds."""
    tree = model.tree
    sizes = tree.first[targets + 1] - tree.first[targets]
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(targets)), sizes)
    at = np.arange(len(owner)) + (tree.first[targets] - starts)[owner]
    branch, side = tree.branch[at], tree.side[at]
    odds = np.einsum("ij,ij->i", h[owner], model.weights.branch[branch])
    odds += tree.odds[branch]
    odds *= side
    return starts, owner, branch, side, odds


def log_chances(model: Model, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log probabilities of the targets, given what attention found before each."""
    starts, *_, odds = walks(model, h, targets)
    return np.add.reduceat(np.minimum(odds, 0) - np.log(1 + np.exp(-np.abs(odds))), starts)


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """What attention finds at each place, and what the gradients need."""
    x = weights.symbol[inputs] + weights.place
    q, k, v = x @ weights.query, x @ weights.key, x @ weights.value
    seen = q @ k.transpose(0, 2, 1)
    seen *= np.float32(WIDTH**-0.5)
    seen += HIDDEN
    seen -= seen.max(axis=2, keepdims=True)
    np.exp(seen, out=seen)
    seen /= seen.sum(axis=2, keepdims=True)
    return x + seen @ v, x, q, k, v, seen


def attend(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """What attention finds at each place, by fewer passes over the arrays than ``forward`` takes."""
    x = weights.symbol[inputs] + weights.place
    with np.errstate(all="ignore"):
        seen = (x @ (weights.query @ weights.key.T * np.float32(WIDTH**-0.5))) @ x.transpose(0, 2, 1)
        np.exp(seen, out=seen)
        seen *= SEEN
        h = seen @ (x @ weights.value)
        h /= (seen @ ONES)[:, :, None]
    h += x
    # An exponential may have gone beyond what floats hold.
    return h if np.isfinite(h).all() else forward(weights, inputs)[0]


def score(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The natural log probability of each text's symbols and its end."""
    inputs, targets, counted, owner = windows(texts)
    sums = np.empty(len(inputs))
    for at in range(0, len(inputs), BATCH):
        part = slice(at, at + BATCH)
        here = counted[part]
        found = log_chances(model, attend(model.weights, inputs[part])[here], targets[part][here])
        sums[part] = np.bincount(np.nonzero(here)[0], found, len(here))
    return np.bincount(owner, sums, len(texts))


def gradients(model: Model, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Of the mean cross-entropy of the targets that count: for each of the weights, the rows that it changes and their gradients."""
    weights = model.weights
    h, x, q, k, v, seen = forward(weights, inputs)
    found = h[counted]
    _, owner, branch, side, odds = walks(model, found, targets[counted])
    branches, column = np.unique(branch, return_inverse=True)
    error = np.zeros((len(found), len(branches)), np.float32)  # a walk meets a branch once at most
    error[owner, column] = -side / (1 + np.exp(np.minimum(odds, 80))) / max(1, len(found))
    dh = np.zeros_like(h)
    dh[counted] = error @ weights.branch[branches]
    flat = lambda a: a.reshape(-1, a.shape[-1])
    dseen = dh @ v.transpose(0, 2, 1)
    dscores = seen * (dseen - (dseen * seen).sum(axis=2, keepdims=True)) * np.float32(WIDTH**-0.5)
    dq, dk, dv = dscores @ k, dscores.transpose(0, 2, 1) @ q, seen.transpose(0, 2, 1) @ dh
    dx = dh + dq @ weights.query.T + dk @ weights.key.T + dv @ weights.value.T
    symbols, place = np.unique(inputs, return_inverse=True)
    places = (place.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
    every = slice(None)
    return [
        (symbols, np.bincount(places, dx.ravel()).reshape(-1, WIDTH).astype(np.float32)),
        (branches, error.T @ found),
        (every, dx.sum(axis=0)),
        *((every, flat(x).T @ flat(d)) for d in (dq, dk, dv)),
    ]


def train(model: Model, texts: list[np.ndarray], steps: int = 400, rate: float = 0.01, seed: int = 0) -> Model:
    """The model after one pass over the texts' windows by Adam, or as many as ``steps`` steps take.

    A step changes only the rows of the symbols and branches that it meets.
    """
    inputs, targets, counted, _ = windows(texts)
    random, model = np.random.default_rng(seed), model._replace(weights=Weights(*(x.copy() for x in model.weights)))
    mean, square, step = [np.zeros_like(x) for x in model.weights], [np.zeros_like(x) for x in model.weights], 0
    size = min(BATCH // 2, len(inputs))
    total = max(steps, -(-len(inputs) // size))
    while step < total:
        order = random.permutation(len(inputs))
        for at in range(0, len(order), size):
            part = order[at : at + size]
            step += 1
            pace = rate * max(0.05, 1 - step / total) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for x, (rows, g), m, s in zip(model.weights, gradients(model, inputs[part], targets[part], counted[part]), mean, square, strict=True):
                m[rows] += np.float32(0.1) * (g - m[rows])
                s[rows] += np.float32(0.01) * (g * g - s[rows])
                x[rows] -= (pace * m[rows] / (np.sqrt(s[rows]) + 1e-8)).astype(np.float32)
            if step >= total:
                break
    return model
