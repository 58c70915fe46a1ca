"""A bidirectional LSTM in numpy that tells the main text of a page from the rest, block by block.

It reads a page's blocks as a sequence, forwards and backwards, so that each decision knows the
whole page.  A block is a vector of hashed parts: the names of the elements around it, how long
it is and how much of it is links, and its words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from tillstack.llm.page_blocks import Block, name_words

PATH_PARTS, WORD_PARTS = 384, 128
PARTS = PATH_PARTS + WORD_PARTS
HIDDEN = 16
# Blocks held as vectors at a time; a longer page is taken alone.
BLOCKS_AT_ONCE = 20_000
PAGES_A_STEP = 32


@lru_cache(maxsize=1 << 14)
def _path_parts(path: tuple[str, ...]) -> tuple[int, ...]:
    """Hashed names of the elements around a block, with their beginnings, as words vary in their ends."""
    names = {word for element in path for word in name_words(element)}
    inner = name_words(path[-1])[0] if path else ""
    return tuple({zlib.crc32(name.encode()) % PATH_PARTS for name in names | {f"{n[:5]}-" for n in names} | {f"in {inner}"}})


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """One row for each block."""
    vectors = np.zeros((len(blocks), PARTS), np.float32)
    for vector, block in zip(vectors, blocks):
        size = f"size {int(math.log2(len(block.text)))}"
        links = f"links {round(block.links * 3)}"
        vector[[*_path_parts(block.path), zlib.crc32(size.encode()) % PATH_PARTS, zlib.crc32(links.encode()) % PATH_PARTS]] = 1
        words = block.text.lower().split()
        parts = np.fromiter((zlib.crc32(word.encode()) for word in words), np.int64, len(words)) % WORD_PARTS
        vector[PATH_PARTS:] = np.bincount(parts, minlength=WORD_PARTS) / len(words)
    return vectors


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """The model: weights of both directions side by side, and of the final decision."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {
            "inputs": rng.normal(0, 0.1, (PARTS, 2 * 4 * HIDDEN)),
            "biases": np.zeros(2 * 4 * HIDDEN),
            "recurrent": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
            "decision": rng.normal(0, 0.1, 2 * HIDDEN),
            "offset": np.zeros(1),
        }

    @staticmethod
    def _places(lengths: np.ndarray) -> np.ndarray:
        """Row numbers (direction, step, page) of the blocks to read; past a page's end any row."""
        first = np.cumsum(lengths) - lengths
        step = np.arange(lengths.max())[:, None]
        ahead = np.minimum(first + step, first + lengths - 1)
        back = np.maximum(first + lengths - 1 - step, first)
        return np.stack([ahead, back])

    def _read(self, vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, dict]:
        """Scores before the sigmoid, and all that learning needs."""
        w = self.weights
        places = self._places(lengths)
        _, steps, pages = places.shape
        gates_in = (vectors @ w["inputs"] + w["biases"]).reshape(-1, 2, 4 * HIDDEN)
        hidden = np.zeros((steps + 1, 2, pages, HIDDEN))
        cell = np.zeros_like(hidden)
        gates = np.empty((steps, 2, pages, 4 * HIDDEN))
        for t in range(steps):
            both = np.stack([gates_in[places[0, t], 0], gates_in[places[1, t], 1]]) + hidden[t] @ w["recurrent"]
            gates[t, ..., : 3 * HIDDEN] = _sigmoid(both[..., : 3 * HIDDEN])
            gates[t, ..., 3 * HIDDEN :] = np.tanh(both[..., 3 * HIDDEN :])
            take, keep, show, new = np.split(gates[t], 4, axis=-1)
            cell[t + 1] = keep * cell[t] + take * new
            hidden[t + 1] = show * np.tanh(cell[t + 1])
        inside = np.arange(steps)[:, None] < lengths
        states = np.empty((len(vectors), 2, HIDDEN))
        for way in (0, 1):
            states[places[way][inside], way] = hidden[1:, way][inside]
        scores = states.reshape(len(vectors), -1) @ w["decision"] + w["offset"]
        return scores, {"places": places, "inside": inside, "hidden": hidden, "cell": cell, "gates": gates, "states": states}

    def _gradients(self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        scores, seen = self._read(vectors, lengths)
        w, places, inside = self.weights, seen["places"], seen["inside"]
        error = (_sigmoid(scores) - labels) / len(labels)
        to_states = (error[:, None] * w["decision"]).reshape(-1, 2, HIDDEN)
        found = {"decision": seen["states"].reshape(len(vectors), -1).T @ error, "offset": error.sum(keepdims=True)}
        recurrent = np.zeros_like(w["recurrent"])
        to_inputs = np.zeros((len(vectors), 2, 4 * HIDDEN))
        to_hidden = np.zeros_like(seen["hidden"][0])
        to_cell = np.zeros_like(to_hidden)
        for t in reversed(range(len(inside))):
            here = inside[t][:, None]
            for way in (0, 1):
                to_hidden[way] += np.where(here, to_states[places[way, t], way], 0)
            take, keep, show, new = np.split(seen["gates"][t], 4, axis=-1)
            shown = np.tanh(seen["cell"][t + 1])
            to_cell += to_hidden * show * (1 - shown**2)
            to_gates = np.concatenate([
                to_cell * new * take * (1 - take), to_cell * seen["cell"][t] * keep * (1 - keep),
                to_hidden * shown * show * (1 - show), to_cell * take * (1 - new**2)], axis=-1)
            recurrent += seen["hidden"][t].transpose(0, 2, 1) @ to_gates
            for way in (0, 1):
                to_inputs[places[way, t][inside[t]], way] = to_gates[way][inside[t]]
            to_hidden = to_gates @ w["recurrent"].transpose(0, 2, 1)
            to_cell = to_cell * keep
        to_inputs = to_inputs.reshape(len(vectors), -1)
        return found | {"recurrent": recurrent, "inputs": vectors.T @ to_inputs, "biases": to_inputs.sum(axis=0)}

    def learn(self, pages: Sequence[Sequence[Block]], labels: Sequence[Sequence[int]], passes: int = 12, seed: int = 1) -> None:
        """Fit the weights to pages whose blocks are labelled 1 for main text, else 0."""
        rng = np.random.default_rng(seed)
        vectors = [block_vectors(page) for page in pages]
        means = {name: np.zeros_like(v) for name, v in self.weights.items()}
        squares = {name: np.zeros_like(v) for name, v in self.weights.items()}
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(pages))
            for first in range(0, len(pages), PAGES_A_STEP):
                some = order[first : first + PAGES_A_STEP]
                lengths = np.array([len(pages[k]) for k in some])
                gradients = self._gradients(
                    np.concatenate([vectors[k] for k in some]), lengths, np.concatenate([labels[k] for k in some]))
                step += 1
                for name, gradient in gradients.items():
                    means[name] = 0.9 * means[name] + 0.1 * gradient
                    squares[name] = 0.99 * squares[name] + 0.01 * gradient**2
                    self.weights[name] -= 0.02 * (means[name] / (1 - 0.9**step)) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """For every page, which blocks are main text.  Pages of about the same length are read together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
        first = 0
        while first < len(order):
            last = first + 1
            while last < len(order) and len(pages[order[last]]) * (last + 1 - first) <= BLOCKS_AT_ONCE:
                last += 1
            some = order[first:last]
            lengths = np.array([len(pages[k]) for k in some])
            scores, _ = self._read(block_vectors([block for k in some for block in pages[k]]), lengths)
            for k, found in zip(some, np.split(scores > 0, np.cumsum(lengths)[:-1])):
                out[k] = found
            first = last
        return out
