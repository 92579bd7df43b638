"""A gated recurrent network that predicts a sequence's next item, in numpy.

Items fall into classes of equal size, and the chance of an item is that of its class times
that of the item within the class, so only one class's items are looked at for each.
Sequences lie end to end in lanes that are read side by side, some steps at a time; the
state is carried from one stretch to the next, and forgotten where a sequence ends.  Only
learning may cut a sequence, where one lane is full; scores are those of whole sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heapreplace

import numpy as np

END = 0  # the item that ends every sequence
STATE, CLASS_ITEMS = 16, 64
LANES, STEPS = 256, 16
# Scores don't depend on these two: lanes read side by side at most, and items predicted at a time.
SCORE_LANES, SCORE_ITEMS = 1024, 16384
# Lanes to learn from have so many rows at least.
LEAST_ROWS = 256
RATE, LEAST_SQUARE = 0.2, 1e-6
# Sums of exponentials of numbers up to this one fit into 32 bits.
SMALL = 70
# So many items of a class are predicted at a time.
TILE = 32


def lanes_of(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sequences end to end in columns filled up with -1, and each one's column and first row.

    There are no more columns than the longest sequence can fill evenly.
    """
    lengths = [len(s) for s in sequences]
    lanes = min(SCORE_LANES, max(1, sum(lengths) // max(lengths)))
    ends, places = [(0, i) for i in range(lanes)], []
    heapify(ends)
    for s in sequences:
        row, lane = ends[0]
        places.append((lane, row))
        heapreplace(ends, (row + len(s), lane))
    table = np.full((max(row for row, _ in ends), lanes), -1, np.int32)
    for s, (lane, row) in zip(sequences, places):
        table[row : row + len(s), lane] = s
    return table, places


def choose(weights: np.ndarray, states: np.ndarray, came: tuple[np.ndarray, ...], small: bool, learn: bool) -> tuple[np.ndarray, ...]:
    """The chance of each choice that ``came`` (places among the scores) and, to ``learn``, slopes by state and by weight, negative.

    Choices are rows of ``weights``, whose last column is a bias; that of the states is one.
    """
    scores = weights @ states.swapaxes(-1, -2)
    if not small:
        scores -= scores.max(axis=-2, keepdims=True)
    raised = np.exp(scores, out=scores)
    total = np.ones(weights.shape[-2], weights.dtype) @ raised
    its, its_total = raised[came], total[(*came[:-2], came[-1])]
    if not learn:
        return its / its_total, None, None
    raised[came] = its - its_total
    total = total[..., None]
    by_state = raised.swapaxes(-1, -2) @ weights[..., :-1]
    by_state /= total
    return its / its_total, by_state, raised @ (states / total)


class GatedNetwork:
    """Weights by name, each with one running mean square of gradients for every row."""

    def __init__(self, weights: dict[str, np.ndarray], squares: dict[str, np.ndarray] | None = None):
        self.weights = weights
        self.squares = squares or {name: np.zeros(len(w), np.float32) for name, w in weights.items()}

    @classmethod
    def from_counts(cls, counts: Sequence[float]) -> GatedNetwork:
        """A network that knows how frequent the items are and nothing else."""
        size = -(-len(counts) // CLASS_ITEMS) * CLASS_ITEMS
        held = np.full(size, 1e-9)
        held[: len(counts)] = counts
        by_class = held.reshape(-1, CLASS_ITEMS).sum(axis=1)
        random = np.random.default_rng(0)
        normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(STATE)).astype(np.float32)
        return cls(
            {
                "inputs": normal(size, STATE),
                "gates": normal(STATE, 3 * STATE),
                "carried": normal(STATE, 3 * STATE),
                "gate_bias": np.zeros((1, 3 * STATE), np.float32),
                "classes": np.zeros((size // CLASS_ITEMS, STATE), np.float32),
                "class_bias": np.log(by_class / held.sum()).astype(np.float32)[:, None],
                "items": np.zeros((size, STATE), np.float32),
                "item_bias": np.log(held).astype(np.float32)[:, None],
            }
        )

    def pack(self) -> np.ndarray:
        """All weights and squares as one row of numbers."""
        return np.concatenate([a.ravel() for held in (self.weights, self.squares) for a in held.values()])

    def holding(self, values: np.ndarray) -> GatedNetwork:
        """A network of the same shape with the numbers that ``pack`` gave."""
        held, at = [], 0
        for part in (self.weights, self.squares):
            held.append({})
            for name, old in part.items():
                held[-1][name] = values[at : at + old.size].reshape(old.shape).copy()
                at += old.size
        return GatedNetwork(*held)

    def _read(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States after each step, given the items before it, and what the way back needs."""
        w, n = self.weights, STATE
        # Within a step, lanes are columns, so that each gate is one stretch of memory.  A
        # gate is the logistic function, which is that of half the value by tanh.
        half = np.repeat(np.array([0.5, 0.5, 1], np.float32), n)
        inputs, recurrent = w["inputs"].take(before, axis=0), (w["carried"] * half).T
        given = (w["gates"] * half).T @ inputs.transpose(0, 2, 1)
        given += (w["gate_bias"] * half).T
        kept = (before != END).astype(np.float32)[:, None]
        earlier, fresh, states = (np.empty((len(before), n, before.shape[1]), given.dtype) for _ in range(3))
        carried, gates, state = np.empty_like(given), given[:, : 2 * n], state.T
        for t in range(len(before)):
            held, gate, new, after = earlier[t], gates[t], fresh[t], states[t]
            np.multiply(state, kept[t], out=held)
            np.matmul(recurrent, held, out=carried[t])
            gate += carried[t, : 2 * n]
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            np.multiply(gate[:n], carried[t, 2 * n :], out=new)
            new += given[t, 2 * n :]
            np.tanh(new, out=new)
            np.subtract(held, new, out=after)
            after *= gate[n:]
            after += new
            state = after
        return np.ascontiguousarray(states.transpose(0, 2, 1)), (inputs, kept, earlier, carried[:, 2 * n :], gates, fresh)

    def _predict(self, states: np.ndarray, items: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log chance of each item after its state and, with ``slopes`` to fill, its gradient by state."""
        w, n, learn = self.weights, STATE, slopes is not None
        by_class, by_item = np.hstack([w["classes"], w["class_bias"]]), np.hstack([w["items"], w["item_bias"]])
        # States lie between -1 and 1, so this bounds all scores; exponentials of small ones can't overflow.
        small = max((np.abs(held) @ np.ones(n + 1, held.dtype)).max() for held in (by_class, by_item)) < SMALL
        order = np.argsort(items)
        items, every = items[order], np.arange(len(items))
        group = items // CLASS_ITEMS
        ordered = np.ones((len(items), n + 1), states.dtype)
        ordered[:, :n] = states.take(order, axis=0)
        chance, back, class_slopes = choose(by_class, ordered, (group, every), small, learn)

        # Items of one class are looked at together, in tiles of equal size; a class's last tile is filled up with zeros.
        counts = np.bincount(group, minlength=len(by_class))
        tiles = -(-counts // TILE)
        slot = every + (TILE * (np.cumsum(tiles) - tiles) - (np.cumsum(counts) - counts)).take(group)
        tiled = np.zeros((tiles.sum() * TILE, n + 1), states.dtype)
        tiled[slot] = ordered
        of_tile = np.repeat(np.arange(len(by_class)), tiles)
        weights = by_item.reshape(-1, CLASS_ITEMS, n + 1).take(of_tile, axis=0)
        came = (slot // TILE, items % CLASS_ITEMS, slot % TILE)
        own_chance, own_back, item_slopes = choose(weights, tiled.reshape(-1, TILE, n + 1), came, small, learn)
        chance *= own_chance
        logs = np.empty_like(chance)
        logs[order] = np.log(np.maximum(chance, 1e-30))
        if not learn:
            return logs, None
        slopes["classes"], slopes["class_bias"] = -class_slopes[:, :n], -class_slopes[:, n:]
        summed, ends = np.zeros((len(by_class), CLASS_ITEMS, n + 1), states.dtype), np.cumsum(tiles)
        summed[tiles > 0] = item_slopes.take(ends[tiles > 0] - 1, axis=0)
        for c in np.flatnonzero(tiles > 1).tolist():
            summed[c] += item_slopes[ends[c] - tiles[c] : ends[c] - 1].sum(axis=0)
        summed = summed.reshape(-1, n + 1)
        slopes["items"], slopes["item_bias"] = -summed[:, :n], -summed[:, n:]
        back += own_back.reshape(-1, n).take(slot, axis=0)
        by_state = np.empty_like(back)
        by_state[order] = back
        return logs, -by_state

    def _slopes_of_reading(self, before: np.ndarray, steps: tuple[np.ndarray, ...], back: np.ndarray, slopes: dict) -> None:
        """Carry the gradient by state back through the steps."""
        w, n = self.weights, STATE
        inputs, kept, earlier, carried, gates, fresh = steps
        reset, keep = gates[:, :n], gates[:, n:]
        by_fresh = (1 - keep) * (1 - fresh * fresh)
        by_reset = carried * reset * (1 - reset)
        by_keep = (earlier - fresh) * keep * (1 - keep)
        # Slopes by both gates, by what the reset gate lets through, and by the fresh state.
        into = np.empty((len(before), 4 * n, before.shape[1]), back.dtype)
        back, later = np.ascontiguousarray(back.transpose(0, 2, 1)), 0.0
        for t in reversed(range(len(before))):
            later = later + back[t]
            to_reset, to_keep, through, to_fresh = into[t].reshape(4, n, -1)
            np.multiply(later, by_fresh[t], out=to_fresh)
            np.multiply(to_fresh, by_reset[t], out=to_reset)
            np.multiply(later, by_keep[t], out=to_keep)
            np.multiply(to_fresh, reset[t], out=through)
            later *= keep[t]
            later += w["carried"] @ into[t, : 3 * n]
            later *= kept[t]
        by_lane = into.transpose(0, 2, 1)
        slopes["carried"] = (earlier @ by_lane[:, :, : 3 * n]).sum(axis=0)
        given = np.r_[: 2 * n, 3 * n : 4 * n]
        slopes["gates"] = (inputs.transpose(0, 2, 1) @ by_lane).sum(axis=0)[:, given]
        slopes["gate_bias"] = into.sum(axis=2).sum(axis=0)[None, given]
        gates = np.zeros((4 * n, n), w["gates"].dtype)
        gates[given] = w["gates"].T
        # Rows of one item are summed, number by number.
        numbers = before.reshape(-1, 1) * n + np.arange(n)
        summed = np.bincount(numbers.ravel(), (by_lane @ gates).ravel(), w["inputs"].size)
        slopes["inputs"] = summed.reshape(-1, n).astype(back.dtype)

    def _stretches(self, table: np.ndarray, steps: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        before = np.vstack([np.full((1, table.shape[1]), END, np.int32), np.maximum(table[:-1], END)])
        for at in range(0, len(table), steps):
            yield slice(at, at + steps), before[at : at + steps], table[at : at + steps]

    def learn(self, sequences: Sequence[np.ndarray]) -> None:
        """Read the sequences once, changing the weights after every stretch."""
        if not len(sequences):
            return
        # One stream cut into equal lanes: a long sequence fills several of them.
        stream = np.concatenate(sequences)
        lanes = min(LANES, max(1, len(stream) // LEAST_ROWS))
        rows = -(-len(stream) // lanes)
        table = np.pad(stream, (0, rows * lanes - len(stream)), constant_values=-1).reshape(lanes, rows).T
        state = np.zeros((table.shape[1], STATE), np.float32)
        for _, before, items in self._stretches(table, STEPS):
            states, steps = self._read(before, state)
            state, known = states[-1], items >= 0
            slopes, back = {}, np.zeros_like(states)
            back[known] = self._predict(states[known], items[known], slopes)[1]
            self._slopes_of_reading(before, steps, back, slopes)
            for name, slope in slopes.items():
                slope /= LANES * STEPS
                self.squares[name] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
                slope *= (RATE / np.sqrt(self.squares[name] + LEAST_SQUARE))[:, None]
                self.weights[name] += slope

    def score(self, sequences: Sequence[np.ndarray]) -> list[float]:
        """Log chance of every sequence."""
        if not len(sequences):
            return []
        table, places = lanes_of(sequences)
        chances = np.zeros(table.shape[::-1], np.float32)
        state = np.zeros((table.shape[1], STATE), np.float32)
        # Few lanes are read further at a time, so that each class still has many items.
        for rows, before, items in self._stretches(table, max(1, SCORE_ITEMS // table.shape[1])):
            states, _ = self._read(before, state)
            state, known = states[-1], items >= 0
            chances[:, rows].T[known] = self._predict(states[known], items[known])[0]
        return [float(chances[lane, row : row + len(s)].sum(dtype=np.float64)) for s, (lane, row) in zip(sequences, places)]
