"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of word vectors, time first: ``(time, windows, inputs)``.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def new_parameters(inputs: int, hidden: int, seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)

    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    out = {}
    for way in ("ahead", "back"):
        out[f"{way}_x"] = normal(inputs, 3 * hidden)
        out[f"{way}_h"] = normal(hidden, 3 * hidden)
        out[f"{way}_b"] = np.zeros(3 * hidden, np.float32)
    out["attention"] = normal(2 * hidden)
    out["out"] = normal(2 * hidden)
    out["bias"] = np.zeros(1, np.float32)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _states(p: Parameters, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
    """Hidden states of one direction, in the order of the words."""
    size = p[f"{way}_h"].shape[0]
    states = np.empty((len(x), x.shape[1], size), np.float32)
    h = np.zeros((x.shape[1], size), np.float32)
    for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
        from_x = x[t] @ p[f"{way}_x"] + p[f"{way}_b"]
        from_h = h @ p[f"{way}_h"]
        gates = _sigmoid(from_x[:, :2 * size] + from_h[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(from_x[:, 2 * size:] + reset * from_h[:, 2 * size:])
        if keep is not None:
            keep.append((t, h, update, reset, new, from_h[:, 2 * size:]))
        h = new + update * (h - new)
        states[t] = h
    return states


def _attend(p: Parameters, states: np.ndarray, filled: np.ndarray):
    energy = np.where(filled, states @ p["attention"], -1e9)
    share = np.exp(energy - energy.max(0))
    share /= share.sum(0)
    return share, np.einsum("tn,tnh->nh", share, states)


def log_odds(p: Parameters, x: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Log-odds of each window; ``filled`` marks the places that hold a word."""
    states = np.concatenate([_states(p, "ahead", x, None), _states(p, "back", x, None)], axis=2)
    return _attend(p, states, filled)[1] @ p["out"] + p["bias"][0]


def gradients(p: Parameters, x: np.ndarray, filled: np.ndarray, y: np.ndarray,
              weight: np.ndarray) -> Parameters:
    """Gradients of the weighted logistic loss by back-propagation through time."""
    kept: dict[str, list] = {"ahead": [], "back": []}
    states = np.concatenate([_states(p, way, x, kept[way]) for way in kept], axis=2)
    share, pooled = _attend(p, states, filled)
    error = ((_sigmoid(pooled @ p["out"] + p["bias"][0]) - y) * weight).astype(np.float32)
    grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * p["out"]
    d_share = np.einsum("nh,tnh->tn", d_pooled, states)
    d_energy = share * (d_share - (share * d_share).sum(0))
    grad["attention"] = np.einsum("tn,tnh->h", d_energy, states)
    d_states = share[..., None] * d_pooled + d_energy[..., None] * p["attention"]
    size = p["ahead_h"].shape[0]
    for way, part in (("ahead", slice(0, size)), ("back", slice(size, None))):
        w_h = p[f"{way}_h"]
        g_x, g_h, g_b = (np.zeros_like(p[f"{way}_{k}"]) for k in "xhb")
        d_h = np.zeros((x.shape[1], size), np.float32)
        for t, before, update, reset, new, from_h in reversed(kept[way]):
            d_h = d_h + d_states[t][:, part]
            d_new = d_h * (1 - update) * (1 - new**2)
            d_update = d_h * (before - new) * update * (1 - update)
            d_reset = d_new * from_h * reset * (1 - reset)
            to_x = np.concatenate([d_update, d_reset, d_new], axis=1)
            to_h = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            g_x += x[t].T @ to_x
            g_h += before.T @ to_h
            g_b += to_x.sum(0)
            d_h = d_h * update + to_h @ w_h.T
        grad |= {f"{way}_x": g_x, f"{way}_h": g_h, f"{way}_b": g_b}
    return grad


def train(p: Parameters, x: np.ndarray, filled: np.ndarray, y: np.ndarray, weight: np.ndarray,
          epochs: int, batch: int = 1024, rate: float = 0.02, seed: int = 0) -> Parameters:
    """Adam steps over shuffled batches; returns new parameters."""
    p = {k: v.copy() for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    rng, step = np.random.default_rng(seed), 0
    weight = weight / weight.mean()
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(y), batch):
            rows = order[i:i + batch]
            grad = gradients(p, x[:, rows], filled[:, rows], y[rows], weight[rows] / len(rows))
            step += 1
            for k, g in grad.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return p
