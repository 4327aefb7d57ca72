"""A small bidirectional gated recurrent network with attention pooling, in numpy.

``x`` holds windows of inputs (windows, steps, inputs) and ``on`` marks the steps
that exist.  Each direction reads a window with its own weights; the states of
both are pooled by learnt attention into one value a window, a logit.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {}
    for way in "fb":
        w |= {f"W{way}": draw(inputs, 3 * hidden), f"U{way}": draw(hidden, 3 * hidden), f"b{way}": np.zeros(3 * hidden, np.float32)}
    return w | {"look": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, on: np.ndarray, w: Weights, way: str, trace: list | None = None) -> np.ndarray:
    """States of one direction (steps, windows, hidden); ``x`` is already multiplied by the input weights."""
    steps, hidden = x.shape[0], w[f"U{way}"].shape[0]
    h = np.zeros((x.shape[1], hidden), np.float32)
    states = np.empty((steps, *h.shape), np.float32)
    for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
        u = h @ w[f"U{way}"]
        gates = _sigmoid(x[t, :, : 2 * hidden] + u[:, : 2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(x[t, :, 2 * hidden :] + reset * u[:, 2 * hidden :])
        if trace is not None:
            trace.append((t, h, keep, reset, new, u[:, 2 * hidden :]))
        h = np.where(on[t, :, None], new + keep * (h - new), h)
        states[t] = h
    return states


def _pool(states: np.ndarray, on: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    share = np.where(on, states @ w["look"], -30.0)
    share = np.exp(share - share.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return pooled @ w["out"] + w["bias"], share, pooled


def logits(x: np.ndarray, on: np.ndarray, w: Weights) -> np.ndarray:
    """One logit a window, from inputs (steps, windows, 6 * hidden) multiplied by both directions' weights."""
    half = x.shape[2] // 2
    states = np.concatenate([_read(x[:, :, :half], on, w, "f"), _read(x[:, :, half:], on, w, "b")], 2)
    return _pool(states, on, w)[0]


def project(inputs: np.ndarray, w: Weights) -> np.ndarray:
    """Inputs multiplied by the weights of both directions."""
    return inputs @ np.concatenate([w["Wf"], w["Wb"]], 1) + np.concatenate([w["bf"], w["bb"]])


def _gradients(x: np.ndarray, on: np.ndarray, y: np.ndarray, weight: np.ndarray, w: Weights) -> Weights:
    """Gradients of the weighted cross-entropy for windows (steps, windows, inputs)."""
    hidden, g, traces, states = w["Uf"].shape[0], {}, {}, []
    for way in "fb":
        traces[way] = []
        states.append(_read(x @ w[f"W{way}"] + w[f"b{way}"], on, w, way, traces[way]))
    states = np.concatenate(states, 2)
    logit, share, pooled = _pool(states, on, w)
    d = (_sigmoid(logit) - y) * weight / weight.sum()
    g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
    d_pooled = d[:, None] * w["out"]
    d_share = np.einsum("tnh,nh->tn", states, d_pooled)
    d_look = share * (d_share - (share * d_share).sum(0))
    g["look"] = np.einsum("tn,tnh->h", d_look, states)
    d_states = share[:, :, None] * d_pooled + d_look[:, :, None] * w["look"]
    for k, way in enumerate("fb"):
        u, d_h = w[f"U{way}"], np.zeros((x.shape[1], hidden), np.float32)
        g[f"W{way}"], g[f"U{way}"], g[f"b{way}"] = np.zeros_like(w[f"W{way}"]), np.zeros_like(u), np.zeros_like(w[f"b{way}"])
        for t, h, keep, reset, new, u_new in reversed(traces[way]):
            d_h = d_h + d_states[t, :, k * hidden : (k + 1) * hidden]
            live = np.where(on[t, :, None], d_h, 0)
            d_new = live * (1 - keep) * (1 - new**2)
            d_gates = np.concatenate([live * (h - new) * keep * (1 - keep), d_new * u_new * reset * (1 - reset)], 1)
            d_in = np.concatenate([d_gates, d_new], 1)
            d_u = np.concatenate([d_gates, d_new * reset], 1)
            g[f"W{way}"] += x[t].T @ d_in
            g[f"b{way}"] += d_in.sum(0)
            g[f"U{way}"] += h.T @ d_u
            d_h = d_h - live + live * keep + d_u @ u.T
    return g


def train(x: np.ndarray, on: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 8, passes: int = 30, batch: int = 256,
          rate: float = 0.01, seed: int = 7) -> Weights:
    """Fit the network to windows (windows, steps, inputs) by Adam."""
    w, rng, step = new_weights(x.shape[2], hidden, seed), np.random.default_rng(seed), 0
    mean, square = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    total = passes * -(-len(x) // batch)
    for _ in range(passes):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            some, step = order[at : at + batch], step + 1
            g = _gradients(x[some].transpose(1, 0, 2), on[some].T, y[some], weight[some], w)
            size = np.sqrt(sum(float((v**2).sum()) for v in g.values()))
            now = rate * (1 - step / (total + 1))
            for k, v in g.items():
                v = v / max(1.0, size)
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.999 * square[k] + 0.001 * v**2
                w[k] = (w[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w
