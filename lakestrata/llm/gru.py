"""A bidirectional gated recurrent network in numpy, for small models.

Arrays run over time first: ``[steps, sequences, features]``.  A direction has
a matrix ``u`` from its state to its three gates (update, reset, candidate);
the inputs to the gates are computed by the model that uses it.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def states(a: np.ndarray, u: np.ndarray, present: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The state after each step for gate inputs ``a`` (three times as wide as
    the state).  A step that is not ``present`` leaves the state as it is.
    ``trace`` gets what ``backward`` needs."""
    steps, n, width = a.shape
    k = width // 3
    h = np.zeros((n, k), a.dtype)
    out = np.empty((steps, n, k), a.dtype)
    for t in range(steps):
        inner = h @ u
        gates = sigmoid(a[t, :, : 2 * k] + inner[:, : 2 * k])
        reset = gates[:, k:]
        candidate = np.tanh(a[t, :, 2 * k :] + reset * inner[:, 2 * k :])
        take = present[t, :, None] * (1 - gates[:, :k])
        if trace is not None:
            trace.append((h, gates, inner[:, 2 * k :], candidate, take))
        h = h + take * (candidate - h)
        out[t] = h
    return out


def backward(d_out: np.ndarray, u: np.ndarray, present: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``u``, by backpropagation through
    time from the gradients of all states."""
    steps, n, k = d_out.shape
    d_a, d_u, d_h = np.empty((steps, n, 3 * k), d_out.dtype), np.zeros_like(u), np.zeros((n, k), d_out.dtype)
    for t in reversed(range(steps)):
        h, gates, inner, candidate, take = trace[t]
        d_h = d_h + d_out[t]
        update, reset = gates[:, :k], gates[:, k:]
        d_candidate = d_h * take * (1 - candidate**2)
        d_a[t, :, :k] = -d_h * (candidate - h) * present[t, :, None] * update * (1 - update)
        d_a[t, :, k : 2 * k] = d_candidate * inner * reset * (1 - reset)
        d_a[t, :, 2 * k :] = d_candidate
        d_inner = np.concatenate((d_a[t, :, : 2 * k], d_candidate * reset), 1)
        d_u += h.T @ d_inner
        d_h = d_h * (1 - take) + d_inner @ u.T
    return d_a, d_u


def both_ways(a: tuple[np.ndarray, np.ndarray], p: Params, present: np.ndarray, traces: tuple | None = None) -> np.ndarray:
    """States of a reading from the start and one from the end, side by side.
    ``a`` holds the gate inputs of the two, ``p`` their matrices ``u0`` and
    ``u1``."""
    first, second = traces or (None, None)
    forth = states(a[0], p["u0"], present, first)
    back = states(a[1][::-1], p["u1"], present[::-1], second)
    return np.concatenate((forth, back[::-1]), 2)


def both_ways_backward(
    d_out: np.ndarray, p: Params, present: np.ndarray, traces: tuple, grads: Params
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the two gate inputs; those of ``u0`` and ``u1`` go to
    ``grads``."""
    k = d_out.shape[2] // 2
    forth, grads["u0"] = backward(d_out[:, :, :k], p["u0"], present, traces[0])
    back, grads["u1"] = backward(d_out[::-1, :, k:], p["u1"], present[::-1], traces[1])
    return forth, back[::-1]


class Adam:
    """Steps along gradients with their running means and squares."""

    def __init__(self, params: Params, rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: Params) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.params[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.params[k].dtype)
