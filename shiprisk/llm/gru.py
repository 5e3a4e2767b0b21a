"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _tanh(x: np.ndarray) -> np.ndarray:
    """A rational curve close to tanh that reaches -1 and 1 at -3 and 3; much cheaper to compute."""
    x = np.clip(x, -3, 3)
    square = x * x
    return x * (square + 27) / (square * 9 + 27)


def _tanh_slope(x: np.ndarray) -> np.ndarray:
    square = np.minimum(x * x, 9)
    return ((9 - square) / (9 + 3 * square)) ** 2


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BiGRU:
    """Logit of a window of word vectors.

    Each direction reads the window with a gated recurrent unit. Attention weighs the
    joined states of all words, and their weighted mean gives the logit.
    Gate columns are in the order reset, update, candidate.
    """

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 0):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.p = {}
        for way in "fb":
            self.p[f"W{way}"] = draw(inputs, 3 * hidden)
            self.p[f"U{way}"] = draw(hidden, 3 * hidden)
            self.p[f"c{way}"] = np.zeros(3 * hidden, np.float32)
        self.p |= {"a": draw(2 * hidden), "v": draw(2 * hidden), "o": np.zeros(1, np.float32)}

    def project(self, x: np.ndarray) -> list[np.ndarray]:
        """Gate inputs of word vectors: both gates and the candidate, forwards and backwards."""
        n = 2 * self.hidden
        return [x @ self.p[f"W{way}"][:, part] + self.p[f"c{way}"][part]
                for way in "fb" for part in (slice(n), slice(n, None))]

    def _read(self, gates: np.ndarray, new: np.ndarray, there: np.ndarray, way: str,
              keep: list | None = None) -> np.ndarray:
        """States (steps, rows, hidden). Padding changes no state."""
        n, u = self.hidden, self.p[f"U{way}"]
        u_gates, u_new = np.ascontiguousarray(u[:, :2 * n]), np.ascontiguousarray(u[:, 2 * n:])
        h = np.zeros((gates.shape[1], n), gates.dtype)
        out = np.empty((*gates.shape[:2], n), gates.dtype)
        for t in range(len(gates)) if way == "f" else range(len(gates) - 1, -1, -1):
            x = (gates[t] + h @ u_gates) * 0.5
            rz = _tanh(x) * 0.5 + 0.5
            hu = h @ u_new
            y = new[t] + rz[:, :n] * hu
            m = _tanh(y)
            if keep is not None:
                keep.append((t, h, hu, x, rz, y, m))
            h = h + there[t] * (1 - rz[:, n:]) * (m - h)
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        e = np.where(there[..., 0] > 0, states @ self.p["a"], -1e9)
        w = np.exp(e - e.max(axis=0))
        w = w / w.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", w, states)
        return w, pooled, pooled @ self.p["v"] + self.p["o"][0]

    def logits(self, projected: list[np.ndarray], windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Logit per row of ``windows`` (rows, steps), which holds rows of ``projected``."""
        steps = windows.T
        there = (np.arange(windows.shape[1])[:, None] < np.maximum(sizes, 1)).astype(np.float32)[..., None]
        g = [x[steps] for x in projected]
        states = np.concatenate([self._read(g[0], g[1], there, "f"), self._read(g[2], g[3], there, "b")], axis=2)
        return self._pool(states, there)[2]

    def gradients(self, x: np.ndarray, sizes: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over windows ``x`` (rows, steps, inputs), and its gradient."""
        x = x.transpose(1, 0, 2)
        there = (np.arange(len(x))[:, None] < np.maximum(sizes, 1)).astype(np.float32)[..., None]
        n, kept, states = self.hidden, {"f": [], "b": []}, []
        projected = self.project(x)
        for k, way in enumerate("fb"):
            states.append(self._read(*projected[2 * k:2 * k + 2], there, way, kept[way]))
        states = np.concatenate(states, axis=2)
        w, pooled, logit = self._pool(states, there)
        p = _logistic(logit)
        loss = float(-np.mean(y * np.log(p + 1e-7) + (1 - y) * np.log(1 - p + 1e-7)))
        d = ((p - y) / len(y)).astype(np.float32)
        g = {"v": d @ pooled, "o": d.sum(keepdims=True)}
        dpool = d[:, None] * self.p["v"]
        dw = np.einsum("bh,tbh->tb", dpool, states)
        de = w * (dw - (w * dw).sum(axis=0))
        g["a"] = np.einsum("tb,tbh->h", de, states)
        dstates = w[..., None] * dpool + de[..., None] * self.p["a"]
        for k, way in enumerate("fb"):
            u, dh = self.p[f"U{way}"], np.zeros((x.shape[1], n), np.float32)
            gw, gu, gc = (np.zeros_like(self.p[f"{name}{way}"]) for name in "WUc")
            for t, h, hu, a, rz, b, new in reversed(kept[way]):
                dh = dh + dstates[t, :, k * n:(k + 1) * n]
                r, z, dm = rz[:, :n], rz[:, n:], dh * there[t]
                dnew = dm * (1 - z) * _tanh_slope(b)
                slope = _tanh_slope(a) / 4
                dz = -dm * (new - h) * slope[:, n:]
                dr = dnew * hu * slope[:, :n]
                dgate = np.concatenate([dr, dz, dnew], axis=1)
                dhu = np.concatenate([dr, dz, dnew * r], axis=1)
                gw += x[t].T @ dgate
                gc += dgate.sum(axis=0)
                gu += h.T @ dhu
                dh = dh - dm * (1 - z) + dhu @ u.T
            g |= {f"W{way}": gw, f"U{way}": gu, f"c{way}": gc}
        return loss, g

    def fit(self, x: np.ndarray, sizes: np.ndarray, y: np.ndarray, steps: int, batch: int = 128,
            rate: float = 0.01, seed: int = 0) -> "BiGRU":
        """Adam over ``steps`` shuffled batches; the rows are read again and again."""
        r, order = np.random.default_rng(seed), np.zeros(0, np.int64)
        m, s = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            order = order if len(order) else r.permutation(len(y))
            rows, order = order[:batch], order[batch:]
            for k, g in self.gradients(x[rows], sizes[rows], y[rows])[1].items():
                m[k] = 0.9 * m[k] + 0.1 * g
                s[k] = 0.999 * s[k] + 0.001 * g * g
                self.p[k] = (self.p[k] - rate * (m[k] / (1 - 0.9 ** step))
                             / (np.sqrt(s[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self
