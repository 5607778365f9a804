"""A small character-level bidirectional LSTM with a CRF on top, in numpy.

Gates are clipped lines instead of sigmoids, and all windows of a block take
each step together, so tagging whole corpora costs little more than a few
passes over the text.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
#: Characters that a window decides, and those it sees on either side of them.
STRIDE, CONTEXT = 512, 24
WINDOW = STRIDE + 2 * CONTEXT
LANES = 512
#: Emission of a class that a place cannot have.
_NEVER = -1e6
#: Largest slope that training carries from one character back to the one before.
_STEEPEST = 0.05

_SYMBOLS = " 0abcdefghijklmnopqrstuvwxyz@.+-_()[]/:,'\"%=#*"
_TABLE = np.full(0x110000, 1, np.uint8)  # 0 pads windows, 1 stands for all other characters
for _place, _char in enumerate(_SYMBOLS, 2):
    _TABLE[[ord(_char), ord(_char.upper())]] = _place
_TABLE[48:58] = _TABLE[48]
_TABLE[9:14] = _TABLE[32]
_TABLE[[c for c in range(128, 0x3000) if chr(c).isalpha()]] = len(_SYMBOLS) + 2
SYMBOLS = len(_SYMBOLS) + 3


def symbols(text: str) -> np.ndarray:
    """The class of each character."""
    return _TABLE[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


class CharacterTagger:
    """Tags each character with one of ``labels`` classes; class 0 is ordinary text.

    Arrays hold the lanes last, so that every operation runs over long
    stretches of memory: (direction, unit, lane) in a step, and
    (step, class, lane) for emissions.
    """

    def __init__(self, labels: int, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        gates = np.repeat([0.5, 0.9, 0.5, 0.0], HIDDEN)  # input, forget, output, new content
        self.weights = {
            "input": (draw(0, 0.3, (2, 4 * HIDDEN, SYMBOLS)) + gates[:, None]).astype(np.float32),
            "state": draw(0, 0.2, (2, 4 * HIDDEN, HIDDEN)).astype(np.float32),
            "output": draw(0, 0.3, (2, labels, HIDDEN)).astype(np.float32),
            "bias": np.zeros((labels, 1), np.float32),
            "moves": np.zeros((labels, labels), np.float32),
        }

    def _run(self, codes: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Emissions for (steps, lanes) codes, and the states of both directions."""
        w = self.weights
        steps, lanes = codes.shape
        both = np.stack([codes, codes[::-1]]).astype(np.intp)
        states = np.empty((2, steps, HIDDEN, lanes), np.float32)
        h, c = np.zeros((2, 2, HIDDEN, lanes), np.float32)
        z, recurrent = np.empty((2, 2, 4 * HIDDEN, lanes), np.float32)
        for t in range(steps):
            for side in (0, 1):
                np.take(w["input"][side], both[side, t], axis=1, out=z[side], mode="clip")
            np.matmul(w["state"], h, out=recurrent)
            z += recurrent
            if trace is not None:
                trace.append((z.copy(), c.copy()))
            enter, keep, leave, new = _gates(z)
            c *= keep
            new *= enter
            c += new
            np.clip(c, -1, 1, out=c)
            np.multiply(c, leave, out=h)
            states[:, t] = h
        emissions = np.matmul(w["output"][0], states[0])
        emissions += np.matmul(w["output"][1], states[1, ::-1])
        emissions += w["bias"]
        return emissions, states

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The class of each character of each text.

        Long texts are read in overlapping windows; every character takes its
        emissions from the window in whose middle part it lies. The best path
        then runs through the whole text, across the borders of windows, with
        ordinary text before and after it.
        """
        codes = [symbols(text) for text in texts]
        owners = [(k, start) for k, code in enumerate(codes) for start in range(0, len(code), STRIDE)]
        tags = [np.zeros(len(code), np.uint8) for code in codes]
        unsure: list[int] = []
        held = []
        for first in range(0, len(owners), LANES):
            lanes = owners[first : first + LANES]
            grid = np.zeros((len(lanes), WINDOW), np.uint8)
            for row, (k, start) in zip(grid, lanes):
                low = max(0, start - CONTEXT)
                part = codes[k][low : start + STRIDE + CONTEXT]
                row[low - start + CONTEXT :][: len(part)] = part
            emissions = self._run(np.ascontiguousarray(grid.T))[0][CONTEXT : CONTEXT + STRIDE]
            for lane, (k, start) in enumerate(lanes):
                emissions[len(codes[k]) - start :, 1:, lane] = _NEVER
            found = np.flatnonzero(self._may_leave_text(emissions))
            if len(found):
                unsure += (found + first).tolist()
                held.append(emissions[..., found])
        follows = [place > 0 and unsure[place - 1] == lane - 1 and owners[lane][1] > 0 for place, lane in enumerate(unsure)]
        before, last = self._borders(held, follows)
        done = 0
        for emissions in held:
            own = slice(done, done + emissions.shape[2])
            paths = self._best_paths(emissions, before[own], last[own])
            for column, lane in enumerate(unsure[own]):
                k, start = owners[lane]
                part = tags[k][start : start + STRIDE]
                part[:] = paths[: len(part), column]
            done = own.stop
        return tags

    def _borders(self, held: list[np.ndarray], follows: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """The class before each window and its last one on the best path of the text.

        ``follows`` tells which windows continue the one before. The last class
        is -1 where ordinary text comes next, which leaves it to the window.
        """
        moves = self.weights["moves"]
        before, last = np.zeros(len(follows), np.intp), np.full(len(follows), -1)
        joined = np.array([*follows, False]) | np.array([*follows[1:], False, False])
        origins: dict[int, np.ndarray] = {}
        done = 0
        for emissions in held:
            own = np.flatnonzero(joined[done : done + emissions.shape[2]])
            for place, scores in zip((own + done).tolist(), self._scores_by_entry(emissions[..., own]) if len(own) else ()):
                if follows[place]:
                    options = best[:, None] + scores
                    origins[place], best = options.argmax(0), options.max(0)
                else:
                    best = scores[0]
                best = best - best.max()
                if place + 1 == len(follows) or not follows[place + 1]:
                    label = (best + moves[:, 0]).argmax()
                    while follows[place]:
                        label = origins.pop(place)[label]
                        before[place] = last[place - 1] = label
                        place -= 1
            done += emissions.shape[2]
        return before, last

    def _scores_by_entry(self, emissions: np.ndarray) -> np.ndarray:
        """Best score of each (lane, class before the window, last class)."""
        moves = self.weights["moves"]
        emissions = emissions.transpose(0, 2, 1)[:, :, None]
        score = moves + emissions[0]
        for step in emissions[1:]:
            score = (score[..., None] + moves).max(2) + step
        return score

    def _may_leave_text(self, emissions: np.ndarray) -> np.ndarray:
        """Lanes whose best path may leave class 0; in all others it provably does not, whatever lies next to them."""
        moves = self.weights["moves"]
        enter, leave, inside = moves[0, 1:], moves[1:, 0], moves[1:, 1:].max()
        stay = max(0.0, float(inside - moves[0, 0]))
        visit = max(0.0, float(enter.max() + leave.max() - 2 * moves[0, 0]), float(np.ptp(enter)), float(np.ptp(leave)),
                    float(2 * inside - enter.min() - leave.min()) / STRIDE)
        return ((emissions[:, 1:].max(1) - emissions[:, 0]).max(0) > -(stay + visit))

    def _best_paths(self, emissions: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Best path of each lane after the class ``before``, to the class ``last`` or, where that is -1, to ordinary text."""
        moves = self.weights["moves"]
        emissions = emissions.transpose(0, 2, 1)
        steps, lanes, labels = emissions.shape
        came = np.zeros((steps, lanes, labels), np.uint8)
        score = moves[before] + emissions[0]
        for t in range(1, steps):
            options = score[:, :, None] + moves
            came[t] = options.argmax(1)
            score = options.max(1) + emissions[t]
        path = np.empty((steps, lanes), np.uint8)
        path[-1] = np.where(last < 0, (score + moves[:, 0]).argmax(1), last)
        for t in range(steps - 1, 0, -1):
            path[t - 1] = came[t, np.arange(lanes), path[t]]
        return path

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 96, rate: float = 0.02) -> None:
        """Fit to (windows, steps) codes and classes by gradient descent on the CRF likelihood."""
        order = np.random.default_rng(3)
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        step, total = 0, epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            shuffled = order.permutation(len(windows))
            for start in range(0, len(windows), batch):
                chosen = shuffled[start : start + batch]
                gradients = self._gradients(windows[chosen].T, tags[chosen].T)
                step += 1
                pace = rate * (1 - step / (total + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                size = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
                for name, gradient in gradients.items():
                    gradient = gradient / max(1.0, size)
                    first, second = moments[name]
                    first += 0.1 * (gradient - first)
                    second += 0.001 * (gradient * gradient - second)
                    self.weights[name] -= (pace * first / (np.sqrt(second) + 1e-8)).astype(np.float32)

    def _crf_errors(self, emissions: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus observed classes and moves."""
        moves = np.exp(self.weights["moves"].astype(float))
        local = np.exp(emissions - emissions.max(-1, keepdims=True)).astype(float)
        steps, lanes, labels = local.shape
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(-1, keepdims=True)
        for t in range(1, steps):
            ahead[t] = (ahead[t - 1] @ moves) * local[t]
            ahead[t] /= ahead[t].sum(-1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            behind[t] = (behind[t + 1] * local[t + 1]) @ moves.T
            behind[t] /= behind[t].sum(-1, keepdims=True)
        classes = ahead * behind
        classes /= classes.sum(-1, keepdims=True)
        pairs = ahead[:-1, :, :, None] * moves * (local[1:] * behind[1:])[:, :, None, :]
        pairs = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        classes -= np.eye(labels)[tags]
        return classes.astype(np.float32), pairs.astype(np.float32)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, trace = self.weights, []
        emissions, states = self._run(codes, trace)
        lanes = codes.shape[1]
        error, moves = self._crf_errors(emissions.transpose(0, 2, 1), tags)
        error = error.transpose(0, 2, 1) / lanes
        errors = np.stack([error, error[::-1]])
        upstream = np.matmul(w["output"].transpose(0, 2, 1)[:, None], errors)
        both = np.stack([codes, codes[::-1]])
        changes = np.empty((2, len(codes), 4 * HIDDEN, lanes), np.float32)
        dh, dc = np.zeros((2, 2, HIDDEN, lanes), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            raw, before = trace[t]
            slopes = np.where((raw < 1) & (raw > _LOWEST), np.float32(1), np.float32(0.05))
            enter, keep, leave, new = _gates(raw)
            c = before * keep + new * enter
            dh = dh + upstream[:, t]
            dc = (dc + dh * leave) * (np.abs(c) < 1)
            dz = np.concatenate([dc * new, dc * before, dh * np.clip(c, -1, 1), dc * enter], 1) * slopes
            changes[:, t] = dz
            dh = np.clip(np.matmul(w["state"].transpose(0, 2, 1), dz), -_STEEPEST, _STEEPEST)
            dc = np.clip(dc * keep, -_STEEPEST, _STEEPEST)
        flat = changes.transpose(0, 2, 1, 3).reshape(2, 4 * HIDDEN, -1)
        seen = (both.reshape(2, -1, 1) == np.arange(SYMBOLS)).astype(np.float32)
        return {
            "input": flat @ seen,
            "state": np.matmul(changes[:, 1:], states[:, :-1].transpose(0, 1, 3, 2)).sum(1),
            "output": np.matmul(errors, states.transpose(0, 1, 3, 2)).sum(1),
            "bias": error.sum((0, 2))[:, None],
            "moves": moves / lanes,
        }


#: Below these values the gates and the new content are flat.
_LOWEST = np.repeat([0.0, -1.0], [3 * HIDDEN, HIDDEN]).astype(np.float32)[:, None]


def _gates(z: np.ndarray) -> list[np.ndarray]:
    """Clip the gates to 0..1 and the new content to -1..1, in place."""
    np.clip(z[:, : 3 * HIDDEN], 0, 1, out=z[:, : 3 * HIDDEN])
    np.clip(z[:, 3 * HIDDEN :], -1, 1, out=z[:, 3 * HIDDEN :])
    return [z[:, k * HIDDEN : (k + 1) * HIDDEN] for k in range(4)]
