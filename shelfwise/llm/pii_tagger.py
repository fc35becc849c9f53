"""Personal data in texts: exact patterns, and a character tagger for written variants.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their usual
form. A bidirectional LSTM with CRF transitions adds those written otherwise (a card with
dots, a phone number without plus). It learns from the spans that the patterns find in
the corpus, and from the same spans rewritten.

Every kind needs a digit or an at sign, so only windows that hold one are read. Windows
overlap; a character's scores are the weighted mean over its windows, and one best path
over all neighbouring windows decides, so no span depends on where a window begins.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import sampled
from shelfwise.llm.text_arrays import blocks

KINDS = ["email", "ip", "card", "phone"]
TAGS = len(KINDS) + 1  # 0 is no personal data
WINDOW, STEP = 64, 32
LINE = 4000  # characters of the longest piece of text that training sees
HIDDEN = 24

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARRIER = np.zeros(256, bool)
_CARRIER[list(b"0123456789@")] = True

Span = tuple[int, int, int]  # start, kind, end in characters


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks only around at signs, so in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


# The tagger -------------------------------------------------------------------------


def _codes(text: str) -> np.ndarray:
    """Characters as small numbers; 0 pads and 127 stands for all beyond ASCII."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.clip(codes, 1, 127).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """Bidirectional LSTM over characters; its weights are plain arrays by name."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) * 0.15).astype(np.float32)
        self.weights = {"read0": draw(128, 4 * HIDDEN), "keep0": draw(HIDDEN, 4 * HIDDEN),
                        "read1": draw(128, 4 * HIDDEN), "keep1": draw(HIDDEN, 4 * HIDDEN),
                        "out": draw(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS, np.float32),
                        "follow": np.zeros((TAGS, TAGS), np.float32)}
        for way in "01":
            self.weights["read" + way][:, HIDDEN:2 * HIDDEN] += 1  # remember at first

    def _run(self, x: np.ndarray, way: int) -> list[tuple]:
        """States of one direction: gates, cell and output at each step."""
        read, keep = self.weights[f"read{way}"], self.weights[f"keep{way}"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        steps = []
        for t in (range(x.shape[1]) if way == 0 else range(x.shape[1] - 1, -1, -1)):
            z = read[x[:, t]] + h @ keep
            i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN:])
            before = (h, c)
            c = f * c + i * g
            h = o * np.tanh(c)
            steps.append((t, i, f, o, g, c, h, before))
        return steps

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of every character of every window."""
        return self._emit(self._run(x, 0), self._run(x, 1))[0]

    def _emit(self, ahead: list[tuple], back: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([np.stack([s[6] for s in ahead], 1), np.stack([s[6] for s in back[::-1]], 1)], 2)
        return states @ self.weights["out"] + self.weights["bias"], states

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of tag paths ``y``."""
        runs = self._run(x, 0), self._run(x, 1)
        scores, states = self._emit(*runs)
        follow, (n, length) = self.weights["follow"], x.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _logsumexp(ahead[:, t - 1, :, None] + follow, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _logsumexp(follow + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[:, -1], 1)[:, None, None]
        pairs = np.exp(ahead[:, :-1, :, None] + follow + (scores + behind)[:, 1:, None, :] - total[..., None])
        wrong = np.exp(ahead + behind - total)
        rows = np.arange(n)[:, None]
        wrong[rows, np.arange(length), y] -= 1
        moves = pairs.sum((0, 1))
        np.subtract.at(moves, (y[:, :-1], y[:, 1:]), 1)
        grad = {"follow": moves, "bias": wrong.sum((0, 1)),
                "out": np.einsum("nth,ntk->hk", states, wrong, optimize=True)}
        to_states = wrong @ self.weights["out"].T
        for way, run in enumerate(runs):
            keep = self.weights[f"keep{way}"]
            read_grad, keep_grad = np.zeros_like(self.weights[f"read{way}"]), np.zeros_like(keep)
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, i, f, o, g, c, _, (h0, c0) in reversed(run):
                dh = dh + to_states[:, t, way * HIDDEN:(way + 1) * HIDDEN]
                bend = np.tanh(c)
                dc = dc + dh * o * (1 - bend ** 2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f),
                                     dh * bend * o * (1 - o), dc * i * (1 - g ** 2)], 1)
                np.add.at(read_grad, x[:, t], dz)
                keep_grad += h0.T @ dz
                dh, dc = dz @ keep.T, dc * f
            grad[f"read{way}"], grad[f"keep{way}"] = read_grad, keep_grad
        return {name: value / n for name, value in grad.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.01,
              seed: int = 5) -> Tagger:
        """Adam on random batches, with a rate that falls to zero."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1 if len(x) else 1):
            pick = random.integers(0, len(x), batch)
            for name, g in self.gradients(x[pick], y[pick]).items():
                g = np.clip(g, -5, 5)
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                move = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
        return self

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of one stretch of characters."""
        follow, total = self.weights["follow"], scores[0]
        came = np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            options = total[:, None] + follow
            came[t] = options.argmax(0)
            total = options.max(0) + scores[t]
        tags = np.empty(len(scores), np.int64)
        tags[-1] = total.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags


_WEIGHT = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]


def _window_starts(text: str) -> np.ndarray:
    """Windows on a fixed grid that hold a digit or an at sign."""
    at = np.array([m.start() for m in re.finditer(r"[0-9@]", text)], np.int64)
    starts = np.unique(np.concatenate([at // STEP, at // STEP - 1])) * STEP
    return starts[starts >= 0] if len(starts) else starts


def _plausible(kind: int, text: str) -> bool:
    """Whether what the tagger found can be of its kind, however it is written."""
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+\s*@\s*[\w-]+(\s*\.\s*[\w-]+)+", text, re.ASCII))
    if kind == 1:
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def tagged_spans(tagger: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Plausible spans of the tagger that touch none of the ``known`` ones, per text."""
    starts = [_window_starts(text) for text in texts]
    codes = [_codes(text) for text in texts]
    windows = [np.pad(c[s:s + WINDOW], (0, max(0, s + WINDOW - len(c)))) for c, at in zip(codes, starts) for s in at]
    if not windows:
        return [[] for _ in texts]
    stacked = np.stack(windows)
    scores = np.concatenate([tagger.emissions(stacked[k:k + 512]) for k in range(0, len(stacked), 512)])
    result, used = [], 0
    for text, at, old in zip(texts, starts, known):
        own, spans = scores[used:used + len(at)], []
        used += len(at)
        # Stretches of overlapping windows, each decided by one path.
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > WINDOW - 1) + 1) if len(at) else []:
            begin, end = int(at[part[0]]), min(int(at[part[-1]]) + WINDOW, len(text))
            total, weight = np.zeros((end - begin, TAGS), np.float32), np.zeros((end - begin, 1), np.float32)
            for k in part:
                a = int(at[k]) - begin
                size = min(WINDOW, end - begin - a)
                total[a:a + size] += own[k, :size] * _WEIGHT[:size]
                weight[a:a + size] += _WEIGHT[:size]
            tags = tagger.best_path(total / weight)
            edges = np.flatnonzero(np.diff(tags)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(tags)]):
                piece = text[begin + a:begin + b]
                a, b = begin + a + len(piece) - len(piece.lstrip()), begin + b - len(piece) + len(piece.rstrip())
                kind = int(tags[a - begin]) - 1 if a < b else -1
                if kind >= 0 and _plausible(kind, text[a:b]) and not any(a < e and s < b for s, _, e in old):
                    spans.append((a, kind, b))
        result.append(spans)
    return result


def rewritten(kind: int, span: str) -> str:
    """The same data as people write it to be read by people only."""
    if kind == 0:
        return span.replace("@", " @ ")
    if kind == 1:
        return span.replace(".", " . ")
    if kind == 2:
        digits = _digits(span)
        return ".".join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return span.lstrip("+")


def training_windows(texts: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows with tags around every pattern span, as found and rewritten, and around other digits."""
    random = np.random.default_rng(seed)
    x, y = [], []

    def add(text: str, tags: np.ndarray, centre: int) -> None:
        start = max(0, centre - int(random.integers(4, WINDOW - 4)))
        codes, part = _codes(text[start:start + WINDOW]), tags[start:start + WINDOW]
        x.append(np.pad(codes, (0, WINDOW - len(codes))))
        y.append(np.pad(part, (0, WINDOW - len(part))))

    for text in texts:
        spans = pattern_spans(text)
        tags = np.zeros(len(text), np.int64)
        for start, kind, end in spans:
            tags[start:end] = kind + 1
        for start, kind, end in spans:
            add(text, tags, start)
            new = rewritten(kind, text[start:end])
            changed = text[max(0, start - WINDOW):start] + new + text[end:end + WINDOW]
            own = np.concatenate([tags[max(0, start - WINDOW):start], np.full(len(new), kind + 1), tags[end:end + WINDOW]])
            add(changed, own, min(start, WINDOW))
        other = [m.start() for m in re.finditer(r"[0-9@]", text) if not tags[m.start()]]
        for at in other[:: max(1, len(other) // 2)]:
            add(text, tags, at)
    if not x:
        return np.empty((0, WINDOW), np.int64), np.empty((0, WINDOW), np.int64)
    return np.stack(x), np.stack(y)


def fit_tagger(docs: DataFrame, texts: int = 1500) -> Tagger:
    """Train on about ``texts`` documents with digits or at signs, picked by a hash of their text.

    Lines longer than ``LINE`` characters are cut into pieces of that length, all of which may teach.
    """
    carriers = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    pieces = F.regexp_extract_all("text", F.lit(f"[^\n]{{1,{LINE}}}"), F.lit(0))
    picked = (carriers.where(sampled(texts, carriers.count(), "text"))
              .select(F.explode(pieces).alias("line")).where(F.col("line").rlike("[0-9@]")).distinct().orderBy(F.xxhash64("line")).limit(2 * texts).collect())
    return Tagger().train(*training_windows([row.line for row in picked]))


def _spans_of(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Row, text, pattern spans and added spans of the texts that can hold personal data."""
    for block in blocks(texts):
        rows = np.flatnonzero(block.count(_CARRIER)).tolist()
        whole = [block.text(row).decode("utf-8", "replace") for row in rows]
        base = [pattern_spans(text) for text in whole]
        for row, text, old, new in zip(rows, whole, base, tagged_spans(tagger, whole, base)):
            yield block.first + row, text, old, new


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data of every whole text, one row per row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what the patterns find and
    ``base_sha256`` digests it; ``spans`` lists these and the tagger's additions as
    ``kind:start:end`` in characters, end exclusive. Null and empty texts have none.
    """
    written = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            counts = np.zeros((len(KINDS), batch.num_rows), np.int64)
            digests, spans = [nothing] * batch.num_rows, [""] * batch.num_rows
            for row, _, old, new in _spans_of(batch.column(1), tagger):
                np.add.at(counts, ([kind for _, kind, _ in old], row), 1)
                digests[row] = hashlib.sha256(written(old).encode()).hexdigest()
                spans[row] = written(sorted(old + new))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(digests), pa.array(spans)],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        found, "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string")


def redact(tagger: Tagger) -> Callable[[Column], Column]:
    """A column function that puts ``[EMAIL]``, ``[IP]``, ... in place of personal data."""
    def clean(texts: pa.Array) -> pa.Array:
        changed: dict[int, str] = {}
        for row, text, old, new in _spans_of(texts, tagger):
            pieces, done = [], 0
            for start, kind, end in sorted(old + new):
                if start >= done:
                    pieces += [text[done:start], f"[{KINDS[kind].upper()}]"]
                done = max(done, end)
            if pieces:
                changed[row] = "".join(pieces) + text[done:]
        if not changed:
            return texts
        at = pa.array(sorted(changed))
        mask = np.zeros(len(texts), bool)
        mask[at.to_numpy()] = True
        return pc.replace_with_mask(texts, pa.array(mask), pa.array([changed[k] for k in at.to_pylist()], texts.type))

    return F.arrow_udf(clean, "string")
