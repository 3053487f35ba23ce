"""Personal data in texts: exact patterns, and a character model for what they miss.

The model is a small bidirectional LSTM over character classes with a CRF on
top, trained in numpy on labelled spans. The spans come from the patterns
themselves, partly rewritten into forms that the patterns do not accept, such
as phone numbers without a country code. Each kind of data has digits or an @,
so windows are laid around those characters only; overlapping windows are
decoded together and every character takes its tag from the window in which it
stands most centrally.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest addresses; found from their @, so long words cost nothing."""
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def pattern_spans(text: str | None) -> list[Span]:
    """Spans of the exact patterns: (kind, start, end) by start, then kind."""
    text = text or ""
    found: list[Span] = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# Characters: one class for each sign that matters, one each for digits, letters, capitals, white space and the rest.
_SIGNS = "@.+-()_:/%#,='\""
CLASSES = len(_SIGNS) + 5
TAGS = 1 + 2 * len(KINDS)  # outside; then begin and inside of each kind
WINDOW, STEP, MARGIN = 64, 32, 12


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full(len(codes), len(_SIGNS) + 4, np.int64)
    low = codes < 128
    out[low] = _ASCII[codes[low]]
    return out


def _ascii_classes() -> np.ndarray:
    n = len(_SIGNS)
    kind = {c: i for i, c in enumerate(_SIGNS)}
    group = lambda c: n if c.isdigit() else n + 2 if c.isupper() else n + 1 if c.islower() else n + 3 if c.isspace() else n + 4
    return np.array([kind.get(chr(i), group(chr(i))) for i in range(128)])


_ASCII = _ascii_classes()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


class SpanTagger:
    """A bidirectional LSTM with a CRF over the tags; weights are plain arrays."""

    def __init__(self, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        w = {}
        for d in "fb":
            w["in" + d] = rng.normal(0, 0.3, (CLASSES, 4 * hidden))
            w["re" + d] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            w["in" + d][:, hidden : 2 * hidden] += 1.0  # open forget gates
        w["out"] = rng.normal(0, 0.2, (2 * hidden, TAGS))
        w["bias"] = np.zeros(TAGS)
        w["move"] = np.zeros((TAGS, TAGS))
        self.w = {k: v.astype(np.float32) for k, v in w.items()}

    def _run(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        n, length, h = len(x), x.shape[1], self.hidden
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        out, steps = np.empty((n, length, h), np.float32), []
        for t in range(length) if d == "f" else reversed(range(length)):
            z = self.w["in" + d][x[:, t]] + state @ self.w["re" + d]
            i, f, o = (_sigmoid(z[:, k * h : (k + 1) * h]) for k in range(3))
            g = np.tanh(z[:, 3 * h :])
            before, last = cell, state
            cell = f * cell + i * g
            squashed = np.tanh(cell)
            state = o * squashed
            out[:, t] = state
            steps.append((t, i, f, o, g, before, squashed, last))
        return out, steps

    def scores(self, x: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, "f")[0], self._run(x, "b")[0]], axis=2)
        return both @ self.w["out"] + self.w["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        score = self.scores(x)
        n, length, _ = score.shape
        best, back = score[:, 0], np.empty((n, length, TAGS), np.int64)
        for t in range(1, length):
            step = best[:, :, None] + self.w["move"]
            back[:, t] = step.argmax(axis=1)
            best = step.max(axis=1) + score[:, t]
        tags = np.empty((n, length), np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(n), t, tags[:, t]]
        return tags

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of tags ``y``."""
        n, length, h = len(x), x.shape[1], self.hidden
        (front, fs), (behind, bs) = self._run(x, "f"), self._run(x, "b")
        both = np.concatenate([front, behind], axis=2)
        score = both @ self.w["out"] + self.w["bias"]
        move = self.w["move"]

        def total(a: np.ndarray, axis: int) -> np.ndarray:
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, after = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = total(ahead[:, t - 1][:, :, None] + move, 1) + score[:, t]
        for t in range(length - 2, -1, -1):
            after[:, t] = total(move + (score[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        z = total(ahead[:, -1], 1)
        d_score = np.exp(ahead + after - z[:, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + move + (score + after)[:, 1:, None, :] - z[:, None, None, None])
        d_move = pair.sum(axis=(0, 1))
        np.subtract.at(d_move, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        d_score[np.arange(n)[:, None], np.arange(length), y] -= 1
        flat = d_score.reshape(-1, TAGS)
        grad = {"out": both.reshape(-1, 2 * h).T @ flat, "bias": flat.sum(axis=0), "move": d_move}
        d_both = d_score @ self.w["out"].T
        for d, steps, d_out in (("f", fs, d_both[:, :, :h]), ("b", bs, d_both[:, :, h:])):
            d_in, d_re = np.zeros_like(self.w["in" + d]), np.zeros_like(self.w["re" + d])
            d_state, d_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            for t, i, f, o, g, before, squashed, last in reversed(steps):
                d_state = d_state + d_out[:, t]
                d_cell = d_cell + d_state * o * (1 - squashed**2)
                dz = np.concatenate(
                    [d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)], axis=1
                )
                np.add.at(d_in, x[:, t], dz)
                d_re += last.T @ dz
                d_state, d_cell = dz @ self.w["re" + d].T, d_cell * f
            grad |= {"in" + d: d_in, "re" + d: d_re}
        return {k: v / n for k, v in grad.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 4) -> None:
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            for k, g in self.gradients(x[rows], y[rows]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = rate * (1 - step / (steps + 1))
                self.w[k] -= (size * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every digit and @ with a margin."""
    starts: list[int] = []
    for m in re.finditer(r"[0-9@]", text):
        first = max(0, m.start() - MARGIN) // STEP * STEP
        for s in range(max(first, starts[-1] + STEP if starts else 0), m.start() + MARGIN + 1, STEP):
            starts.append(s)
    return starts


def _window(classes: np.ndarray, start: int) -> np.ndarray:
    part = classes[start : start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)), constant_values=len(_SIGNS) + 3)


def tagged_spans(starts: list[int], tags: np.ndarray) -> list[Span]:
    """Reconcile the windows of one text: each character's tag from its most central window, then runs of a kind."""
    chosen: dict[int, tuple[int, int]] = {}
    for s, row in zip(starts, tags):
        for k in np.flatnonzero(row):
            chosen.setdefault(s + int(k), (WINDOW, 0))
    for s, row in zip(starts, tags):
        for k in range(WINDOW):
            at = s + k
            if at in chosen:
                off = abs(2 * k - WINDOW)
                if off < chosen[at][0]:
                    chosen[at] = off, int(row[k])
    spans: list[Span] = []
    for at in sorted(chosen):
        tag = chosen[at][1]
        if not tag:
            continue
        kind = KINDS[(tag - 1) // 2]
        if spans and spans[-1][2] == at and spans[-1][0] == kind and tag % 2 == 0:
            spans[-1] = (kind, spans[-1][1], at + 1)
        else:
            spans.append((kind, at, at + 1))
    return spans


def plausible(kind: str, text: str) -> bool:
    """Whether a span found by the model has the digits and signs its kind cannot do without."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "email":
        return "@" in text[1:-1]
    if kind == "ip":
        return 4 <= len(digits) <= 12 and text.count(".") == 3
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 7 <= len(digits) <= 15


def training_windows(examples: list[tuple[str, list[Span]]], seed: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags of labelled texts; half of the phone numbers lose their country code."""
    rng = np.random.default_rng(seed)
    xs, ys = [], []
    for text, spans in examples:
        for kind, a, b in spans or [("", len(text) // 2, len(text) // 2)]:
            part, shift = text[a:b], 0
            if kind == "phone" and rng.random() < 0.5 and re.match(r"\+[0-9]+[ -]", part):
                shift = re.match(r"\+[0-9]+[ -]", part).end()
            changed = text[:a] + text[a + shift :]
            end = b - shift
            start = max(0, int(rng.integers(max(0, end - WINDOW + 4), a + 1)) if end - a < WINDOW - 4 else a)
            tags = np.zeros(len(changed), np.int64)
            for k, s, e in spans:
                s, e = (s, e) if e <= a else (s - shift, e - shift) if s > a else (a, end)
                tags[s:e] = 2 * KINDS.index(k) + 2
                tags[s] -= 1
            xs.append(_window(character_classes(changed), start))
            ys.append(np.pad(tags[start : start + WINDOW], (0, max(0, WINDOW - len(tags) + start))))
    return np.array(xs), np.array(ys)


def fit_span_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = 4000) -> SpanTagger | None:
    """Train on snippets with digits or an @ from at most ``texts`` documents, chosen by a hash of the id.

    None if no document has personal data to learn from.
    """

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0):
                text = text.as_py()
                for _, a, b in pattern_spans(text)[:20]:
                    out.append(text[max(0, a - WINDOW) : b + WINDOW])
                signs = [m.start() for m in re.finditer("[0-9@]", text)][:: 40]
                out += [text[max(0, s - WINDOW) : s + WINDOW] for s in signs[:5]]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["snippet"])

    ids = docs.where(F.col(text_col).rlike("[0-9@]")).select(F.col(id_col).alias("key")).distinct()
    picked = ids.orderBy(F.xxhash64("key"), "key").limit(texts)
    sample = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(picked), "key")
    found = sample.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(snippets, "snippet string").collect()
    examples = [(t, pattern_spans(t)) for t in sorted({r["snippet"] for r in found})]
    if not any(spans for _, spans in examples):
        return None
    tagger = SpanTagger()
    tagger.train(*training_windows(examples))
    return tagger


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, one row per input row.

    Returns the id column and ``base`` and ``spans``: lists of ``kind``,
    ``start`` and ``end`` (code points, end exclusive) by start, then kind.
    ``base`` has the exact patterns; ``spans`` adds what the model finds
    outside them. Null and empty texts have none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def listed(spans: list[Span]) -> list[dict]:
        ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
        return [{"kind": k, "start": a, "end": b} for k, a, b in ordered]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            added: list[list[Span]] = [[] for _ in texts]
            if tagger is not None:
                starts = [window_starts(t) for t in texts]
                for row, tags in _decoded(tagger, texts, starts):
                    for kind, a, b in tagged_spans(starts[row], tags):
                        apart = all(b <= s or e <= a for _, s, e in base[row])
                        if apart and plausible(kind, texts[row][a:b]):
                            added[row].append((kind, a, b))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(listed, base), pa.list_(span)), pa.array([listed(b + a) for b, a in zip(base, added)], pa.list_(span))],
                names=[id_col, "base", "spans"],
            )

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(id_col, text_col).mapInArrow(task, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, base {kind}, spans {kind}")


def _decoded(tagger: SpanTagger, texts: list[str], starts: list[list[int]], at_once: int = 2048) -> Iterator[tuple[int, np.ndarray]]:
    """Tags of every text's windows, decoded in batches across texts."""
    rows: list[int] = []
    windows: list[np.ndarray] = []
    for row, where in enumerate(starts):
        if where:
            classes = character_classes(texts[row])
            rows.append(row)
            windows.append(np.array([_window(classes, s) for s in where]))
        if windows and (row == len(texts) - 1 or sum(map(len, windows)) >= at_once):
            every = np.concatenate(windows)
            tags = np.concatenate([tagger.decode(every[i : i + at_once]) for i in range(0, len(every), at_once)])
            cuts = np.cumsum([len(w) for w in windows])[:-1]
            yield from zip(rows, np.split(tags, cuts))
            rows, windows = [], []
    if windows:
        every = np.concatenate(windows)
        tags = np.concatenate([tagger.decode(every[i : i + at_once]) for i in range(0, len(every), at_once)])
        yield from zip(rows, np.split(tags, np.cumsum([len(w) for w in windows])[:-1]))
