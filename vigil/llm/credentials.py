"""Secrets in texts: fixed patterns, and a small network for what they miss.

The patterns find assignments to names such as ``password``, access keys and
long hexadecimal strings. Every other long run of key-like characters is judged
by a convolutional network over its characters and those around it. A run that
is longer than the network's window is judged in overlapping windows, so a key
is found wherever it stands in a path, and only the windows with a key count as
secret. The network's output is calibrated, and its threshold is the highest
that still finds the wanted share of held-out windows with a secret.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigil.llm.words import Words, byte_classes, find_words, lower_table, pieces, text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "model")
SECRETS = "array<struct<kind:string,start:long,end:long>>"

_KEY = string.ascii_letters + string.digits + "+/_=-"
_RUN = byte_classes([b for b in range(256) if chr(b) not in _KEY])
_HEX_RUN = byte_classes([b for b in range(256) if chr(b) not in "0123456789abcdef"])
_LOWER = lower_table()
SHORTEST, BEFORE, INSIDE, AFTER = 16, 20, 40, 4
STEP = 10       # from one window of a run to the next
TELLING = 20    # so much of a key makes a window secret; every part of a key is in such a window
_BATCH = 2048


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in characters; kind is an index into ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found)


@dataclass(frozen=True)
class Finding:
    """A key-like string with the text around it."""
    before: str
    candidate: str
    after: str
    secret: bool


def example_findings(n: int = 6000, seed: int = 11) -> list[Finding]:
    """Made-up findings, half of them secrets: random keys against the long strings that pages are full of."""
    rng = np.random.default_rng(seed)
    pick = lambda letters, size: "".join(rng.choice(list(letters), size))
    syllables = ["an", "tion", "ver", "lo", "re", "sta", "con", "mu", "ing", "el", "der", "po", "qua", "is"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 5)))
    number = lambda size: pick(string.digits, size)
    onsets = "b c d f g h j k l m n p r s t v w z br ch cl cr dr fl fr gr kn pl pr qu sch sh sp st str th tr wh".split() + [""] * 8
    vowels = "a e i o u a e i o u y ai au ea ee ei eu ie io oo ou".split()
    codas = "b d f g k l m n p r s t x ch ck ct gh ht ll nd ng ns nt rd rn rs rt sch sh ss st th tt tz".split() + [""] * 20
    sound = lambda: rng.choice(onsets) + rng.choice(vowels) + rng.choice(codas)
    plain = lambda least=1, most=4: "".join(sound() for _ in range(rng.integers(least, most)))
    styles = [str.lower, str.lower, str.capitalize, str.upper]
    styled = lambda text: styles[rng.integers(len(styles))](text)
    secrets = [
        lambda: pick(string.ascii_letters + string.digits, rng.integers(20, 64)),
        lambda: pick(string.ascii_letters + string.digits + "+/", rng.integers(24, 64)) + "=" * int(rng.integers(3)),
        lambda: pick("0123456789ABCDEF", rng.integers(24, 64)),
        lambda: f"{rng.choice(['sk', 'pk', 'ghp', 'key'])}_{pick(string.ascii_letters + string.digits, 32)}",
        lambda: pick(string.ascii_letters, rng.integers(20, 64)),
        lambda: pick(string.ascii_lowercase if rng.random() < 0.5 else string.ascii_uppercase, rng.integers(20, 64)),
    ]
    harmless = [
        lambda: "-".join([word(), word(), word(), word(), number(rng.integers(1, 5))]),
        lambda: "/".join([word(), number(4), number(2), word() + "-" + word(), word() + number(1)]),
        lambda: "_".join([word() for _ in range(4)]) + number(2),
        lambda: number(rng.integers(16, 30)),
        lambda: f"{number(4)}-{number(2)}-{number(2)}-{word()}{word()}",
        lambda: word() + word() + word() + word() + number(rng.integers(1, 4)) + word(),
        lambda: (word() + "-" + word()).upper() + "-" + number(8) + "-" + word(),
        lambda: rng.choice(list("-=_")) * int(rng.integers(12, 40)) + number(3),
        lambda: styled(plain(5, 10)),
        lambda: styled(plain(5, 10)),
        lambda: styled("".join(word() for _ in range(4))),
        lambda: "".join(plain().capitalize() for _ in range(rng.integers(3, 6))),
        lambda: styled(str(rng.choice(list("-_/"))).join(plain() for _ in range(rng.integers(3, 7)))),
        lambda: rng.choice(list("-=_/+" + string.ascii_letters)) * int(rng.integers(16, 80)),
    ]
    names = ["key: ", "auth ", "Bearer ", "login=", "credential "]
    out = []
    for i in range(n):
        secret = i % 2 == 0
        candidate = ""
        while len(candidate) < SHORTEST:
            candidate = (secrets if secret else harmless)[rng.integers(len(secrets if secret else harmless))]()
        before = " ".join(word() for _ in range(4)) + " " + (str(rng.choice(names)) if rng.random() < 0.4 * secret else "")
        after = " " + word()
        if rng.random() < 0.3:
            path = [harmless[rng.integers(3)]() for _ in range(rng.integers(1, 4))]
            before, after = before + "/".join(path) + str(rng.choice(list("/-_="))), str(rng.choice(["", "/" + word()])) + after
        out.append(Finding(before, candidate, after, secret))
    return out


class Network:
    """Characters to vectors, one convolution, the largest and mean response, one output."""

    WIDTH, SIZE, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = [rng.normal(0, 0.5, (257, self.SIZE)).astype(np.float32),
                        normal(self.WIDTH * (self.SIZE + 1), self.FILTERS), np.zeros(self.FILTERS, np.float32),
                        normal(2 * self.FILTERS, 1), np.zeros(1, np.float32)]
        self.scale, self.threshold = (1.0, 0.0), 0.5

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        letters, kernel, bias, out, shift = self.weights
        inside = np.zeros((*x.shape, 1), np.float32)
        inside[:, BEFORE:BEFORE + INSIDE] = 1
        v = np.concatenate([letters[x], inside], 2)
        n = x.shape[1] - self.WIDTH + 1
        cols = np.concatenate([v[:, k:k + n] for k in range(self.WIDTH)], 2)
        r = np.maximum(cols @ kernel + bias, 0)
        pooled = np.concatenate([r.max(1), r.mean(1)], 1)
        return cols, r, pooled, (pooled @ out + shift)[:, 0]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        cols, r, pooled, z = self.forward(x)
        letters, kernel, _, out, _ = self.weights
        dz = (1 / (1 + np.exp(-z)) - y)[:, None].astype(np.float32) / len(y)
        dp = dz @ out.T
        dr = np.repeat(dp[:, None, self.FILTERS:] / r.shape[1], r.shape[1], 1)
        i, f = np.meshgrid(np.arange(len(x)), np.arange(self.FILTERS), indexing="ij")
        dr[i, r.argmax(1), f] += dp[:, :self.FILTERS]
        dr *= r > 0
        dc = dr @ kernel.T
        dl = np.zeros_like(letters)
        for k in range(self.WIDTH):
            part = dc[:, :, k * (self.SIZE + 1):(k + 1) * (self.SIZE + 1) - 1]
            np.add.at(dl, x[:, k:k + r.shape[1]], part)
        flat = dr.reshape(-1, self.FILTERS)
        return [dl, cols.reshape(len(flat), -1).T @ flat, flat.sum(0), pooled.T @ dz, dz.sum(0)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = np.concatenate([self.forward(x[i:i + _BATCH])[-1] for i in range(0, len(x), _BATCH)] or [np.zeros(0)])
        return 1 / (1 + np.exp(-(self.scale[0] * z + self.scale[1])))


def train(findings: Sequence[Finding], recall: float = 0.98, epochs: int = 6, seed: int = 3) -> Network:
    """Fit on three quarters of the findings; calibrate and set the threshold on the rest.

    Findings are cut into the windows that a scan of their texts judges. Those
    with too little of a key to tell are left out.
    """
    runs = find_words(pa.array([f.before + f.candidate + f.after for f in findings]), _RUN)
    windows = Windows.of(runs)
    start = runs.offsets[:-1] + [len(f.before.encode()) for f in findings]
    end = start + [len(f.candidate.encode()) for f in findings]
    text, secret = windows.text, np.array([f.secret for f in findings])
    shared = np.minimum(windows.ends, end[text]) - np.maximum(windows.starts, start[text])
    whole = shared >= np.minimum(TELLING, (end - start)[text])
    clear = np.flatnonzero(whole | (shared <= 0) | ~secret[text])
    x, y, text = windows.codes(runs, clear), (whole & secret[text])[clear].astype(np.float32), text[clear]
    rng, net = np.random.default_rng(seed), Network(seed)
    aside = np.isin(text, rng.permutation(len(findings))[:len(findings) // 4])
    own, held = np.flatnonzero(~aside), np.flatnonzero(aside)
    mean, square, step = [0.0 * w for w in net.weights], [0.0 * w for w in net.weights], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(own), max(1, len(own) // 64)):
            step += 1
            for k, g in enumerate(net.gradients(x[batch], y[batch])):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                net.weights[k] -= (0.004 * mean[k] / (1 - 0.9 ** step)
                                   / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    z = np.concatenate([net.forward(x[part])[-1] for part in np.array_split(held, 1 + len(held) // _BATCH)])
    a, b = 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-(a * z + b))) - y[held]
        a, b = a - 0.05 * (error * z).mean(), b - 0.05 * error.mean()
    net.scale = (float(a), float(b))
    net.threshold = float(np.quantile(net.probability(x[held])[y[held] > 0], 1 - recall, method="lower"))
    return net


@lru_cache(1)
def default_network() -> Network:
    return train(example_findings())


def _window(before: bytes, candidate: bytes, after: bytes) -> np.ndarray:
    """Character codes around the start of a candidate; 256 where there is none."""
    parts = (before[-BEFORE:].rjust(BEFORE, b"\0"), candidate[:INSIDE].ljust(INSIDE, b"\0"), after[:AFTER].ljust(AFTER, b"\0"))
    codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    return np.where(codes == 0, 256, codes)


@dataclass(frozen=True)
class Windows:
    """What the network judges: all long runs, in overlapping parts of at most ``INSIDE`` bytes."""
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, runs: Words) -> Windows:
        long = np.flatnonzero(runs.ends - runs.starts >= SHORTEST)
        last = np.maximum(runs.starts[long], runs.ends[long] - INSIDE)
        number = 1 - (runs.starts[long] - last) // STEP
        run = np.repeat(long, number)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(number) - number, number)
        starts = np.minimum(runs.starts[run] + STEP * nth, np.repeat(last, number))
        return cls(np.searchsorted(runs.bounds, run, "right") - 1, starts, np.minimum(starts + INSIDE, runs.ends[run]))

    def codes(self, runs: Words, some: np.ndarray) -> np.ndarray:
        spans = zip(runs.offsets[self.text[some]].tolist(), self.starts[some].tolist(), self.ends[some].tolist(),
                    runs.offsets[self.text[some] + 1].tolist(), strict=True)
        cut = lambda a, b: runs.data[a:b].tobytes()
        return np.array([_window(cut(max(first, a - BEFORE), a), cut(a, b), cut(b, min(last, b + AFTER)))
                         for first, a, b, last in spans], np.int64).reshape(-1, BEFORE + INSIDE + AFTER)


def secret_spans(texts: pa.Array, network: Network) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of all secrets in each text, by start, then kind."""
    data, offsets = text_bytes(texts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(characters, offsets)
    rest = data.copy()
    for i in _with_patterns(data, offsets, texts):
        out[i] = pattern_spans(texts[i].as_py())
        for a, _, b in out[i]:
            at = characters[first[i] + a]
            rest[at:at + b - a] = 32    # patterns match ASCII only
    runs = find_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(rest)]), _RUN)
    windows = Windows.of(runs)
    for i in range(0, len(windows.text), _BATCH):
        some = np.arange(i, min(i + _BATCH, len(windows.text)))
        for k in some[network.probability(windows.codes(runs, some)) >= network.threshold]:
            t = int(windows.text[k])
            start = int(np.searchsorted(characters, windows.starts[k]) - first[t])
            end = start + int(windows.ends[k] - windows.starts[k])
            if out[t] and out[t][-1][1] == 3 and start <= out[t][-1][2]:
                start = out[t].pop()[0]
            out[t].append((start, 3, end))
    return [sorted(spans) for spans in out]


def _with_patterns(data: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> list[int]:
    """Texts that can match a pattern at all: they hold one of its fixed parts."""
    at = []
    for content, parts in ((_LOWER[data].tobytes(), (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")),
                           (data.tobytes(), (b"AKIA",))):
        for part in parts:
            hit = content.find(part)
            while hit >= 0:
                at.append(hit)
                hit = content.find(part, hit + 1)
    hexes = find_words(texts, _HEX_RUN)
    at += hexes.starts[hexes.ends - hexes.starts >= 24].tolist()
    return np.unique(np.searchsorted(offsets, at, "right") - 1).tolist()


def find_secrets(docs: DataFrame, network: Network | None = None) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start and end in characters; none for a NULL text."""
    network = network or default_network()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found]
                     for found in secret_spans(batch["text"], network)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(spans, kind)})

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, f"doc_id long, secrets {SECRETS}")


def mask_secrets(docs: DataFrame, mask: str = "<secret>", network: Network | None = None) -> DataFrame:
    """All columns of ``docs``; in ``text``, ``mask`` stands for each secret."""
    network = network or default_network()

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch["text"].to_pylist()
            for i, spans in enumerate(secret_spans(batch["text"], network)):
                kept, at = [], 0
                for a, _, b in spans:
                    if b > at:
                        kept += [texts[i][at:a], mask] if a >= at else []
                        at = b
                if spans:
                    texts[i] = "".join(kept) + texts[i][at:]
            columns = [pa.array(texts, pa.string()) if n == "text" else c
                       for n, c in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.record_batch(columns, names=batch.schema.names)

    return docs.mapInArrow(hide, docs.schema)
