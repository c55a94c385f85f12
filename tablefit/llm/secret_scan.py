"""Find passwords, access keys and other secrets in texts.

Fixed rules find the usual forms. Besides, every token of eight characters or
more is a candidate, ordinary words included: a character convolutional network
reads it together with its surroundings and reports it where it looks like a
secret, whether or not a rule finds it too. The network learns from what the
rules find and from random keys put in the place of other tokens, so that it
also works on corpora with few secrets. Its output is calibrated on findings
held back from training. There the threshold is raised above every token that is
no secret, as far as this misses few of the secrets.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.work import written

#: The kinds of secrets that rules find, in order, with the group and the number of characters that a finding needs.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNT = "learnt"
LEAST_LENGTH = 8
CANDIDATE = re.compile(rf"[\w.@+/=!#$%&*~^-]{{{LEAST_LENGTH},}}")
KEY_ALPHABETS = [b"0123456789abcdef", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]
KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)

BEFORE, WINDOW = 24, 96
#: Marks the characters of a token in its window by their highest bit.
TOKEN_CODES = bytes(128 | code for code in range(256))
FINDINGS_PER_CLASS = 8000
RANDOM_KEYS = 2000
TEXTS_AT_ONCE = 200
LEAST_FINDINGS = 20
LEAST_RECALL = 0.95
USUAL_THRESHOLD = 0.5
SYMBOLS, WIDTH, FILTERS, SPAN = 256, 8, 16, 5


def rule_findings(text: str) -> list[tuple[int, int, int, str, int]]:
    """(start, order of the kind, end, kind, start of the secret itself), sorted."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if kind != "assign" or KEYWORD.search(text):
            found += [(m.start(), order, m.end(), kind, m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) by start, then in the order of the kinds."""
    return [(start, end, kind) for start, _, end, kind, _ in rule_findings(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of at least eight characters, without full stops at their end."""
    spans = [(m.start(), m.start() + len(m[0].rstrip("."))) for m in CANDIDATE.finditer(text)]
    return [(start, end) for start, end in spans if end - start >= LEAST_LENGTH]


def windows_of(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    """The characters around each candidate, one byte each; 0 is outside the text and 1 beyond ASCII.

    Those of the candidate itself are marked, so that a key beside a word does
    not make the word a secret.
    """
    codes = b"\0" * BEFORE + text.encode("ascii", "replace").replace(b"?", b"\1") + b"\0" * WINDOW if spans else b""
    return [(codes[start : start + BEFORE] + codes[start + BEFORE : end + BEFORE].translate(TOKEN_CODES) + codes[end + BEFORE : start + WINDOW])[:WINDOW] for start, end in spans]


def window(text: str, start: int, end: int | None = None) -> bytes:
    """The window of one candidate, which goes on to the end of the text if ``end`` is not given."""
    return windows_of(text, [(start, len(text) if end is None else end)])[0]


@dataclass
class Network:
    """Embedding, one convolution, the maximum over all places and a logistic output."""

    characters: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.characters[codes]
        places = np.lib.stride_tricks.sliding_window_view(embedded, SPAN, axis=1).reshape(len(codes), WINDOW - SPAN + 1, WIDTH * SPAN)
        active = places @ self.filters + self.filter_bias
        at = active.argmax(axis=1)
        highest = np.maximum(np.take_along_axis(active, at[:, None], axis=1)[:, 0], 0)
        return places, at, highest, highest @ self.output[:-1] + self.output[-1]

    def scores(self, windows: list[bytes]) -> list[np.ndarray]:
        """The last output of ``forward``, from what each character and pair of characters adds to a filter."""
        one = (self.characters @ self.filters.reshape(WIDTH, SPAN, FILTERS).transpose(1, 0, 2)).astype(np.float32)
        first, second = [(one[k][:, None] + one[k + 1]).reshape(-1, FILTERS) for k in (0, 2)]
        last, parts, places = one[4] + self.filter_bias.astype(np.float32), [], WINDOW - SPAN + 1
        for k in range(0, len(windows), 64):
            codes = as_codes(windows[k : k + 64]).T.astype(np.intp, order="C")
            pairs = codes[:-1] * SYMBOLS + codes[1:]
            active = first.take(pairs[:places], axis=0, mode="clip")
            active += second.take(pairs[2 : places + 2], axis=0, mode="clip")
            active += last.take(codes[4:], axis=0, mode="clip")
            parts.append(np.maximum(active.max(axis=0), 0) @ self.output[:-1] + self.output[-1])
        return parts

    def probability(self, windows: list[bytes]) -> np.ndarray:
        parts = self.scores(windows)
        return 1 / (1 + np.exp(-np.clip(self.scale * np.concatenate([np.zeros(0), *parts]) + self.shift, -30, 30)))


def as_codes(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)


def calibrated(scores: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn scores into probabilities (Platt's method)."""
    inputs, weights = np.column_stack([scores, np.ones(len(scores))]), np.array([1.0, 0.0])
    goal = np.where(target > 0, (target.sum() + 1) / (target.sum() + 2), 1 / ((1 - target).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights += np.clip(np.linalg.solve(bend, inputs.T @ (goal - p)), -2, 2)
    return float(weights[0]), float(weights[1])


def fitted_network(windows: list[bytes], target: np.ndarray, epochs: int = 12, seed: int = 1) -> Network:
    """Train on four fifths of the labelled findings; calibrate and set the threshold on the rest."""
    draw = np.random.default_rng(seed)
    network = Network(draw.normal(0, 0.3, (SYMBOLS, WIDTH)), draw.normal(0, 0.2, (WIDTH * SPAN, FILTERS)), np.zeros(FILTERS), np.r_[draw.normal(0, 0.3, FILTERS), 0.0])
    codes, order = as_codes(windows), draw.permutation(len(windows))
    held, rest = order[::5], np.setdiff1d(order, order[::5])
    layers = [network.characters, network.filters, network.filter_bias, network.output]
    means, squares, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(rest), -(-len(rest) // 64)):
            places, at, highest, score = network.forward(codes[batch])
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target[batch]) / len(batch)
            to_filters = error[:, None] * network.output[:-1] * (highest > 0)
            read = places[np.arange(len(batch))[:, None], at]
            to_places = to_filters[:, :, None] * network.filters.T
            to_characters = np.zeros_like(network.characters)
            spots = at[:, :, None] + np.arange(SPAN)
            letters = codes[batch][np.arange(len(batch))[:, None, None], spots]
            np.add.at(to_characters, letters, to_places.reshape(len(batch), FILTERS, WIDTH, SPAN).transpose(0, 1, 3, 2))
            slopes = [to_characters, np.einsum("nf,nfi->if", to_filters, read), to_filters.sum(0), np.r_[highest.T @ error, error.sum()]]
            step += 1
            for layer, slope, mean, square in zip(layers, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                layer -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network.scale, network.shift = calibrated(network.forward(codes[held])[3], target[held])
    chances = network.probability([windows[k] for k in held])
    true, highest_other = np.sort(chances[target[held] > 0]), chances[target[held] == 0].max(initial=0.0)
    if len(true):
        network.threshold = min(max(USUAL_THRESHOLD, float(np.nextafter(highest_other, 2))), float(true[int((1 - LEAST_RECALL) * len(true))]))
    return network


def with_random_key(around: bytes, draw: np.random.Generator) -> bytes:
    """A window with a random key in the place of its token."""
    key = bytes(draw.choice(np.frombuffer(KEY_ALPHABETS[draw.integers(len(KEY_ALPHABETS))], np.uint8), draw.integers(12, 65)))
    return (around[:BEFORE] + key.translate(TOKEN_CODES) + around[BEFORE:].lstrip(TOKEN_CODES)).ljust(WINDOW)[:WINDOW]


def labelled_findings(docs: DataFrame, per_class: int = FINDINGS_PER_CLASS) -> DataFrame:
    """Windows around tokens in the texts: secret (a rule confirms it), word (letters only, and small ones after the first), place and window.

    Every task returns the ``per_class`` windows of each label that come first
    by ``place``, a hash. In about half of them the text before the token is
    blanked, so that the network learns the form of secrets and not just the
    rules' keywords.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bounds = defaultdict(set), defaultdict(lambda: 1 << 32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                covered = [(start, end) for _, _, end, _, start in rule_findings(text or "")]
                spans = candidates(text or "")
                for (start, end), around in zip(spans, windows_of(text, spans)):
                    secret = bool(covered) and any(a < end and start < b for a, b in covered)
                    if around[BEFORE] % 2:
                        around = b" " * BEFORE + around[BEFORE:]
                    place, kind = zlib.crc32(around), (secret, text[start:end].isalpha() and text[start + 1 : end].islower())
                    if place <= bounds[kind]:
                        kept[kind].add((place, around))
                        if len(kept[kind]) > 2 * per_class:
                            kept[kind] = set(sorted(kept[kind])[:per_class])
                            bounds[kind] = max(kept[kind])[0]
        rows = [(*kind, *own) for kind, found in kept.items() for own in sorted(found)[:per_class]]
        kinds = {"secret": pa.bool_(), "word": pa.bool_(), "place": pa.int64(), "window": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], [*kinds])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(label, "secret boolean, word boolean, place long, window binary")


def train(findings: DataFrame, per_class: int = FINDINGS_PER_CLASS) -> Network | None:
    """Fit a network to up to ``per_class`` secrets, other tokens and words, and to random keys; None if fewer than 20 are no secrets.

    Secrets that no rule finds are among the other tokens. A network fitted to
    the other half of these leaves them out before the last fit.
    """
    def chosen(which: str) -> list[bytes]:
        own = findings.where(which).select("place", "window").distinct()
        total = own.count()
        if total > 2 * per_class:
            # Without this bound, every task would send its first windows to the Spark driver.
            own = own.where(F.col("place") <= own.agg(F.percentile_approx("place", 1.5 * per_class / total)).first()[0])
        return [bytes(r.window) for r in own.orderBy("place", "window").limit(per_class).collect()]

    others = chosen("not secret and not word") + chosen("not secret and word")
    if len(others) < LEAST_FINDINGS:
        return None
    draw = np.random.default_rng(0)
    true = chosen("secret") + [with_random_key(others[k], draw) for k in draw.integers(len(others), size=RANDOM_KEYS)]
    fitted = lambda tokens, **options: fitted_network(true + tokens, np.repeat([1.0, 0.0], [len(true), len(tokens)]), **options)
    halves = others[::2], others[1::2]
    plain = []
    for half, rest in (halves, halves[::-1]):
        network = fitted(rest, epochs=5)
        plain += [around for around, chance in zip(half, network.probability(half)) if chance < network.threshold]
    return fitted(plain)


def spans_of(texts: list[str | None], network: Network | None) -> list[list[tuple[int, int, str]]]:
    """All spans of each text: those of the rules, and every candidate that the network accepts."""
    found = [rule_spans(text or "") for text in texts]
    if network is None:
        return found
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        tokens = [candidates(text or "") for text in texts[at : at + TEXTS_AT_ONCE]]
        chances = network.probability([around for text, own in zip(texts[at:], tokens) for around in windows_of(text, own)])
        first = np.cumsum([0, *map(len, tokens)])
        for i in np.flatnonzero(chances >= network.threshold):
            k = int(np.searchsorted(first, i, "right")) - 1
            found[at + k].append((*tokens[k][i - first[k]], LEARNT))
    kinds = [*RULES, LEARNT]
    return [sorted(own, key=lambda span: (span[0], kinds.index(span[2]))) for own in found]


def secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """For every document: doc_id and spans (start, end and kind, in characters, end not included). A null text has none."""
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": a, "end": b, "kind": kind} for a, b, kind in own] for own in spans_of(batch["text"].to_pylist(), network)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def redacted(text: str | None, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str | None:
    """The text with each stretch of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def without_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """All documents with their own columns and secrets replaced; ``n_chars`` follows the text where the table has it."""
    names = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            texts = [redacted(text, spans) for text, spans in zip(texts, spans_of(texts, network))]
            changed = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([None if t is None else len(t) for t in texts], pa.int64())}
            yield pa.RecordBatch.from_arrays([changed.get(name, column) for name, column in zip(names, batch.columns)], names)

    kinds = {"text": "string", "n_chars": "long"}
    docs = docs.select(*[F.col(f"`{name}`").cast(kinds[name]).alias(name) if name in kinds else F.col(f"`{name}`") for name in names])
    return docs.mapInArrow(replace, docs.schema)


def corpus_secrets(spark, data_dir: str) -> DataFrame:
    """The secrets of every document: counts per rule, a digest of what the rules found, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secrets(docs, train(written(labelled_findings(docs), "findings")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in RULES], F.sha2(joined(F.filter("spans", lambda s: s["kind"] != LEARNT)), 256).alias("base_sha256"), joined("spans").alias("spans"))
