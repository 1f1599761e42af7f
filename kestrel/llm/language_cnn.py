"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed-length windows of byte symbols.  Filters of several
widths slide over each window, their maxima feed a softmax over languages, and
a text's language is the one with the most probability over all its windows.
The network is trained in NumPy on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.sharing import received, share
from kestrel.llm.text import flat_bytes, in_slices

UNDETERMINED = "und"
WINDOW = 256  # bytes in a window

# Byte symbols: 0 pads, 1 white space, 2 digits, 3 other ASCII, 4-29 letters in
# either case, and one symbol for every byte of a non-ASCII character.
N_SYMBOLS = 30 + 128
SYMBOLS = np.full(256, 3, dtype=np.uint16)
SYMBOLS[[9, 10, 11, 12, 13, 32]] = 1
SYMBOLS[ord("0"):ord("9") + 1] = 2
SYMBOLS[ord("a"):ord("z") + 1] = np.arange(4, 30)
SYMBOLS[ord("A"):ord("Z") + 1] = np.arange(4, 30)
SYMBOLS[128:] = np.arange(30, N_SYMBOLS)

WIDTHS = (2, 3, 4, 5)
FILTERS = 8  # filters of each width; their 16-bit responses fill one 16-byte table entry
BLOCK = 64  # windows convolved at once, so that their responses stay in cache


@dataclass
class Network:
    """Filters by width, each ``(width, symbols, filters)``, and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def tables(self) -> tuple[dict[int, list[np.ndarray]], float]:
        """Whole-number responses to each pair of symbols, and their unit.

        Inputs are one-hot, so a filter's response is a sum of table entries:
        one for each pair of symbols, and one for the last symbol of an odd width.
        """
        unit = max(1e-6, *(np.abs(f).max(axis=1).sum(axis=0).max() for f in self.filters.values())) / 32000
        out = {}
        for width, f in self.filters.items():
            parts = [f[i][:, None] + f[i + 1][None] for i in range(0, width - 1, 2)] + [f[-1]] * (width % 2)
            out[width] = [np.rint(p.reshape(-1, FILTERS) / unit).astype(np.int16).view(np.complex128)[:, 0]
                          for p in parts]
        return out, unit

    def strongest(self, windows: np.ndarray, tables, reduce):
        """``reduce`` each filter's responses over the places of every window.

        ``windows`` has places along its first axis, which keeps the reduction
        on contiguous memory.
        """
        pairs = windows[:-1] * np.uint16(N_SYMBOLS) + windows[1:]
        out = []
        for width in WIDTHS:
            n = len(windows) - width + 1
            total = None
            for i, table in enumerate(tables[0][width]):
                symbols = pairs if 2 * i + 1 < width else windows
                part = table.take(symbols[2 * i:2 * i + n]).view(np.int16)
                total = part if total is None else np.add(total, part, out=total)
            out.append(reduce(total).reshape(windows.shape[1], FILTERS))
        return out

    def probabilities(self, best: np.ndarray) -> np.ndarray:
        z = np.maximum(best + self.bias, 0) @ self.weights + self.offset
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray, tables=None) -> np.ndarray:
        """Language probabilities of each window."""
        tables = tables or self.tables()
        best = [np.concatenate(self.strongest(np.ascontiguousarray(windows[i:i + BLOCK].T), tables,
                                              lambda r: r.max(axis=0)), axis=1)
                for i in range(0, len(windows), BLOCK)]
        return self.probabilities(np.concatenate(best) * tables[1]) if best else np.zeros((0, len(self.languages)))


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a batch of texts, padded at each text's end, and each one's text."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    windows = np.zeros(len(owner) * WINDOW, dtype=np.uint16)
    shift = np.repeat(first * WINDOW - bounds[:-1], sizes)
    windows[np.arange(len(data)) + shift] = SYMBOLS[data]
    return windows.reshape(-1, WINDOW), owner


def train_network(texts: list[bytes], languages: list[str], epochs: int = 8,
                  batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit the network to labelled windows with Adam; the same input gives the same network.

    Half of the windows are shortened at random in every epoch, so that short
    texts are recognised too.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], dtype=int)
    windows = np.zeros((len(texts), WINDOW), dtype=np.uint16)
    for row, t in zip(windows, texts):
        part = np.frombuffer(t[:WINDOW], dtype=np.uint8)
        row[:len(part)] = SYMBOLS[part]
    n_hidden = FILTERS * len(WIDTHS)
    net = Network(
        names,
        {w: rng.normal(0, 0.1, (w, N_SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(n_hidden, np.float32),
        rng.normal(0, 0.2, (n_hidden, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    if len(names) < 2:
        return net
    share = np.bincount(target, minlength=len(names)) / len(target)
    params = [*net.filters.values(), net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    every = np.arange(FILTERS)[None]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x, y = windows[chosen], target[chosen]
            for row in x[::2]:
                row[rng.integers(8, WINDOW):] = 0
            places = net.strongest(np.ascontiguousarray(x.T), net.tables(), lambda r: r.argmax(axis=0))
            symbols = [[np.take_along_axis(x, place + i, axis=1) for i in range(width)]
                       for width, place in zip(WIDTHS, places)]
            best = np.concatenate([sum(net.filters[w][i][s, every] for i, s in enumerate(found))
                                   for w, found in zip(WIDTHS, symbols)], axis=1)
            error = net.probabilities(best)
            error[np.arange(len(y)), y] -= 1
            error *= (1 / (share[y] * len(names)))[:, None] / len(y)  # languages count alike
            hidden = np.maximum(best + net.bias, 0)
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for k, (width, found) in enumerate(zip(WIDTHS, symbols)):
                grad = np.zeros_like(net.filters[width])
                for i, s in enumerate(found):
                    np.add.at(grad[i], (s, every), back[:, k * FILTERS:(k + 1) * FILTERS])
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def training_windows(docs: DataFrame, per_language: int, pieces: int = 4,
                     key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """At most ``per_language`` pieces of labelled texts for each language, chosen by hash."""
    place = F.xxhash64(F.col(key).cast("string"), F.col("piece"))
    room = F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1
    pieces_of = (
        docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
        .select(key, text, F.col(lang).alias("language"), F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
        .select("language", place.alias("place"),
                F.substring(F.col(text), (1 + F.pmod(place, room)).cast("int"), F.lit(WINDOW)).alias("window"))
    )
    ranked = pieces_of.selectExpr(
        "*", "row_number() OVER (PARTITION BY language ORDER BY place, window) AS place_in_language")
    return ranked.where(F.col("place_in_language") <= per_language)


def fit_languages(docs: DataFrame, windows_per_language: int = 1000, **columns: str) -> Network:
    """Train on a bounded sample: at most ``windows_per_language`` windows of each label."""
    rows = training_windows(docs, windows_per_language, **columns).orderBy("language", "place", "window").collect()
    return train_network([r["window"].encode() for r in rows], [r["language"] for r in rows])


def has_letter(text: bytes) -> bool:
    """Whether a text holds a letter of any script."""
    return any(c.isalpha() for c in text.decode())


def identify_languages(docs: DataFrame, network: Network, key: str | Column = "doc_id",
                       text: str = "text") -> DataFrame:
    """Language of every whole text: ``key, lang_pred, score``.

    ``score`` is the predicted language's mean probability over the windows,
    each weighted by its letters.  Texts that are null, empty or without a
    letter get ``und`` and score 0, as does every text when the network knows
    no language.  Repeated rows are judged alike; other columns are ignored.
    """
    shared = share(docs.sparkSession, network)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = received(shared)
        tables = net.tables()
        names = np.array([*net.languages, UNDETERMINED], dtype=object)
        for batch in in_slices(batches):
            data, bounds = flat_bytes(batch.column(1))
            windows, owner = cut_windows(data, bounds)
            letters = (windows >= 4).sum(axis=1)
            votes = np.zeros((batch.num_rows, len(net.languages)))
            np.add.at(votes, owner, net.predict(windows, tables) * letters[:, None])
            total = np.bincount(owner, letters, minlength=batch.num_rows)
            ascii_letters = np.bincount(owner, ((windows >= 4) & (windows < 30)).any(axis=1), minlength=batch.num_rows)
            known = total > 0
            for i in np.flatnonzero(known & (ascii_letters == 0)):
                known[i] = has_letter(data[bounds[i]:bounds[i + 1]].tobytes())
            known &= len(net.languages) > 0
            best = votes.argmax(axis=1) if len(net.languages) else np.zeros(batch.num_rows, int)
            score = np.where(known, votes.max(axis=1, initial=0) / np.maximum(total, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(np.clip(score, 0, 1), pa.float64())], ["key", "lang_pred", "score"])

    name = key if isinstance(key, str) else "key"
    rows = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"))
    if not network.languages:
        return rows.select(F.col("key").alias(name), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(identify, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", name)
