"""Score texts with an online logistic context-mixing model.

A text is coded as one stream of bytes, from its first to its last: its
lower-cased words, each with a space behind it, and one more space as its end.
Every byte is a few yes-or-no decisions, fewer for bytes that often follow the
letter before.  Several predictors, each with its own context, say how likely a
yes is:

* the last two bytes, with the byte that came here the last time: a text's own
  earlier words tell what followed the previous word when it last occurred
* the last four bytes, across words
* the word so far
* the previous word with the word so far

A gated set of weights mixes their log odds, and a refinement table corrects
what the mixture gets wrong systematically.  A text's probability is the product
over all its decisions.

All training texts count.  Weights and refinement are learnt online: every
stretch of a text is predicted, as if it had not been counted, before it is
learnt from.  Tasks learn side by side, and their weights are averaged.

Context counts are hashed into one table for each predictor, sized by how many
beginnings the training words have, up to ``MOST_SLOTS``; beyond that more
contexts share a slot, and the mixture trusts that predictor less.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.sharing import received, share
from kestrel.llm.staging import staged
from kestrel.llm.text import LOWER_ASCII, in_slices, utf8

END = b""  # the token after the last word of a text, and the one before its first
BATCH_BYTES = 5_000_000  # text whose vocabulary is kept together
BEGINNING = 3  # letters that all words of a part's beginnings share
CONTEXTS = 4  # two bytes with the byte of the last time, four bytes, the word so far, and that with the previous word
LEAST_SLOTS = 2**16
MOST_SLOTS = 2**20
GATES = 4 * 256  # place in the word by decision
STEPS = 8  # of the log odds, for each unit
FARTHEST = 12  # log odds
BUCKETS = 2 * FARTHEST * STEPS + 1
STRETCH = 16_384  # bytes predicted before the weights change; bounds the memory for decisions
WORDS_AT_ONCE = 8192  # of the vocabulary
PRIOR = 0.4

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def mixed_up(keys: np.ndarray, salt: int) -> np.ndarray:
    """32-bit hashes of 64-bit keys."""
    h = (keys + np.uint64(salt + 1)) * _MULTIPLY
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(32)).astype(np.uint32)


def shuffled(keys: np.ndarray, salt: int) -> np.ndarray:
    """32-bit hashes of 32-bit keys."""
    h = (keys + np.uint32(salt)) * np.uint32(0x9E3779B1)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)
    return h ^ (h >> np.uint32(13))


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first[i], first[i] + 1, ...``, ``size[i]`` of them, one after another."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


@dataclass
class ByteCode:
    """A Huffman code for each previous letter: every byte's decisions and their answers."""

    first: np.ndarray  # first decision by previous letter and byte, and the end
    node: np.ndarray
    answer: np.ndarray


def huffman_paths(counts: np.ndarray) -> list[list[tuple[int, int]]]:
    """Each byte's decisions, as node and answer; frequent bytes have few."""
    heap = [(n, b) for b, n in enumerate(counts.tolist())]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    below = [[b] for b in range(len(counts))]  # the bytes under each node
    for node in range(len(counts) - 1):
        (m, a), (n, b) = heapq.heappop(heap), heapq.heappop(heap)
        for answer, side in enumerate((a, b)):
            for byte in below[side]:
                paths[byte].append((node, answer))
        below.append(below[a] + below[b])
        heapq.heappush(heap, (m + n, len(below) - 1))
    return [path[::-1] for path in paths]


def byte_code(counts: np.ndarray) -> ByteCode:
    """The code for bytes that occur ``counts[previous, byte]`` times.

    ``previous`` is 0 at a word's start and otherwise the letter before plus 1.
    Every byte can follow every letter.
    """
    overall = (counts.sum(axis=0) + 0.5) / (counts.sum() + 128)
    likely = huffman_paths(overall)
    paths = [path for row in counts for path in (huffman_paths(row + overall) if row.any() else likely)]
    node, answer = zip(*(step for path in paths for step in path))
    return ByteCode(np.concatenate([[0], np.cumsum([len(path) for path in paths])]),
                    np.array(node, np.uint8), np.array(answer, np.uint8))


@dataclass
class Spelling:
    """The bytes of a list of words, each with its final space."""

    first: np.ndarray  # each word's first byte
    length: np.ndarray
    whole: np.ndarray  # each word's hash as the previous word
    byte: np.ndarray  # with the letter before it in the word, as :func:`byte_code` counts them
    so_far: np.ndarray  # hash of the word's bytes before this one
    place: np.ndarray  # in the word, at most 3


def spell(words: bytes) -> Spelling:
    """``words`` come joined by spaces."""
    data = np.frombuffer(words + b" ", np.uint8)
    last = np.flatnonzero(data == 32)
    length = np.diff(last, prepend=-1)
    first = last - length + 1
    place = np.arange(len(data)) - np.repeat(first, length)
    term = np.multiply.accumulate(np.full(int(length.max()), _MULTIPLY))[place] * (data + np.uint64(1))
    so_far = np.cumsum(term) - term
    so_far -= np.repeat(so_far[first], length)
    before = np.where(place > 0, np.roll(data, 1) + np.uint32(1), np.uint32(0))
    return Spelling(first, length, mixed_up(so_far[last], 1), before << np.uint32(8) | data, mixed_up(so_far, 0),
                    np.minimum(place, 3).astype(np.uint8))


def last_followers(word: np.ndarray, before: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """The word that followed ``before`` the last time in the same text, or -1."""
    order = np.sort(before.astype(np.int64) << 32 | np.arange(len(word)))
    at, of, text = order & 0xFFFFFFFF, order >> 32, np.cumsum(is_first)
    again = np.flatnonzero((of[1:] == of[:-1]) & (text[at[1:]] == text[at[:-1]]) & ~is_first[at[:-1]])
    out = np.full(len(word), -1, np.int64)
    out[at[again + 1]] = word[at[again]]
    return out


def earlier(data: np.ndarray, k: int, start: int) -> np.ndarray:
    """The entry ``k`` places before each one."""
    return np.concatenate([np.full(k, start, data.dtype), data[:-k]])[:len(data)]


@dataclass
class Decisions:
    """All decisions that spell a stretch of texts, in order."""

    words: slice
    size: np.ndarray  # each word's number of decisions
    gate: np.ndarray
    answer: np.ndarray
    contexts: list[np.ndarray]  # hashes


def decisions(spelt: Spelling, code: ByteCode, word: np.ndarray, first: np.ndarray) -> Iterator[Decisions]:
    """Code the texts whose words are ``word``; text ``i`` begins at ``first[i]``.

    Nothing reaches from one text into the next: before its first byte, a text has spaces.
    """
    before = np.roll(word, 1)  # the word before a text's first is the end of another
    is_first = np.zeros(len(word), bool)
    is_first[first] = True
    recalled = last_followers(word, before, is_first)
    length = spelt.length[word]
    end = np.cumsum(length)
    n_steps, step = np.diff(code.first), code.node.astype(np.uint32) << np.uint32(1) | code.answer
    spaces = np.uint32(0x2020)
    for a, b in pairwise(np.unique([*np.searchsorted(end, np.arange(0, end[-1], STRETCH)), len(word)])):
        begin = max(a - 4, 0)  # far enough for the last four bytes
        size = length[begin:b]
        at = ragged(spelt.first[word[begin:b]], size)
        byte = spelt.byte.take(at)
        data = byte & np.uint32(255)
        two = earlier(data, 1, 32) | earlier(data, 2, 32) << np.uint32(8)
        text = (np.cumsum(size) - size)[is_first[begin:b]]
        second = text[text + 1 < len(two)] + 1
        two[second] = two[second] & np.uint32(255) | np.uint32(32 << 8)
        two[text] = spaces
        four = earlier(two, 2, spaces)
        four[text] = four[second] = spaces
        four = four << np.uint32(16) | two
        skip = size[:a - begin].sum()
        size, at, byte, two, four = size[a - begin:], at[skip:], byte[skip:], two[skip:], four[skip:]
        so_far = spelt.so_far.take(at)
        guess = np.zeros(len(at), np.uint32)  # the byte of the last time, as long as that word began alike
        old = recalled[a:b]
        some = np.flatnonzero(np.repeat(old >= 0, size))
        there = at[some] + np.repeat((spelt.first[old] - spelt.first[word[a:b]])[old >= 0], size[old >= 0])
        alike = spelt.so_far.take(there, mode="clip") == so_far[some]
        guess[some[alike]] = (spelt.byte[there[alike]] & np.uint32(255)) + np.uint32(1)
        hashes = [shuffled(guess << np.uint32(16) | two, 1), shuffled(four, 2), so_far,
                  so_far ^ np.repeat(spelt.whole[before[a:b]], size)]
        steps = n_steps.take(byte)
        owner = np.repeat(np.arange(len(at)), steps)
        taken = step.take((code.first.take(byte) - np.cumsum(steps) + steps).take(owner) + np.arange(len(owner)))
        node = taken >> np.uint32(1)
        salt = node * np.uint32(0x9E3779B1)
        yield Decisions(slice(a, b), np.add.reduceat(steps, np.cumsum(size) - size),
                        (spelt.place.take(at).astype(np.int64) << 8).take(owner) + node, (taken & np.uint32(1)).astype(np.int64),
                        [h.take(owner) ^ salt for h in hashes])


@dataclass
class Beginnings:
    """How often each bit of each word was 0 and 1 after the same beginning of a word.

    Only beginnings of ``BEGINNING`` or more letters count; the bits before are 0.
    """

    first: np.ndarray  # each word's first bit, and the end
    seen: np.ndarray  # (2, bits)

    def of(self, chosen: np.ndarray) -> np.ndarray:
        """The counts of the chosen words' bits, in their order."""
        size = self.first[chosen + 1] - self.first[chosen]
        return self.seen[:, np.arange(size.sum()) + np.repeat(self.first[chosen] - np.cumsum(size) + size, size)]

    def contexts(self, counts: np.ndarray) -> float:
        """How many distinct beginnings there are: the words with one have shares of its count that add up to 1."""
        seen = self.seen.sum(axis=0)
        weight = np.repeat(counts.astype(np.float32), np.diff(self.first))
        return float((weight[seen > 0] / seen[seen > 0]).sum(dtype=np.float64))


def count_beginnings(words: list[bytes], counts: np.ndarray) -> Beginnings:
    """Exact counts over words that include all those with the same first letters."""
    order = np.array(sorted(range(len(words)), key=lambda i: words[i] + b" "), dtype=np.int64)
    length = np.array([len(w) + 1 for w in words], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(length)])
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    seen = np.zeros((2, len(data) * 8), dtype=np.float32)
    group, place = np.zeros(len(words), dtype=np.int64), 0  # words in order with the same beginning
    while len(order):
        byte = data[first[order] + place].astype(np.int64)
        if place >= BEGINNING:
            weight = counts[order].astype(np.float64)
            for step in range(8):
                context = group << 8 | 1 << step | byte >> (8 - step)
                number = np.cumsum(np.diff(context, prepend=context[:1]) != 0)  # equal ones are neighbours
                one = byte >> (7 - step) & 1
                at = (first[order] + place) * 8 + step
                seen[0, at] = np.bincount(number, weight * (1 - one))[number]
                seen[1, at] = np.bincount(number, weight * one)[number]
        group = np.cumsum(np.diff(group << 8 | byte, prepend=(group << 8 | byte)[:1]) != 0)
        place += 1
        # A word alone with its beginning has only its own bits from here on.
        alone = (np.bincount(group) == 1)[group] if place >= BEGINNING else np.zeros(len(order), dtype=bool)
        own = order[alone]
        size = length[own] - place
        rest = np.arange(size.sum()) + np.repeat(first[own] + place - np.cumsum(size) + size, size)
        bits = np.unpackbits(data[rest])
        at = (rest[:, None] * 8 + np.arange(8)).ravel()
        seen[bits, at] = np.repeat(counts[own], size * 8)
        stay = ~alone & (length[order] > place)
        order, group = order[stay], group[stay]
    return Beginnings(first * 8, seen)


def log_odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Log odds in steps, as small whole numbers."""
    odds = np.log((np.maximum(ones, 0) + PRIOR) / (np.maximum(zeros, 0) + PRIOR))
    return np.clip(np.rint(odds * STEPS), -127, 127).astype(np.int8)


@dataclass
class Model:
    """Log odds by context slot, mixing weights and the cost of each answer by mixed odds."""

    code: ByteCode
    odds: np.ndarray  # (CONTEXTS, slots)
    weights: np.ndarray  # (CONTEXTS, GATES)
    cost: np.ndarray  # (4 places in the word, BUCKETS, 2), log10

    def log10_probability(self, words: list[bytes], before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of ``words[word]`` after ``words[before]`` at a text's start, for each pair."""
        pairs = np.stack([before, word], axis=1).ravel()
        return self.costs(spell(b" ".join(words)), pairs, np.arange(0, len(pairs), 2))[1::2]

    def costs(self, spelt: Spelling, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of every word of the texts, each after all before it."""
        mask, cost = np.uint32(self.odds.shape[1] - 1), self.cost.ravel()
        out = np.zeros(len(word))
        for d in decisions(spelt, self.code, word, first):
            mixed = bucket(sum(w.take(d.gate) * odds.take(h & mask) for w, odds, h in zip(self.weights, self.odds, d.contexts)))
            found = cost.take(((d.gate >> 8) * BUCKETS + mixed) * 2 + d.answer)
            out[d.words] = np.add.reduceat(found, np.cumsum(d.size) - d.size)
        return out


def bucket(odds: np.ndarray) -> np.ndarray:
    """Of log odds in steps."""
    return np.clip(np.rint(odds), -FARTHEST * STEPS, FARTHEST * STEPS).astype(np.int32) + FARTHEST * STEPS


def certainty() -> np.ndarray:
    """Probability of a yes for each bucket of log odds."""
    return 1 / (1 + np.exp(-np.arange(-FARTHEST * STEPS, FARTHEST * STEPS + 1) / STEPS))


def refined(seen: np.ndarray) -> np.ndarray:
    """Cost of each answer, corrected by how often such mixtures came true."""
    zeros, ones = np.moveaxis(seen, -1, 0)
    p = np.clip((ones + 50 * certainty()) / (zeros + ones + 50), 1e-6, 1 - 1e-6)
    return np.log10(np.stack([1 - p, p], axis=-1))


def count_contexts(out: np.ndarray, code: ByteCode, spelt: Spelling, word: np.ndarray, first: np.ndarray) -> None:
    """Add the answers seen in every slot of every context."""
    mask = np.uint32(out.shape[1] // 2 - 1)
    for d in decisions(spelt, code, word, first):
        for total, h in zip(out, d.contexts):
            np.add.at(total, (h & mask) * np.int64(2) + d.answer, out.dtype.type(1))


def learn_online(code: ByteCode, others: np.ndarray, weights: np.ndarray, seen: np.ndarray, spelt: Spelling,
                 word: np.ndarray, first: np.ndarray, rate: float = 0.02) -> None:
    """Improve ``weights`` and add to ``seen`` in one pass over the texts.

    ``others`` has the log odds by context slot and answer when one decision with
    that answer is left out, so the contexts are trusted no more than for new text.
    """
    mask = np.uint32(others.shape[1] // 2 - 1)
    expected = certainty().astype(np.float32)
    for d in decisions(spelt, code, word, first):
        inputs = [odds.take((h & mask) * np.int64(2) + d.answer) for odds, h in zip(others, d.contexts)]
        mixed = bucket(sum(w.take(d.gate) * x for w, x in zip(weights, inputs)))
        seen += np.bincount(((d.gate >> 8) * BUCKETS + mixed) * 2 + d.answer, minlength=seen.size).reshape(seen.shape)
        error = d.answer - expected.take(mixed)
        total = np.bincount(d.gate, minlength=GATES) + 100  # rare decisions move the weights less
        for w, x in zip(weights, inputs):
            w += rate * np.bincount(d.gate, error * x, GATES) / STEPS / total


def word_tables(docs: DataFrame, parts: int) -> DataFrame:
    """Vocabulary, word counts and word sequences of batches of documents.

    ``part, batch, words, counts``: the words of a batch that belong to a part
    of the vocabulary, with their counts in training texts.  Part -1 holds the
    documents, in ``words``: their ids, whether they are held out, and their
    words in order, by place in the batch's vocabulary.  That is in ``counts``,
    ordered by part.
    """
    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        batch_id = TaskContext.get().partitionId() << 32
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]

        def emit() -> pa.RecordBatch:
            words = list(index)
            part = np.fromiter((xxhash.xxh32_intdigest(w[:BEGINNING]) % parts for w in words), np.int64, len(words))
            order = np.argsort(part, kind="stable")
            place = np.empty(len(words), np.uint32)
            place[order] = np.arange(len(words))
            known = [found for held, found in zip(held_out, texts) if not held]
            total = np.bincount(np.concatenate([np.zeros(0, np.uint32), *known]), minlength=len(words))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            ordered = [words[i] for i in order]
            rows = [(p, batch_id, b" ".join(ordered[a:b]), total[order[a:b]].astype(np.uint32).tobytes())
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            sink = pa.BufferOutputStream()
            table = pa.table({
                "id": pa.concat_arrays(ids), "held_out": pa.array(held_out, pa.bool_()),
                "words": pa.array([place[found].tobytes() for found in texts], pa.binary())})
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            rows.append((-1, batch_id, sink.getvalue().to_pybytes(), b" ".join(ordered)))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              ["part", "batch", "words", "counts"])

        def new_index() -> defaultdict[bytes, int]:
            """Each word's place by first appearance in the batch."""
            index = defaultdict()
            index.default_factory = index.__len__
            return index

        index, ids, held_out, texts, size = new_index(), [], [], [], 0
        for batch in in_slices(batches):
            first = 0
            for i, (text, held) in enumerate(zip(utf8(batch.column(1)).to_pylist(), batch.column(2).to_pylist())):
                words = text.translate(LOWER_ASCII).split()
                words.append(END)
                texts.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
                held_out.append(held)
                size += len(text)
                if size >= BATCH_BYTES:
                    ids.append(batch.column(0).slice(first, i + 1 - first))
                    yield emit()
                    index, ids, held_out, texts, size, first = new_index(), [], [], [], 0, i + 1
                    batch_id += 1
            if first < batch.num_rows:
                ids.append(batch.column(0).slice(first))
        if texts:
            yield emit()

    return docs.mapInArrow(tabulate, "part int, batch bigint, words binary, counts binary")


@dataclass
class Texts:
    """A batch of documents as written by :func:`word_tables`."""

    documents: pa.Table
    spelt: Spelling
    places: np.ndarray  # of all documents' words, one after another
    first: np.ndarray  # each document's first word

    @classmethod
    def read(cls, documents: bytes, words: bytes, training: bool = False) -> Texts:
        """All documents, or those that are not held out."""
        table = pa.ipc.open_stream(documents).read_all()
        if training:
            table = table.filter(pc.invert(table["held_out"]))
        raw = table["words"].to_pylist()
        size = np.array([len(r) // 4 for r in raw], np.int64)
        return cls(table, spell(words), np.frombuffer(b"".join(raw), np.uint32), np.cumsum(size) - size)


def merged(table: pa.Table) -> tuple[dict[bytes, int], list[list[bytes]]]:
    """Counts of one part's words over all batches, and each batch's words."""
    total: dict[bytes, int] = {}
    lists = [raw.split(b" ") for raw in table["words"].to_pylist()]
    for words, raw in zip(lists, table["counts"].to_pylist()):
        for w, n in zip(words, np.frombuffer(raw, np.uint32).tolist()):
            total[w] = total.get(w, 0) + n
    return total, lists


def vocabulary_part(table: pa.Table) -> pa.Table:
    """One part's words with their counts over all batches, as 64-bit numbers."""
    total, _ = merged(table)
    return pa.table({"words": pa.array([b" ".join(total)], pa.binary()),
                     "counts": pa.array([np.array(list(total.values()), np.uint64).tobytes()], pa.binary())})


def packed_rows(rows: list[tuple[int, np.ndarray]]) -> pa.Table:
    return pa.table({"place": pa.array([p for p, _ in rows], pa.int32()),
                     "total": pa.array([t.astype(np.float64).tobytes() for _, t in rows], pa.binary())})


def summed(rows: DataFrame) -> list[np.ndarray]:
    """Add up arrays that come as ``place, total`` rows, in Spark; one array for each place."""
    def add(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in tables:
            for raw in batch.column("total").to_pylist():
                part = np.frombuffer(raw)
                out = part.copy() if out is None else np.add(out, part, out=out)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([out.tobytes()])], ["place", "total"])

    return [np.frombuffer(r["total"]) for r in
            rows.groupBy("place").applyInArrow(add, "place int, total binary").orderBy("place").collect()]


def packed_counts(counts: np.ndarray) -> bytes:
    """32-bit counts, most of them small, compressed with their lowest bytes first."""
    return pa.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked_counts(raw: bytes, n: int) -> np.ndarray:
    data = pa.decompress(raw, n * 4, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, n).T).view(np.uint32).ravel()


def context_odds(rows: DataFrame, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up ``place, total`` rows in Spark: log odds by slot, and with one answer left out.

    A place is a stretch of ``LEAST_SLOTS`` slots.
    """
    def add(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(LEAST_SLOTS * 2)
        for batch in tables:
            for total in batch.column("total"):
                out += unpacked_counts(total.as_py(), len(out))
        zeros, ones = out.reshape(-1, 2).T
        others = np.stack([log_odds(ones, zeros - 1), log_odds(ones - 1, zeros)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([log_odds(ones, zeros).tobytes()]),
                                          pa.array([others.tobytes()])], ["place", "odds", "others"])

    odds = np.zeros((CONTEXTS * n_slots // LEAST_SLOTS, LEAST_SLOTS), np.int8)
    others = np.zeros((len(odds), LEAST_SLOTS * 2), np.int8)
    for r in rows.groupBy("place").applyInArrow(add, "place int, odds binary, others binary").toLocalIterator():
        odds[r["place"]], others[r["place"]] = np.frombuffer(r["odds"], np.int8), np.frombuffer(r["others"], np.int8)
    return odds.reshape(CONTEXTS, n_slots), others.reshape(CONTEXTS, n_slots * 2)


def fit_model(vocabulary: DataFrame, texts: DataFrame) -> tuple[Model, int, int]:
    """The model, the number of training tokens and of distinct ones.

    ``vocabulary`` has each part's words and counts once, as ``words, counts``;
    ``texts`` has the batches of documents, as ``words, counts`` of :func:`word_tables`.
    """
    spark = vocabulary.sparkSession

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        for batch in batches:
            for raw, counts in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(counts, np.uint64)
                if counts.any():
                    yield [w for w, n in zip(raw.split(b" "), counts) if n], counts[counts > 0]

    def training_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Spelling, np.ndarray, np.ndarray]]:
        for batch in batches:
            for documents, words in zip(batch.column(0), batch.column(1)):
                found = Texts.read(documents.as_py(), words.as_py(), training=True)
                if len(found.first):
                    yield found.spelt, found.places, found.first

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in known(batches):
            n_bytes = np.zeros(257 * 256)
            for at in range(0, len(words), WORDS_AT_ONCE):
                spelt = spell(b" ".join(words[at:at + WORDS_AT_ONCE]))
                n_bytes += np.bincount(spelt.byte, np.repeat(counts[at:at + WORDS_AT_ONCE], spelt.length), len(n_bytes))
            # Each word's final space alone has 8 contexts; they are only counted where these don't fill the table.
            contexts = 8.0 * len(words)
            if contexts < MOST_SLOTS / 2:
                contexts = count_beginnings(words, counts).contexts(counts)
            yield from packed_rows([(0, np.concatenate([[counts.sum(), len(counts), contexts], n_bytes]))]).to_batches()

    measured = summed(vocabulary.mapInArrow(measure, "place int, total binary"))
    totals = measured[0] if measured else np.zeros(3 + 257 * 256)
    n_tokens, n_distinct, contexts = totals[:3]
    code = byte_code(totals[3:].reshape(257, 256))
    n_slots = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << int(2 * contexts).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CONTEXTS, n_slots * 2), np.uint32)
        for found in training_texts(batches):
            count_contexts(sums, code, *found)
        for place, block in enumerate(sums.reshape(-1, LEAST_SLOTS * 2)):
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([packed_counts(block)])], ["place", "total"])

    odds, others = context_odds(texts.mapInArrow(count, "place int, total binary"), n_slots)
    shared = share(spark, others)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen, n = np.full((CONTEXTS, GATES), 0.3, np.float32), np.zeros((4, BUCKETS, 2)), 0.0
        for found in training_texts(batches):
            learn_online(code, received(shared), weights, seen, *found)
            n += len(found[1])
        if n:
            yield from packed_rows([(0, np.array([n])), (1, weights * n), (2, seen)]).to_batches()

    learnt = summed(texts.mapInArrow(learn, "place int, total binary"))
    n, weights, seen = learnt or (np.ones(1), np.full(CONTEXTS * GATES, 0.3), np.zeros(4 * BUCKETS * 2))
    model = Model(code, odds, (weights / n).reshape(CONTEXTS, GATES).astype(np.float32), refined(seen.reshape(4, BUCKETS, 2)))
    return model, int(n_tokens), int(n_distinct)


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text, learning from those that are not held out.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score,
    n_bytes, bits_per_byte``.  Tokens are the lower-cased words and one end.
    ``base_score`` is the log10 probability under smoothed token counts.  ``score``
    is that of the text's ``n_bytes`` coded bytes under the model, and
    ``bits_per_byte`` the same as a rate.  A null or empty text is its end alone.
    Repeated rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = staged(word_tables(rows, parts), "word-tables")

    words, texts = tables.where("part >= 0"), tables.where("part < 0")
    vocabulary = staged(words.groupBy("part").applyInArrow(vocabulary_part, "words binary, counts binary"), "vocabulary")
    model, n_tokens, n_distinct = fit_model(vocabulary, texts.select("words", "counts"))
    shared = share(spark, model)

    def look_up(table: pa.Table) -> pa.Table:
        total, lists = merged(table)
        counts = [np.fromiter(map(total.__getitem__, ws), np.uint64, len(ws)).tobytes() for ws in lists]
        return pa.table({"part": table["part"], "batch": table["batch"],
                         "words": pa.array([b""] * len(lists), pa.binary()), "counts": pa.array(counts, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        about, *answers = sorted(table.to_pylist(), key=lambda r: r["part"])
        counts = np.frombuffer(b"".join(r["counts"] for r in answers), np.uint64).astype(np.float64)
        base = np.log10((counts + 0.5) / (n_tokens + 0.5 * (n_distinct + 1)))
        batch = Texts.read(about["words"], about["counts"])
        cost = received(shared).costs(batch.spelt, batch.places, batch.first)
        by_text = lambda x: np.add.reduceat(x, batch.first)
        score, n_bytes = by_text(cost), by_text(batch.spelt.length[batch.places])
        return pa.table({
            "id": batch.documents["id"], "held_out": batch.documents["held_out"],
            "n_tokens": np.diff(batch.first, append=len(batch.places)),
            "n_known": by_text((counts > 0).astype(np.int64)[batch.places]),
            "train_tokens": np.full(len(score), n_tokens), "base_score": by_text(base[batch.places]), "score": score,
            "n_bytes": n_bytes, "bits_per_byte": -score * np.log2(10) / n_bytes})

    counted = words.groupBy("part").applyInArrow(look_up, words.schema)
    scored = texts.unionByName(counted).groupBy("batch").applyInArrow(
        add_up, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double, n_bytes bigint, bits_per_byte double")
    return scored.withColumnRenamed("id", key)
