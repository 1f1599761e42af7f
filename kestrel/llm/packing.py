"""Pack documents into token sequences of equal length.

Documents are tokenised once and laid end to end.  A first pass writes each
document's ids with its offset in its partition; prefix sums over the
partitions' totals turn these into offsets in the whole corpus, and a second
pass cuts the line into fixed windows.  Only the windows that cross from one
partition to the next need rows from two tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import staged
from kestrel.llm.text import in_slices, utf8

SEQUENCE = 4096
END_OF_DOCUMENT = 2
REMEMBERED_WORDS = 600_000  # in each Python worker

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Byte-level vocabularies write bytes that do not print as the characters from
# U+0100 on, in order; the bytes of Latin letters need no more than this.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class WordIds:
    """Token ids of texts, for tokenizers that never join words across white space.

    Each distinct word is tokenised once, by the tokenizer's own steps, and
    remembered as the bytes of its ids; the memory is emptied when it is full.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65_536 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether the short way below gives this tokenizer's own pieces.
        plain = self.tokenizer.normalizer.normalize_str("Ñandú,")
        self.plain = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)] == [
            "ñandú".encode().decode("latin-1").translate(BYTE_LETTERS), ","]
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = self.packed([t.id for t in self.model.tokenize(piece)])
        return ids

    def word(self, word: str) -> bytes:
        """Ids of one word.

        Most words are Latin letters with at most some punctuation behind them;
        these are the tokenizer's two pieces, and only the letters' case and
        byte alphabet need its normal form.
        """
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha() and max(letters) < "\u0130" and self.plain:
            marks = word[len(letters):]
            ids = self.piece(letters.lower().encode().decode("latin-1").translate(BYTE_LETTERS))
            return ids + self.piece(marks) if marks else ids
        if any(s in word for s in self.special):
            return self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        plain = self.tokenizer.normalizer.normalize_str(word)
        return b"".join(self.piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def text(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.pieces.clear()
        known, words = self.words, text.split()
        for w in set(words).difference(known):
            known[w] = self.word(w.decode())
        return b"".join(map(known.__getitem__, words))


def word_ids(vocabulary: str) -> WordIds:
    """The worker's own :class:`WordIds`, kept from task to task."""
    kept = vars(pyspark).setdefault("_kestrel_word_ids", {})
    if vocabulary not in kept:
        kept.clear()
        kept[vocabulary] = WordIds(vocabulary)
    return kept[vocabulary]


def forget_words() -> None:
    """Free the worker's :class:`WordIds` once all texts are tokenised."""
    vars(pyspark).pop("_kestrel_word_ids", None)


def token_line(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents' ids laid end to end: ``id, start, tokens, width``.

    ``tokens`` holds a document's ids and then ``end``, each ``width`` bytes
    wide, and ``start`` is their place in the line.  ``tokenizer`` is the path
    of a ``tokenizers`` file that the driver can read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(shared.value)
        last, at = ids.packed([end]), 0
        part = TaskContext.get().partitionId()
        for batch in in_slices(batches):
            tokens = [ids.text(t) + last for t in utf8(batch.column(1)).to_pylist()]
            sizes = np.array([len(t) for t in tokens], dtype=np.int64) // ids.dtype.itemsize
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(tokens), part)), pa.array(starts), pa.array(sizes),
                 pa.array(tokens, pa.binary())], ["id", "part", "start", "size", "tokens"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    line = staged(rows.mapInArrow(tokenise, f"id {kind}, part bigint, start bigint, size bigint, tokens binary"),
                  "token-line")
    # One row for each partition: small enough to sum in one window and to broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = line.groupBy("part").agg(F.sum("size").alias("total"))
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return line.join(F.broadcast(offsets), "part").select(
        "id", (F.col("start") + F.col("offset")).alias("start"), "tokens",
        (F.length("tokens") / F.col("size")).cast("int").alias("width"))


def document_pieces(line: DataFrame, length: int = SEQUENCE, key: str = "doc_id") -> DataFrame:
    """Where every document's tokens go: one row per piece.

    ``key, start, length, tokens, doc_tokens, sequence_id, offset``: ``length``
    tokens from the document's token ``start`` on lie at ``offset`` in the
    sequence.  ``tokens`` holds their ids as little-endian unsigned 32-bit
    numbers.  Null and empty texts have their end token only; repeated rows
    are packed each; an empty table gives no rows.
    """
    names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            ids, starts, tokens, widths = (c.to_pylist() for c in batch.columns)
            out: list[tuple] = []
            for key_, at, raw, width in zip(ids, starts, tokens, widths):
                all_ids = np.frombuffer(raw, f"<u{width}")
                n, begin = len(all_ids), 0
                while begin < n:
                    sequence, offset = divmod(at + begin, length)
                    stop = min(n, begin + length - offset)
                    out.append((key_, begin, stop - begin, all_ids[begin:stop].astype("<u4").tobytes(), n, sequence, offset))
                    begin = stop
            columns = list(zip(*out)) if out else [[]] * len(names)
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = line.schema["id"].dataType.simpleString()
    return line.mapInArrow(cut, f"id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint").withColumnRenamed("id", key)


def packed_sequences(line: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """The sequences themselves: ``sequence_id, tokens, doc_ids, doc_starts``.

    ``doc_starts`` says where each of ``doc_ids`` begins or goes on in
    ``tokens``.  Sequences that lie in one task are finished there; only
    those cut off at its ends travel, in pieces that are shorter than one
    sequence.  All but the last have ``length`` tokens.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        held: list[tuple] = []  # pieces of the sequence being filled
        done: list[tuple] = []

        def close() -> None:
            if held:
                first = held[0][1]
                tokens = np.concatenate([t for _, _, t in held]).astype(np.int32)
                done.append((first // length, first % length, tokens, [i for i, _, _ in held],
                             [at % length for _, at, _ in held]))
                held.clear()

        def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int64())]
            columns = list(zip(*rows)) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)],
                ["sequence_id", "offset", "tokens", "doc_ids", "doc_starts"])

        expected, kind = None, pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for key_, at, raw, width in zip(*(c.to_pylist() for c in batch.columns)):
                if at != expected:
                    close()
                all_ids, begin = np.frombuffer(raw, f"<u{width}"), 0
                expected = at + len(all_ids)
                while begin < len(all_ids):
                    stop = min(len(all_ids), begin + length - (at + begin) % length)
                    held.append((key_, at + begin, all_ids[begin:stop]))
                    begin = stop
                    if (at + begin) % length == 0:
                        close()
            yield batch_of(done, kind)
            done.clear()
        close()
        yield batch_of(done, kind)

    kind = line.schema["id"].dataType.simpleString()
    parts = staged(line.mapInArrow(fill, f"sequence_id bigint, offset bigint, tokens array<int>, "
                                         f"doc_ids array<{kind}>, doc_starts array<bigint>"), "packed-sequences")
    whole = (F.col("offset") == 0) & (F.size("tokens") == length)
    joined = (parts.where(~whole).groupBy("sequence_id")
              .agg(F.array_sort(F.collect_list(F.struct("offset", "tokens", "doc_ids", "doc_starts"))).alias("parts"))
              .select("sequence_id", *(F.flatten(f"parts.{c}").alias(c) for c in ("tokens", "doc_ids", "doc_starts"))))
    return parts.where(whole).drop("offset").unionByName(joined)
