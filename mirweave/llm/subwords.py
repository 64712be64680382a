"""SentencePiece encoding and decoding with Viterbi scores shared between words.

A text is cut into words marked by the spaces before them. Each task sorts the distinct
words that it has not met yet, which puts them in the order of a depth-first walk of their
trie. The best scores of all prefixes stay on a stack, so a word that begins like the one
before it only pays for the characters in which it differs.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mirweave.llm.words import pieces, with_fields
from mirweave.session import ship_package

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Distinct words that a task remembers before it starts afresh, and the longest of them.
REMEMBERED, LONGEST = 100_000, 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores (None: never chosen), and the ids of the 256 bytes."""

    names: list[str]
    scores: list[float | None]
    byte_ids: list[int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    A unigram model holds log probabilities. A BPE model holds the ranks of its merges as
    negative whole numbers, and these become log probabilities by Zipf's law, by which the
    r-th of n pieces has a probability of about 1 / (r ln n).

    ``path`` is the model file, or a folder that holds ``piece_bpe_32k.model``; the folder
    defaults to the environment variable TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    scores = [model.get_score(i) for i in ids]
    if all(s <= 0 and s == int(s) for s in scores):
        scores = [-math.log((1 - s) * math.log(len(scores))) for s in scores]
    return Vocabulary([model.id_to_piece(i) for i in ids],
                      [score if ok else None for score, ok in zip(scores, plain, strict=True)],
                      [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class WordEncoder:
    """Best segmentation of words: the pieces with the highest sum of scores.

    Of equal sums, the one with the longer last piece wins. A character that is no piece
    becomes its UTF-8 bytes, each of which scores less than any piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.root: dict = {}
        self.byte_ids = vocabulary.byte_ids
        for i, (name, score) in enumerate(zip(vocabulary.names, vocabulary.scores, strict=True)):
            if score is None:
                continue
            node = self.root
            for c in name[:-1]:
                node = node.setdefault(c, [{}, -1, 0.0])[0]
            node.setdefault(name[-1], [{}, -1, 0.0])[1:] = [i, score]
        self.unknown = min((s for s in vocabulary.scores if s is not None), default=0.0) - 10

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, piece ids) for distinct words, in sorted order."""
        root, before = self.root, ""
        best, back, open_pieces = [0.0], [(0, 0)], [[]]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del best[shared + 1:], back[shared + 1:], open_pieces[shared + 1:]
            for at in range(shared, len(word)):
                char, going, top, via = word[at], [], None, None
                for children, start in (*open_pieces[at], (root, at)):
                    node = children.get(char)
                    if node is not None:
                        if node[0]:
                            going.append((node[0], start))
                        if node[1] >= 0:
                            score = best[start] + node[2]
                            if top is None or score > top:
                                top, via = score, (start, node[1])
                if root.get(char, (None, -1))[1] < 0:
                    score = best[at] + self.unknown * len(char.encode("utf-8", "replace"))
                    if top is None or score > top:
                        top, via = score, (at, -1)
                best.append(top)
                back.append(via)
                open_pieces.append(going)
            ids, at = [], len(word)
            while at:
                start, piece = back[at]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids += [self.byte_ids[b] for b in reversed(word[start:at].encode("utf-8", "replace"))]
                at = start
            before = word
            yield word, ids[::-1]


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add piece_ids (array of int) and n_pieces to every document.

    The text gets one space in front, as SentencePiece does. An empty text has no pieces; a
    null text has null ids and 0 pieces. As in SentencePiece, the mark itself (U+2581) stands
    for a space in a text. Columns of these names are replaced.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("piece_ids", "n_pieces")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        number: dict[str, int] = {}
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        for batch in pieces(batches, "_text", 1_000_000):
            if len(number) > REMEMBERED:
                number, ids, lengths = {}, [], []
            texts = batch.column("_text").to_pylist()
            split = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
            met = set().union(*split)
            new_ids: list[int] = []
            new_lengths: list[int] = []
            for word, found in encoder.encode(met.difference(number)):
                number[word] = len(number)
                new_ids += found
                new_lengths.append(len(found))
            flat, length = (np.concatenate([*old, np.array(new, np.int32)])
                            for old, new in ((ids, new_ids), (lengths, new_lengths)))
            which = np.array([number[w] for words in split for w in words], np.int64)
            start = np.concatenate(([0], np.cumsum(length, dtype=np.int64)))
            size = length[which].astype(np.int64)
            ends = np.cumsum(size)
            values = flat[np.repeat(start[which] - ends + size, size) + np.arange(int(size.sum()))].astype(np.int32)
            cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum([len(w) for w in split])))]
            column = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values),
                                              mask=pa.array([t is None for t in texts]))
            ids, lengths = [flat], [length]
            if any(len(w) > LONGEST for w in met):
                # Their numbers stay taken, but the words themselves need not be kept.
                number = {w if len(w) <= LONGEST else i: i for w, i in number.items()}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], column, pa.array(np.diff(cuts), pa.int64())],
                names=[*kept, "piece_ids", "n_pieces"])

    schema = with_fields(documents.select(*kept).schema, "piece_ids array<int>, n_pieces long")
    return documents.select(*kept, documents[text].alias("_text")).mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of the piece ids; null ids give null.

    Decoding an encoded text gives back that text exactly, but for marks, which become spaces. Bytes that are no valid UTF-8,
    which only other ids can give, become U+FFFD.
    """
    ship_package(encoded.sparkSession)
    kept = [c for c in encoded.columns if c != "decoded"]
    raw = [name.replace(MARK, " ").encode() if score is not None else b""
           for name, score in zip(vocabulary.names, vocabulary.scores, strict=True)]
    for byte, i in enumerate(vocabulary.byte_ids):
        raw[i] = bytes([byte])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(raw, pa.large_binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                column = batch.column(len(kept))
                joined = table.take(column.flatten())
                data = joined.buffers()[2] or pa.py_buffer(b"")
                bounds = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1] if len(joined) else np.zeros(1, int)
                counts = np.asarray(pc.list_value_length(column).fill_null(0)).astype(int)
                at = bounds[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
                missing = pc.is_null(column)
                texts = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(at), data])
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
                texts = pc.replace_substring_regex(texts, r"\A ", "")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pc.if_else(missing, pa.scalar(None, pa.string()), texts)],
                    names=[*kept, "decoded"])

    schema = with_fields(encoded.select(*kept).schema, "decoded string")
    return encoded.select(*kept, encoded[ids].alias("_ids")).mapInArrow(decode, schema)
