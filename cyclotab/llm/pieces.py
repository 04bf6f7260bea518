"""Encoding texts as SentencePiece ids, and decoding them.

A text is cut into marked words: no piece crosses the mark that stands for a
space. Distinct words are sorted, which lays them out as a trie read depth
first. The forward pass over a word keeps, for every prefix, the last piece of
the best path to it, and a word starts from what it shares with the one before.

In a byte-pair model a path is valid if every two neighbours are what the merge
rules make of their joined text. Each prefix has exactly one such path, and that
is the model's own encoding; so validity takes the place of a sum of scores.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import give_back_memory, read_table
from cyclotab.session import ship_package

MARK = "▁"
#: Words whose pieces a worker remembers, and texts whose new words are sorted together.
KNOWN_WORDS = 100_000
GROUP_TEXTS = 500


class _Numbers(dict[str, bytes]):
    """The ids that a piece gives, as packed 32-bit numbers: a character without a
    piece gives its bytes."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__({name: np.int32(i).tobytes() for name, i in model.ids.items()})
        self.bytes, self.unknown = model.bytes, model.unknown

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array(ids, np.int32).tobytes()


class PieceModel:
    """Pieces and merge order of a SentencePiece byte-pair model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.get_piece_size()
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in range(size) if p.is_byte(i)}
        plain = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.order = {name: -p.get_score(i) for name, i in self.ids.items()}
        self.outputs = [b""] * size
        for value, i in self.bytes.items():
            self.outputs[i] = bytes([value])
        for name, i in self.ids.items():
            self.outputs[i] = name.replace(MARK, " ").encode()
        self.words = self._word_pattern()
        self.unknown = p.unk_id()
        self.after: dict[str, dict[str, bool]] = defaultdict(dict)  # which pieces can follow a piece
        self.numbers = _Numbers(self)
        self.known: dict[str, bytes] = {}
        self.halves = {name: half for name in self.ids if len(name) > 1 and (half := self._last_merge(name))}
        self.reached = {name for name in self.ids if len(name) == 1} | self.halves.keys()
        self.longest: dict[str, int] = {}  # the longest piece with each ending of three characters
        for name in sorted(self.reached, key=len):
            self.longest[name[-3:]] = len(name)

    def _word_pattern(self) -> re.Pattern[str]:
        """Cuts text where no piece can cross: before a mark, and before a sign that
        pieces hold only at their start or after other such signs."""
        before: dict[str, set[str]] = {}
        for name in self.ids:
            for a, b in pairwise(name):
                before.setdefault(b, set()).add(a)
        if before.get(MARK, set()) - {MARK}:
            raise ValueError("the model joins words into pieces")
        signs = {chr(c) for c in range(128) if not chr(c).isalnum()}
        while mixed := {c for c in signs if before.get(c, set()) - signs - {MARK}}:
            signs -= mixed
        sign = re.escape("".join(sorted(signs))) or "\\0"
        return re.compile(f"{MARK}*[{sign}]*[^{MARK}{sign}]+|{MARK}*[{sign}]+|{MARK}+")

    def _last_merge(self, name: str) -> tuple[str, str] | None:
        """The two parts that the merge rules join last to make a piece; None if they never make it."""
        parts = list(name)
        while len(parts) > 2:
            order, k = min(((self.order.get(a + b, np.inf), k) for k, (a, b) in enumerate(pairwise(parts))))
            if order == np.inf:
                return None
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def fits(self, before: str, piece: str) -> bool:
        """Whether two pieces stay as they are when they stand side by side.

        Takes the merges that made them apart again, latest first. The parts that
        then meet at the border would have merged if their turn came before that
        of the merge just undone; among equal turns the leftmost comes first.
        """
        order, halves = self.order, self.halves
        limit = (np.inf, 0)
        while True:
            if (order.get(before + piece, np.inf), 1) < limit:
                return False
            if before in halves and (piece not in halves or order[before] > order[piece]):
                limit, before = (order[before], 0), halves[before][1]
            elif piece in halves:
                limit, piece = (order[piece], 2), halves[piece][0]
            else:
                return True

    def learn(self, words: list[str]) -> None:
        """Find the pieces of distinct ``words``. Those that begin alike are
        neighbours when sorted, and share the forward pass over that beginning."""
        reached, longest, after = self.reached, self.longest.get, self.after
        last: list[str] = [""]  # the last piece of the path to each prefix of the word at hand
        earlier = ""
        for word in sorted(words):
            same = 0
            for a, b in zip(earlier, word, strict=False):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for start in range(max(0, end - longest(word[end - 3:end], 2)) if end > 2 else 0, end):
                    piece = word[start:end]
                    if piece in reached or start == end - 1:
                        if not start:
                            break
                        fitting = after[last[start]]
                        fine = fitting.get(piece)
                        if fine is None:
                            fine = fitting[piece] = self.fits(last[start], piece)
                        if fine:
                            break
                last.append(piece)
            path, end = b"", len(word)
            while end:
                piece = last[end]
                path = self.numbers[piece] + path
                end -= len(piece)
            self.known[word] = path
            earlier = word

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The piece ids of each text."""
        rest = iter(texts)
        while group := list(islice(rest, GROUP_TEXTS)):
            split = [self.words.findall(self.processor.normalize(text)) for text in group]
            distinct = set(chain.from_iterable(split))
            if len(self.known) + len(distinct) > KNOWN_WORDS:
                self.known.clear()
            self.learn([word for word in distinct if word not in self.known])
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def forget(self) -> None:
        """Free what was remembered of texts: a worker outlives its task."""
        self.known.clear()
        self.after.clear()
        give_back_memory()

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        return b"".join(map(self.outputs.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def _encoded(model: bytes, batches: Iterator[pd.Series]) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Texts and their piece ids, in small parts that keep a worker's memory low."""
    pieces = _loaded(model)
    for batch in batches:
        for start in range(0, len(batch), GROUP_TEXTS):
            texts = [t or "" for t in batch.iloc[start:start + GROUP_TEXTS]]
            yield texts, list(pieces.encode(texts))
    pieces.forget()


def encode_texts(docs: DataFrame, model: bytes, column: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each whole text, in a column that replaces
    any of that name. Null and empty texts have no pieces."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, ids in _encoded(model, batches):
            yield pd.Series(ids, dtype=object)

    ship_package(docs.sparkSession)
    return docs.withColumn(column, encode("text"))


def decode_texts(docs: DataFrame, model: bytes, pieces: str = "pieces", column: str = "decoded") -> DataFrame:
    """``docs`` with the text that piece ids stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: "" if x is None else _loaded(model).decode(x))

    return docs.withColumn(column, decode(pieces))


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the byte-pair model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces``, and whether they decode to the text.
    One worker does both, so a task holds the model once."""

    @F.pandas_udf("pieces array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts, ids in _encoded(model, batches):
            restored = [_loaded(model).decode(i) == text for i, text in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "restored": pd.Series(restored, dtype=bool)})

    ship_package(docs.sparkSession)
    return docs.select("doc_id", encode("text").alias("made")).select(
        "doc_id", F.size("made.pieces").alias("n_pieces"), "made.pieces", "made.restored")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as pieces."""
    return encoded(read_table(spark, data_dir, "documents"), read_model())
