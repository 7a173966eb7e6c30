"""SentencePiece BPE encoding in one pass over a text's prefixes, and decoding of its ids.

Byte-pair merging gives every prefix of a text exactly one encoding, and that
encoding is the one of a shorter prefix plus a last piece.  So it is enough to
store the last piece of each prefix: an automaton lists the pieces that end
there, and the right one is the piece that merging would leave next to the last
piece of the shorter prefix.  The ids are then read off backwards.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CACHED_WORDS = 300_000
CACHED_LENGTH = 64
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_vocabulary(model_file: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Pieces with their ids and scores, and the ids of the 256 byte pieces, of a BPE model with byte fallback."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces, fallback = {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            fallback[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i)):
            pieces[piece] = (i, model.get_score(i))
    return pieces, fallback


class PieceEncoder:
    """Encodes words and keeps the results of frequent ones."""

    def __init__(self, pieces: dict[str, tuple[int, float]], fallback: list[int]):
        self.pieces, self.fallback = pieces, fallback
        self.text_of = {i: piece.replace(SPACE, " ") for piece, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(fallback)}
        self.order = {piece: -score for piece, (_, score) in pieces.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            if len(piece) == 1 or len(self.merge(piece)) == 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = re.compile(self.word_pattern())
        self.fitting: dict[tuple[str, str], bool] = {}
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        self.cached_characters = 0

    def word_pattern(self) -> str:
        """Parts of a text that can be encoded one by one, as no piece of this vocabulary reaches across their borders.

        A part is a run of spaces, signs and then letters or digits.  Line feeds
        stand alone.  Where a piece does have a sign after a certain letter or
        digit, the part goes on there.
        """
        feed = "" if any("\n" in piece for piece in self.pieces) else "\n"
        sign = rf"[^\w{SPACE}{feed}]"
        joined = {m[0][0] for piece in self.pieces for m in re.finditer(rf"(?=\w{sign})..", piece, re.S)}
        on = rf"(?:\w*[{''.join(map(re.escape, sorted(joined)))}]{sign}+)*" if joined else ""
        return rf"{feed or '(?!)'}|{SPACE}*{sign}*{on}\w*"

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging neighbours, best score first and leftmost among equals."""
        part: list[str | None] = list(text)
        left, right = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(part) and (both := part[i] + part[j]) in self.order:
                heapq.heappush(queue, (self.order[both], i, j, both))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if part[i] is None or part[j] is None or right[i] != j or part[i] + part[j] != both:
                continue
            if len(both) == len(text):
                self.halves[both] = (part[i], part[j])
            part[i], part[j], right[i] = both, None, right[j]
            if right[i] < len(part):
                left[right[i]] = i
            offer(left[i], i)
            offer(i, right[i])
        return [p for p in part if p is not None]

    def fits(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` leaves these two pieces apart.

        The merges inside both pieces are undone from the last to the first.  If
        the parts that face each other at any time could have joined before the
        merge just undone, merging would have crossed the border.
        """
        until, later_side = float("inf"), False
        while True:
            joined = self.order.get(a + b)
            if joined is not None and (joined < until or joined == until and later_side):
                return False
            when_a, when_b = (self.order[x] if x in self.halves else -1.0 for x in (a, b))
            if when_a < 0 and when_b < 0:
                return True
            later_side = when_b >= when_a
            if later_side:
                until, b = when_b, self.halves[b][0]
            else:
                until, a = when_a, self.halves[a][1]

    def last_pieces(self, word: str) -> list[str]:
        """For each prefix of ``word`` the last piece of its encoding; a character without a piece stands for itself."""
        last: list[str] = []
        done, fitting = 0, self.fitting
        for end, piece in self.automaton.iter(word):
            if end < done:
                continue
            while done < end:
                last.append(word[done])
                done += 1
            start = end - len(piece)
            if start >= 0:
                pair = (last[start], piece)
                fit = fitting.get(pair)
                if fit is None:
                    if len(fitting) >= 2 * CACHED_WORDS:
                        fitting.clear()
                    fit = fitting[pair] = self.fits(*pair)
                if not fit:
                    continue
            last.append(piece)
            done += 1
        last.extend(word[done:])
        return last

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with its leading spaces.  Runs of spaces, whose pieces all score the same, are merged directly."""
        if word.startswith(SPACE * 2):
            pieces = self.merge(word)
        else:
            last, pieces, end = self.last_pieces(word), [], len(word)
            while end:
                pieces.append(last[end - 1])
                end -= len(pieces[-1])
            pieces.reverse()
        ids: list[int] = []
        for piece in pieces:
            known = self.pieces.get(piece)
            ids.extend([known[0]] if known else [self.fallback[b] for b in piece.encode()])
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, with the space that encoding puts before a text still in place."""
        parts = [self.text_of[i] for i in ids]
        if any(isinstance(p, bytes) for p in parts):
            return b"".join(p if isinstance(p, bytes) else p.encode() for p in parts).decode(errors="replace")
        return "".join(parts)

    def learn(self, word: str) -> None:
        if len(self.ids) >= CACHED_WORDS or self.cached_characters >= 16 * CACHED_WORDS:
            self.ids.clear()
            self.decoded.clear()
            self.cached_characters = 0
        self.cached_characters += len(word)
        ids = self.encode_word(word)
        self.ids[word], self.decoded[word] = ",".join(map(str, ids)), self.decode(ids)

    def encode(self, text: str) -> tuple[str, str]:
        """Ids joined by commas, and the text decoded from them."""
        if not text:
            return "", ""
        ids, decoded = [], []
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            if not word:
                continue
            if word not in self.ids:
                self.learn(word)
            ids.append(self.ids[word])
            decoded.append(self.decoded[word])
        return ",".join(ids), "".join(decoded)[1:]


_ENCODERS: dict[str, PieceEncoder] = {}
_PROCESSORS: dict[str, SentencePieceProcessor] = {}


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; a NULL text has none.

    ``model_file`` is read once, where the job is started; see :func:`default_model`.
    """
    file = model_file or default_model()
    with open(file, "rb") as source:
        model = documents.sparkSession.sparkContext.broadcast(source.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers outlive a task; the model is loaded once in each.
        encoder = _PROCESSORS.get(file) or _PROCESSORS.setdefault(file, SentencePieceProcessor(model_proto=model.value))
        for batch in batches:
            found = [len(encoder.encode(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Digest of every text's ids and of the text decoded from them; a NULL text counts as an empty one.

    ``model_file`` is read once, where the job is started, and defaults to
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    file = model_file or default_model()
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers outlive a task; the encoder's tables are built once in each.
        encoder = _ENCODERS.get(file) or _ENCODERS.setdefault(file, PieceEncoder(*vocabulary.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for text in batch.column(1).to_pylist():
                    ids, decoded = encoder.encode(text or "")
                    rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest()))
                count, own, back = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count, pa.int64()), pa.array(own), pa.array(back)],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encode, SCHEMA)
