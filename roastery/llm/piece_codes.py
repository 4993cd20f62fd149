"""Encoding and decoding of texts with merge-type SentencePiece vocabularies.

Adjacent symbols wait in an agenda ordered by the score of the piece they would form
(the leftmost first among equals); the best pair merges and its new neighbours join the
agenda, until no pair forms a piece.  What is in no piece falls back to its bytes.
Pieces of such vocabularies hold the space mark only in front, so a text's ids are those
of its words: each distinct word is merged once per worker, thousands of agendas
advancing together as rows of an array, and for every Arrow batch the words that are new
are checked against the ``sentencepiece`` library.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roastery.llm.chunk_codes import TEXT_START, ChunkCodes
from roastery.llm.storage import schema_with
from roastery.llm.word_arrays import text_slices

SPACE = "▁"
ROWS = 4096
LONG_WORD = 48
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n[^{SPACE}\n]*")
_NEVER = np.int32(2**31 - 1)


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        self.library = library = SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        names = [library.id_to_piece(i) for i in ids]
        self.pieces = {names[i]: (-library.get_score(i), i) for i in ids if i not in special}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.pieces):
            raise ValueError("this vocabulary has pieces that reach over the start of a word")
        if any(library.is_unused(i) for i in ids) or library.normalize(" AÅ ") != f"{SPACE}{SPACE}AÅ{SPACE}":
            raise ValueError("only vocabularies that keep texts as they are, without unused pieces, are supported")
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b"" if i in special else names[i].replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([byte])
        self.begin, self.end = (np.uint32(i).tobytes() for i in (library.bos_id(), library.eos_id()))
        self._tables(len(names))
        self.chunks = ChunkCodes(self._chunks)
        self.words = ChunkCodes(self._words)

    def _tables(self, size: int) -> None:
        """Symbols as integers: a piece's id, or a number beyond the ids for characters that are no piece."""
        numbers = {piece: i for piece, (_, i) in self.pieces.items()}
        for c in sorted({c for piece in self.pieces for c in piece} | {chr(b) for b in range(128)}):
            numbers.setdefault(c, len(numbers) + size)
        self.symbol_of = np.full(0x110000, -1, dtype=np.int64)
        self.id_of = np.full(max(numbers.values()) + 1, -1, dtype=np.int64)
        for piece, number in numbers.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = number
            if piece in self.pieces:
                self.id_of[number] = number
            elif piece < "\x80":
                self.id_of[number] = self.byte_ids[ord(piece)]
        ranked = sorted(self.pieces.items(), key=lambda x: x[1][0])
        rank, last = {}, None
        for piece, (score, _) in ranked:  # equal scores share a rank
            rank[piece] = len(rank) if score != last else rank[before]
            last, before = score, piece
        pairs = sorted(
            ((numbers[p[:k]] << 32) + numbers[p[k:]], rank[p], number)
            for p, (_, number) in self.pieces.items()
            for k in range(1, len(p))
            if p[:k] in numbers and p[k:] in numbers
        )
        self.pair_keys, self.pair_ranks, self.pair_pieces = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that each two symbols form; the rank is _NEVER where they form none."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        fits = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(fits, self.pair_ranks[at], _NEVER), self.pair_pieces[at]

    def merge(self, word: str) -> list[int]:
        """Ids of one word of any length (space mark included), its agenda kept as a heap."""
        pieces, symbols = self.pieces, list(word)
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(pieces[p][0], i, p) for i in range(size - 1) if (p := symbols[i] + symbols[i + 1]) in pieces]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= size or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (pair := piece + symbols[following]) in pieces:
                    heapq.heappush(agenda, (pieces[pair][0], left, pair))
            if (ahead := before[left]) >= 0 and (pair := symbols[ahead] + piece) in pieces:
                heapq.heappush(agenda, (pieces[pair][0], ahead, pair))
        out: list[int] = []
        for symbol in symbols:
            if symbol in pieces:
                out.append(pieces[symbol][1])
            elif symbol is not None:
                out.extend(self.byte_ids[b] for b in symbol.encode())
        return out

    def merge_rows(self, words: list[str]) -> list[bytes]:
        """Ids of many short words: each row holds a word's symbols and its agenda of pairs."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max()) + 1
        place = np.arange(width)
        symbols = np.full((len(words), width), -1, dtype=np.int64)
        symbols[place < lengths[:, None]] = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        alive = place < lengths[:, None]
        after = np.tile(place + 1, (len(words), 1))
        before = np.tile(place - 1, (len(words), 1))
        agenda = np.full((len(words), width), _NEVER, dtype=np.int64)
        formed = np.zeros((len(words), width), dtype=np.int64)
        agenda[:, :-1], formed[:, :-1] = self._pairs(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            left = agenda[rows].argmin(axis=1)
            going = agenda[rows, left] != _NEVER
            rows, left = rows[going], left[going]
            right = after[rows, left]
            following, ahead = after[rows, right], before[rows, left]
            symbols[rows, left] = formed[rows, left]
            alive[rows, right] = False
            agenda[rows, right] = _NEVER
            after[rows, left] = following
            inner = following < width
            before[rows[inner], following[inner]] = left[inner]
            beyond = np.where(inner, symbols[rows, np.minimum(following, width - 1)], -1)
            agenda[rows, left], formed[rows, left] = self._pairs(symbols[rows, left], beyond)
            r, a = rows[ahead >= 0], ahead[ahead >= 0]
            agenda[r, a], formed[r, a] = self._pairs(symbols[r, a], symbols[r, left[ahead >= 0]])
        found = np.where(symbols >= 0, self.id_of[symbols], -1)
        ends = np.cumsum(alive.sum(axis=1)) * 4
        ids = found[alive].astype("<u4").tobytes()
        plain = ((found >= 0) | ~alive).all(axis=1)
        starts = np.concatenate([[0], ends[:-1]])
        return [
            ids[a:b] if ok else np.array(self.merge(w), dtype="<u4").tobytes()
            for w, a, b, ok in zip(words, starts.tolist(), ends.tolist(), plain.tolist(), strict=True)
        ]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each checked against the library; raises if any differs."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        out: list[bytes] = [b""] * len(words)
        for at in range(0, len(order), ROWS):
            part = order[at : at + ROWS]
            short = [i for i in part if 0 < len(words[i]) <= LONG_WORD]
            for i, ids in zip(short, self.merge_rows([words[i] for i in short]) if short else [], strict=True):
                out[i] = ids
            for i in part[len(short) :] if short else part:
                out[i] = np.array(self.merge(words[i]), dtype="<u4").tobytes()
        mark = np.uint32(self.pieces[SPACE][1]).tobytes()
        plain = [w[1:] if w[0] == SPACE else w for w in words]
        for word, text, ids, known in zip(words, plain, out, self.library.encode(plain, num_threads=1), strict=True):
            if text and (ids if word[0] == SPACE else mark + ids) != array("I", known).tobytes():
                raise RuntimeError(f"ids of {word!r} differ from the library's")
        return out

    def _chunks(self, chunks: list[str]) -> list[bytes | None]:
        known = [c not in ("", TEXT_START) and SPACE not in c for c in chunks]
        words = [
            SPACE + c[len(TEXT_START) :] if c.startswith(TEXT_START) else c if c[0] == "\n" else SPACE + c
            for c, ok in zip(chunks, known, strict=True)
            if ok
        ]
        ids = iter(self._words(words))
        return [next(ids) if ok else None for ok in known]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, with the begin and end ids."""
        out = self.chunks.texts(texts)
        rest = {i: _WORDS.findall(SPACE + texts[i].replace(" ", SPACE)) if texts[i] else [] for i, ids in enumerate(out) if ids is None}
        self.words.learn(set().union(*rest.values()))
        for i, words in rest.items():
            out[i] = b"".join(map(self.words.__getitem__, words))
        return [self.begin + ids + self.end for ids in out]

    def decode(self, ids: bytes) -> str:
        """The text of the ids: pieces and bytes joined, without the space mark put before the text."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        try:
            return b"".join(map(self.texts.__getitem__, numbers)).decode().removeprefix(" ")
        except UnicodeDecodeError:  # ids that no text gives
            return self.library.decode(numbers)


_coders: dict[str, PieceCoder] = {}


def encode_pieces(texts: DataFrame, model_file: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every ``text`` and decode the ids again.

    Returns the ``keep`` columns with ``ids`` (binary: little-endian unsigned 32-bit
    integers, begin and end ids included), ``n_tokens`` and ``decoded``.  A null or
    empty text has only the begin and end ids and decodes to an empty text.  Rows are
    independent: repeated rows and null ids stay as they are.
    """
    model_file = model_file or default_model()
    chosen = texts.select(*keep, F.col("text").alias("_text"))
    schema = schema_with(texts.select(*keep), "ids binary, n_tokens long, decoded string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _coders:
            _coders[model_file] = PieceCoder(model_file)
        coder = _coders[model_file]
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids = coder.encode([t or "" for t in part.column("_text").to_pylist()])
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                decoded = pa.array(map(coder.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.binary()), counts, decoded], names=schema.names)

    return chosen.mapInArrow(encode, schema)
