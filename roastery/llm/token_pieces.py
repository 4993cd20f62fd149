"""Documents as token pieces no longer than a training sequence.

A document is its byte-level BPE ids and an end id.  One that is longer than a sequence
is cut into full sequences from its end, so only its first piece may be shorter.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roastery.llm.chunk_codes import TEXT_START, ChunkCodes
from roastery.llm.word_arrays import text_slices

# Unicode's White_Space characters, as the tokenizer's split pattern has them.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
# Marks that the split pattern parts from the letters before them.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write printable bytes as themselves and the others, in order, as U+0100 and up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SYMBOLS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def default_tokenizer() -> str:
    """The 50,257-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextTokenizer:
    """Token ids of whole texts; each distinct word goes through the tokenizers library once.

    Texts are cut before each space and line end.  A chunk of letters and the marks after
    them is the ids of both, since the split pattern parts them anyway; any other chunk is
    encoded whole.  Special tokens written in a text are special, as the library has them.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.words = ChunkCodes(self._merged, limit=700_000)
        self.runs = ChunkCodes(self._ids, limit=300_000)

    @staticmethod
    def _packed(found: list[list[int]]) -> list[bytes]:
        ends = [0, *accumulate(map(len, found))]
        data = np.fromiter((i for ids in found for i in ids), "<u4", ends[-1]).tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return self._packed([e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)])

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of single words of letters, with or without the space before them: the vocabulary's merges alone."""
        if not words:
            return []
        tokenize = self.library.model.tokenize
        symbols = "\n".join(words).encode().decode("latin-1").translate(_SYMBOLS).split(chr(_SYMBOLS[10]))
        return self._packed([[token.id for token in tokenize(word)] for word in symbols])

    def _chunks(self, chunks: list[str]) -> list[bytes | None]:
        """Ids of each chunk; None where white space at its edge meets that of its neighbours."""
        words, rest = [], []
        for chunk in chunks:
            bare = chunk.lstrip("\n")
            lines = len(chunk) - len(bare)  # 0 after a space, 1 after a line end, 2 where the text begins
            word = bare.rstrip(MARKS)
            if word.isalpha() and (word.isascii() or _LATIN.fullmatch(word)):
                words.append(word if lines else " " + word)
                rest.append(bare[len(word) :])
            else:
                words.append(None)
                inner = bare and not (bare[0].isspace() or bare[-1].isspace())
                rest.append((" ", "\n", "")[lines] + bare if inner else "" if chunk == TEXT_START else None)
        self.words.learn({w for w in words if w})
        self.runs.learn({"", "\n", *(r for r in rest if r)})
        known, runs, line = self.words, self.runs, self.runs["\n"]
        return [
            (None if r is None else runs[r]) if w is None else line + known[w] + runs[r] if c[0] == "\n" != c[1] else known[w] + runs[r]
            for c, w, r in zip(chunks, words, rest, strict=True)
        ]

    def _runs(self, text: str) -> list[str]:
        """The text cut where white space begins or ends, or whole if a special token may cut that white space otherwise."""
        return [text] if any(token in text for token in self.special) else _CHUNKS.findall(text)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null is an empty text."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts.cast(pa.string()), "")
        split = pc.split_pattern(pc.binary_join_element_wise(TEXT_START, pc.replace_substring(texts, "\n", " \n"), ""), " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary
        collecting = gc.isenabled()
        gc.disable()  # it would scan the short lists of ids again and again
        try:
            codes = self._chunks(pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), " ")[0].as_py().split(" "))
            found = pa.array(codes, pa.large_binary()).take(coded.indices)
            ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1]
            firsts = split.offsets.to_numpy() - split.offsets[0].as_py()
            ids, edges = memoryview(found.buffers()[2] or b""), ends[firsts].tolist()
            out = [bytes(ids[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            if found.null_count:
                unsure = np.add.reduceat(found.is_null().to_numpy(zero_copy_only=False), firsts[:-1])
                rest = {i: self._runs(texts[i].as_py()) for i in np.flatnonzero(unsure).tolist()}
                self.runs.learn(set().union(*rest.values()))
                for i, chunks in rest.items():
                    out[i] = b"".join(map(self.runs.__getitem__, chunks))
        finally:
            if collecting:
                gc.enable()
        return out


_tokenizers: dict[str, TextTokenizer] = {}


def text_tokenizer(tokenizer_file: str) -> TextTokenizer:
    """This worker's tokenizer for the file, with the words it has met so far."""
    if tokenizer_file not in _tokenizers:
        _tokenizers[tokenizer_file] = TextTokenizer(tokenizer_file)
    return _tokenizers[tokenizer_file]


def token_pieces(
    documents: DataFrame, capacity: int, tokenizer_file: str | None = None, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length, ids_crc32 and, if asked for, the ids.

    A null or empty text is its end id alone.  Rows are independent, so a repeated
    document gives its pieces again.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    chosen = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    end, size = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc, ids in zip(
                    part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text")), strict=True
                ):
                    ids += end
                    stop, start, piece = len(ids) % size or size, 0, 0
                    while start < len(ids):
                        own = ids[start:stop]
                        rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
                        start, stop, piece = stop, stop + size, piece + 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    pieces = chosen.mapInArrow(cut, PIECES)
    return pieces if with_ids else pieces.drop("ids")
