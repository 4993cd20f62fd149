"""Token ids of whole texts through a memo of their space-separated chunks.

Tokenizers whose tokens never reach over the start of a new word give a text the
concatenated ids of its chunks, so each distinct chunk is tokenized once per worker
and a text costs one dictionary lookup per chunk.  Texts in which white space meets
white space are left to the caller, since there the ids depend on the neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

TEXT_START = "\n\n"


class ChunkCodes(dict):
    """Memo from a chunk to its encoded ids, filled for a batch of texts at a time.

    A key is a chunk as ``text.replace("\\n", " \\n").split(" ")`` gives it: ``"word"``
    followed a space in the text, ``"\\nword"`` followed a line end, and
    ``TEXT_START + "word"`` began the text.  ``encode`` gets new keys and returns bytes
    for each, or None for a chunk whose ids depend on its neighbours.  The memo is
    emptied when it would pass ``limit`` chunks, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes | None]], limit: int = 1_000_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(chunks)
        self.update(zip(new, self.encode(new), strict=True))

    def texts(self, texts: Sequence[str]) -> list[bytes | None]:
        """Each text's encoded ids, or None if some chunk needs its neighbours."""
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        for parts in split:
            parts[0] = TEXT_START + parts[0]
        self.learn(set().union(*split))
        codes = [list(map(self.__getitem__, parts)) for parts in split]
        return [None if None in c else b"".join(c) for c in codes]
