"""Token ids of whole texts, with a cache of words in front of the tokenizer.

Byte-pair tokenizers first cut a text into words and then merge within each
word, so a word's ids never depend on its neighbours.  Corpora repeat their
words; each Python worker therefore keeps the ids of the words it has met and
only asks the tokenizer for new ones.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MOST_CACHED = 112 << 20  # bytes of cached words in a worker
#: Bytes that an entry takes besides its letters and ids: two objects, and its place in the dictionary.
ENTRY = 190
MARK = "\x01"  # stands between words where the ids don't show where words begin
TOGETHER = 20_000  # new words that the tokenizer gets as one text

#: What a byte of a text can be: a space or line feed; the last or first byte of a character that is surely no white
#: space; punctuation; a letter or digit.  All but the second and third mean ASCII characters.
GAP, CLOSED, OPEN, STOP, LETTER = 1, 2, 4, 8, 16


def _byte_kinds() -> np.ndarray:
    spaces = [c.encode() for c in map(chr, range(0x3001)) if c.isspace()]
    kinds = np.full(256, CLOSED | OPEN, np.uint8)
    kinds[[c[-1] for c in spaces]] &= ~np.uint8(CLOSED)
    kinds[[c[0] for c in spaces]] &= ~np.uint8(OPEN)
    kinds[list(b" \n")] |= GAP
    for c in range(33, 127):
        kinds[c] |= LETTER if chr(c).isalnum() else STOP
    return kinds


KINDS = _byte_kinds()


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does on the whole text.

    Texts are cut where every such tokenizer cuts them: before a space or line feed, unless it lies amid white space,
    and before punctuation after a letter or digit.  Byte-level vocabularies put the space into the word's ids;
    others only cut there.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.keeps_space = bool(self.whole(["\n"])[0])
        vocabulary = self.tokenizer.get_vocab()

        def marked(ids) -> np.ndarray:
            return np.isin(np.arange(max(vocabulary.values()) + 1), list(ids))

        #: By id, whether it starts a word with its space or line feed, whether it ends a word, and whether it is the mark.
        self.starts = marked(i for token, i in vocabulary.items() if token[0] in "\u0120\u010a")
        self.ends = marked(i for token, i in vocabulary.items() if token.endswith("</w>"))
        self.mark = marked(np.frombuffer(self.whole([MARK])[0], np.uint32))
        self.folds_case = self.whole(["A"]) == self.whole(["a"])
        self.ids: dict[str, bytes] = {}
        self.held = 0

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids as the tokenizer gives them, without the cache."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _together(self, words: list[str], between: str, edges: np.ndarray) -> list[bytes]:
        """Ids of words that are encoded as one text and cut apart again, where ``edges`` says."""
        ids = np.frombuffer(self.whole([between.join(words)])[0], np.uint32)
        at = np.flatnonzero(edges[ids])
        if edges is self.starts:
            begin, end = at, np.append(at[1:], len(ids))
        elif edges is self.ends:
            begin, end = np.append(0, at[:-1] + 1), at + 1
        else:
            begin, end = np.append(0, at + 1), np.append(at, len(ids))
        if len(end) != len(words):
            return self.whole(words)
        held = ids.tobytes()
        return [held[a:b] for a, b in zip((4 * begin).tolist(), (4 * end).tolist())]

    def _learn(self, new: list[str]) -> None:
        """Put new words into the cache."""
        if self.keeps_space:
            kinds = [([w for w in new if w[0] in " \n" and not w[-1].isspace()], "", self.starts)]
        else:
            letters = [w for w in new if w[0] == " " and w[1:].isalpha()] if self.ends.any() else []
            others = set(new).difference(letters)
            kinds = [(letters, "", self.ends), ([w for w in others if MARK not in w], f" {MARK} ", self.mark)]
        for words, between, edges in kinds:
            for at in range(0, len(words), TOGETHER):
                self._keep(words[at:at + TOGETHER], self._together(words[at:at + TOGETHER], between, edges))
        alone = [w for w in new if w not in self.ids]
        self._keep(alone, self.whole(alone))

    def _keep(self, words: list[str], ids: list[bytes]) -> None:
        self.ids.update(zip(words, ids))
        self.held += ENTRY * len(words) + sum(map(len, words)) + sum(map(len, ids))

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The words of all texts, which share the texts' memory, and the number of words before each text and after the last."""
        _, offsets, letters = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, size = bounds[0], bounds[-1] - bounds[0]
        cut = np.zeros(size + 1, bool)
        cut[bounds - first] = True
        if size:
            kinds = KINDS[np.frombuffer(letters, np.uint8, size, first)]
            opens = (kinds[1:] & OPEN != 0) & ~cut[1:-1]  # white space at the end of a text stays together
            before, at = kinds[:-1], kinds[1:]
            cut[1:-1] |= (at & GAP != 0) & ((before & CLOSED != 0) | np.append(opens[1:], False))
            cut[1:-1] |= (at & STOP != 0) & (before & LETTER != 0)
        places = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places + first), letters)
        return words, np.searchsorted(places, bounds - first)

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each text; null has none.  Each different word is looked up once."""
        if self.held > MOST_CACHED:  # keep the half that was met first, mostly frequent words
            self.ids = dict(islice(self.ids.items(), len(self.ids) // 2))
            self.held //= 2
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        column = pc.fill_null(column, "")
        if not self.keeps_space:
            column = pc.replace_substring(column, "\n", " ")
        if self.folds_case:  # dotted capital I becomes two characters, which Arrow doesn't give
            column = pc.if_else(pc.match_substring(column, "\u0130"), column, pc.utf8_lower(column))
        words, bounds = self._cut(column)
        met = words.dictionary_encode()
        different = met.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.ids.get, different))
        if None in ids:
            self._learn([word for word, x in zip(different, ids) if x is None])
            ids = list(map(self.ids.__getitem__, different))
        _, offsets, held = pa.array(ids, pa.large_binary()).take(met.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds].tolist()
        found = memoryview(held or b"")
        return [bytes(found[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for the tokenizer file at ``path``."""
    return TextEncoder(path)


def forget_words() -> None:
    """Free what earlier jobs left in this worker process, which Spark uses again for others."""
    text_encoder.cache_clear()
    load_tokenizer.cache_clear()
