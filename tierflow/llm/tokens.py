"""Token ids of whole texts, with each distinct word encoded once per worker process."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE = r" \t\n\r\x0b\x0c"
#: White space that is not in SPACE and that tokenizers may treat like it.
RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
#: Words with the white space before them, as byte-level tokenizers divide it.
SPACED_WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words that normalizers leave as they are but for their case, and that no pattern splits.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
#: A word of letters with signs after it, where tokenizers cut.
SIGNS = ".,;:!?#*$%&|<>"
SIGNED_WORD = re.compile(f"( ?[{LETTERS}]+)([{SIGNS}]+)")
#: A space that does not begin a word but lies inside or at the end of a longer gap.
INNER_SPACE = re.compile(f"[{SPACE}] (?![^{SPACE}])")
#: Byte-level BPE writes these bytes as the characters from 256 on, in their order.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_CHARS = {byte: 256 + n for n, byte in enumerate(HIDDEN_BYTES)}
BLANK = chr(BYTE_CHARS[ord(" ")])
LINE_END = chr(BYTE_CHARS[ord("\n")])
WORDS_KEPT = 800_000
#: Bytes of text to pass to ``encode_all`` at a time: more texts share more words.
ENCODED_CHARS = 8_000_000


class Known(dict):
    """What ``find`` returns for each word, as bytes of unsigned 32-bit integers.

    If ``parts`` is given, a word that it divides is put together from its parts.  Of ``most`` words the later half is forgotten: common words come early.
    """

    def __init__(self, find: Callable[[str], list[int]], most: int,
                 parts: Callable[[str], Sequence[str]] | None = None):
        super().__init__()
        self.find, self.most, self.parts = find, most, parts

    def __missing__(self, word: str) -> bytes:
        parts = self.parts(word) if self.parts else ()
        if len(parts) > 1:
            found = b"".join([self[part] for part in parts])
        else:
            found = array("I", self.find(word)).tobytes()
        self.make_room()
        self[word] = found
        return found

    def make_room(self, words: int = 1) -> None:
        """Forget words if so many more would be too many."""
        if len(self) + words > self.most:
            for late in list(islice(reversed(self), self.most // 2)):
                del self[late]


class WordTokens:
    """Encodes texts with a `tokenizers` file.

    Byte-level and word-level BPE never merge across the white space between words, nor between a
    letter and the signs after it.  Texts are cut there and each distinct word is encoded once.
    The result equals encoding the whole text.  Texts with white space other than SPACE are encoded
    whole, as are those that hold the string of a special token, which becomes that token.
    """

    def __init__(self, definition: str, words_kept: int = WORDS_KEPT):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = len(self._encode("a  a").ids) > 2
        self.lowers_case = self._encode("AN É").ids == self._encode("an é").ids
        self.model = self.tokenizer.model
        tried = ["étude", "Table"] + [" Thé"] * self.keeps_space
        self.direct = all(self._merge(word) == self._encode(word).ids for word in tried)
        self.ids = Known(self._word, words_kept, self._parts)
        self.starts = Known(lambda word: [s for s, _ in self._encode(word).offsets], words_kept)

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _needs_whole(self, text: str) -> bool:
        return RARE_SPACE.search(text) is not None or any(token in text for token in self.special)

    def _merge(self, word: str) -> list[int]:
        """The ids of a plain word straight from the BPE model."""
        return [t.id for t in self.model.tokenize(self._model_text(word))]

    def _model_text(self, text: str) -> str:
        """Plain words as the BPE model has them."""
        text = text.lower() if self.lowers_case else text
        if text.isascii():
            return text.replace(" ", BLANK).replace("\n", LINE_END)
        return text.encode().decode("latin-1").translate(BYTE_CHARS)

    def _learn(self, words: list[str]) -> None:
        """Look up many plain words at once."""
        self.ids.make_room(len(words))
        tokenize = self.model.tokenize
        ascii_words, others = [w for w in words if w.isascii()], [w for w in words if not w.isascii()]
        for some in (ascii_words, others):
            for word, written in zip(some, self._model_text("\n".join(some)).split(LINE_END)):
                self.ids[word] = array("I", [t.id for t in tokenize(written)]).tobytes()

    def _word(self, word: str) -> list[int]:
        return self._merge(word) if self.direct and PLAIN_WORD.fullmatch(word) else self._encode(word).ids

    def _parts(self, word: str) -> Sequence[str]:
        """The words of a piece of text between two spaces, or a word and the signs after it."""
        if PLAIN_WORD.fullmatch(word):
            return ()
        signed = SIGNED_WORD.fullmatch(word)
        return signed.groups() if signed else SPACED_WORDS.findall(word) if self.keeps_space else ()

    def _words(self, text: str) -> list[str]:
        if self.keeps_space:
            return SPACED_WORDS.findall(text)
        # The form of a capital sigma depends on its place in the word in Python alone.
        return (text.lower() if self.lowers_case and "Σ" not in text else text).split()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self._needs_whole(text):
            return np.array(self._encode(text).ids, "<u4").tobytes()
        return b"".join(map(self.ids.__getitem__, self._words(text)))

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """``encode`` of each text, for many texts at once: they are split by Arrow, and each distinct
        word among them is looked up once, without the signs after it."""
        heads, rests = [], []
        for text in texts:
            if self._needs_whole(text) or (INNER_SPACE.search(text) if self.keeps_space else "Σ" in text):
                head, rest = self.encode(text), None
            elif self.keeps_space:
                first, space, rest = text.partition(" ")
                head, rest = self.ids[first] if first else b"", rest if space else None
            else:
                head, rest = b"", text.lower() if self.lowers_case else text
            heads.append(head)
            rests.append(rest)
        rests = pa.array(rests, pa.string())
        split = pc.split_pattern(rests, " ") if self.keeps_space else pc.ascii_split_whitespace(rests)
        words = split.flatten().dictionary_encode()
        found = self._word_ids(words.dictionary, " " if self.keeps_space else "").take(words.indices)
        _, places, ids = found.buffers()
        if not len(found) or ids is None:
            return heads
        ends = np.frombuffer(places, np.int32)[split.offsets.to_numpy()].tolist()
        ids = memoryview(ids)
        return [head + ids[a:b] if b > a else head for head, a, b in zip(heads, ends, ends[1:])]

    def _word_ids(self, words: pa.Array, before: str) -> pa.Array:
        """The ids of different words, each with ``before`` in front."""
        bare = pc.utf8_rtrim(words, characters=SIGNS)
        signed = pc.and_(pc.less(pc.binary_length(bare), pc.binary_length(words)),
                         pc.match_substring_regex(bare, f"^[{LETTERS}]+$"))
        heads = pc.if_else(signed, bare, words).dictionary_encode()
        distinct = [before + head for head in heads.dictionary.to_pylist()]
        found = list(map(self.ids.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        if self.direct:
            self._learn([distinct[i] for i in new if PLAIN_WORD.fullmatch(distinct[i])])
        for i in new:
            found[i] = self.ids[distinct[i]]
        ids = pa.array(found, pa.binary()).take(heads.indices)
        signs = pc.replace_substring_regex(words.filter(signed), f"^[{LETTERS}]+", "").dictionary_encode()
        tails = pa.array([self.ids[tail] for tail in signs.dictionary.to_pylist()], pa.binary()).take(signs.indices)
        joined = pc.binary_join_element_wise(ids.filter(signed), tails, pa.scalar(b"", pa.binary()))
        return pc.replace_with_mask(ids, signed, joined)

    def token_starts(self, text: str) -> np.ndarray:
        """The position of the first character of each token, in code points."""
        if not self.keeps_space or self._needs_whole(text):
            return np.array([s for s, _ in self._encode(text).offsets], np.int64)
        words = self._words(text)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = list(map(self.starts.__getitem__, words))
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.repeat(np.cumsum(sizes) - sizes, counts) + np.frombuffer(b"".join(found), "<u4")


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The encoder of this worker process for a tokenizer definition (the text of its file)."""
    return WordTokens(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file.  It is read where the job starts and sent along with it, so
    executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
