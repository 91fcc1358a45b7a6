"""Token ids of texts, remembering the words that were encoded before."""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

# A space before a word character always begins a new token, whatever stands
# around it, in both byte-level and word-end vocabularies.  Words can therefore
# be encoded apart from each other, and a word that was met before need not be
# encoded again.
_WORD_START = re.compile(r" (?=\w)")
# Latin letters, with and without accents.  The capital dotted I (0130) is left
# out: in lower case it is two characters, between which a vocabulary may cut.
_LETTERS = "A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024f"
# Within a word, runs of letters, runs of marks with the space before them, and a
# line end before anything but white space are tokens of their own.  Apostrophes
# (as in "it's") and "<" (which begins special strings) have rules of their own.
_PARTS = re.compile(rf"[{_LETTERS}]+| ?[!\"#$%&()*+,\-./:;=>?@\[\\\]^_`{{|}}~]+|\n(?!\s)")


# Begins the keys of words and parts without a space before them.  Others begin with a word character.
_NO_SPACE = "\0"
# Most words that are met only once are common ones beside a comma, a full stop or a
# line end.  These marks are taken apart beforehand where they surely are tokens of their own.
_MARK = re.compile(rf"[,.](?<=[{_LETTERS}][,.])(?=[ \n]\w)")
_LINE_END = re.compile(rf"\n(?<=[{_LETTERS},.]\n)(?=[{_LETTERS}])")
_PIECE_START = re.compile(r" (?=[\w\0])")


def _pieces(text: str) -> list[str]:
    """The keys of a text's words and marks, in order."""
    if _NO_SPACE in text:
        first, *others = _WORD_START.split(text)
    else:
        first, *others = _PIECE_START.split(_LINE_END.sub(" \0\n \0", _MARK.sub(r" \0\g<0>", text)))
    # The text's start has no space before it.
    return [_NO_SPACE + first, *others]


class WordEncoder:
    """Encodes texts word by word with a vocabulary file of `tokenizers`.

    ``keep`` turns the ids of a word into the value to remember: their number, or
    their bytes.  The values of two parts add up to that of the whole.
    At most about ``most_words`` short words are remembered; those that were not
    met for longest are forgotten.  Longer ones are encoded each time.
    """

    batch_chars = 1_000_000
    longest_word = 60

    def __init__(self, path: str, keep: Callable, most_words: int = 1_000_000):
        # Spark runs a task for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A word of Latin letters is one piece for the vocabulary's model, which is
        # given a prefix for the space before it and then each letter in the
        # vocabulary's own writing.  Such words need no other preparation and go
        # straight to the model.
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        prepared = lambda text: splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]
        self._prefix, self._no_prefix = prepared(" a")[:-1], prepared("a")[:-1]
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x250))))
        self._letters = {ord(c): prepared(" " + c)[len(self._prefix) :] for c in letters}
        self._plain = re.compile(f"[{_LETTERS}]+").fullmatch
        self._keep = keep
        self._most_words = most_words
        self._known: dict = {}
        self._older: dict = {}

    def values(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For each text (null: empty) the values of its words, in order."""
        words: list = []
        ends = [0]
        chars = 0
        for text in texts:
            words += _pieces(text or "")
            ends.append(len(words))
            chars += len(text or "")
            if chars >= self.batch_chars:
                yield from self._look_up(words, ends)
                words, ends, chars = [], [0], 0
        yield from self._look_up(words, ends)

    def _look_up(self, words: list[str], ends: list[int]) -> Iterator[list]:
        if len(self._known) > self._most_words // 2:
            self._older, self._known = self._known, {}
        # No cycles arise here, but looking for them in the many small lists takes a third of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            values = list(map(self._known.get, words))
            if None in values:
                missing = [i for i, value in enumerate(values) if value is None]
                found = self._learn({words[i] for i in missing})
                for i in missing:
                    values[i] = found[words[i]]
        finally:
            if collecting:
                gc.enable()
        for start, end in zip(ends, ends[1:], strict=False):
            yield values[start:end]

    def _learn(self, new: set[str]) -> dict:
        """Values of words that are not in use yet, and of the parts that they were put together from."""
        known, older, plain, found = self._known, self._older, self._plain, {}
        composed, others = {}, set()

        def simple(word: str) -> bool:
            """Whether the word's value was found without the library's full preparation."""
            value = older.get(word)
            if value is None:
                if plain(word):
                    value = self._model_value(self._prefix, word)
                elif word[0] == _NO_SPACE and plain(word, 1):
                    value = self._model_value(self._no_prefix, word[1:])
                else:
                    return False
            found[word] = value
            return True

        for word in new:
            if not simple(word):
                # A word with marks is put together from its parts, most of which are known.
                parts = _parts_of(word)
                composed[word] = parts
                for part in parts or [word]:
                    if part not in known and part not in found and not simple(part):
                        others.add(part)
        self._encode_in_full(list(others), found)
        for word, parts in composed.items():
            if parts:
                first, *rest = (found[part] if part in found else known[part] for part in parts)
                found[word] = sum(rest, first) if isinstance(first, int) else first + b"".join(rest)
        known.update(found)
        for word in found:
            if len(word) > self.longest_word:
                del known[word]
        return found

    def _model_value(self, prefix: str, letters: str):
        return self._keep([token.id for token in self._tokenizer.model.tokenize(prefix + letters.translate(self._letters))])

    def _encode_in_full(self, words: list[str], found: dict) -> None:
        at = 0
        while at < len(words):
            upto, chars = at, 0
            while upto < len(words) and chars < self.batch_chars // 4:
                chars += len(words[upto])
                upto += 1
            texts = [word[1:] if word[0] == _NO_SPACE else " " + word for word in words[at:upto]]
            for word, encoding in zip(words[at:upto], self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                found[word] = self._keep(encoding.ids)
            at = upto


def _parts_of(word: str) -> list[str] | None:
    """The keys of the parts that a word can be put together from, if it has several."""
    spaced = word[0] != _NO_SPACE
    text = word if spaced else word[1:]
    found = _PARTS.findall(text)
    if len(found) < 2 or sum(map(len, found)) != len(text):
        return None
    # Only the first one can follow the space before the word.
    return [found[0] if spaced else _NO_SPACE + found[0], *(_NO_SPACE + part for part in found[1:])]


def _id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def length_encoder(path: str) -> WordEncoder:
    """The worker process's encoder that remembers token counts."""
    return WordEncoder(path, len)


@lru_cache(maxsize=1)
def id_encoder(path: str) -> WordEncoder:
    """The worker process's encoder that remembers ids as 32-bit little-endian bytes."""
    return WordEncoder(path, _id_bytes)


def encoded(path: str, texts: Iterable[str | None], end_id: int | None = None) -> Iterator[bytes]:
    """Each text's ids as 32-bit little-endian bytes, followed by ``end_id`` if given."""
    end = b"" if end_id is None else array("I", [end_id]).tobytes()
    for words in id_encoder(path).values(texts):
        yield b"".join(words) + end
