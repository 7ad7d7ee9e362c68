"""Token ids of whole texts, encoding every distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

_SPACE = "\t-\r "
_WIDE_SPACE = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ANY_SPACE = _SPACE + _WIDE_SPACE
_WORDS = re.compile(f" ?[^{_ANY_SPACE}]+|[{_ANY_SPACE}]+(?![^{_ANY_SPACE}])|[{_ANY_SPACE}]+")
_MIXED_SPACE = f"[{_SPACE}][{_WIDE_SPACE}]|[{_WIDE_SPACE}][{_SPACE}]"
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_CACHED_WORDS = 1_200_000
_SPLITS = "\0"


def word_starts(signs: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes of texts in a row: pieces that tokenizers never join.

    These are words with the one space before them, and white space.  Of white space before a word, the last sign is a
    piece of its own, or belongs to the word if it is a space.
    """
    space = _IS_SPACE[signs]
    starts = np.ones(len(signs), bool)
    word_next = np.append(~space[1:], False)
    word_next[text_starts[1:] - 1] = False
    starts[1:] = np.where(space[1:], ~space[:-1] | word_next[1:], space[:-1] & (signs[:-1] != 32))
    starts[text_starts] = True
    return np.flatnonzero(starts)


def _ends_plainly(word: str) -> bool:
    """Whether the last sign is a letter or digit, and one sign in lower case too."""
    return word[-1:].isalnum() and len(word[-1].lower()) == 1


class _Letters(dict):
    """For ``str.translate``: how a pre-tokenizer writes letters and spaces, and ``_SPLITS`` for signs that it may split words at."""

    def __init__(self, pre_tokenizer: PreTokenizer) -> None:
        self._pieces = pre_tokenizer.pre_tokenize_str
        self[ord(" ")] = self._pieces(" ")[0][0]

    def __missing__(self, code: int) -> str:
        pieces = self._pieces(f"a{chr(code)}a")
        self[code] = pieces[0][0][1:-1] if len(pieces) == 1 else _SPLITS
        return self[code]


class TextEncoder:
    """Encodes texts as the tokenizer does, from remembered ids of their words.

    It suits tokenizers that split text into words, a word taking at most the one space before it, before they look
    up ids.  Texts that hold the string of an added token are encoded whole.
    """

    def __init__(self, settings: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(settings)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._unusual = "|".join([_MIXED_SPACE, *map(re.escape, self._added)])
        self._known: dict[str, bytes] = {}
        splits = self._tokenizer.pre_tokenizer
        by_letters = self._tokenizer.normalizer is None and isinstance(splits, ByteLevel) and not splits.add_prefix_space
        self._letters = _Letters(splits) if by_letters else None

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """As ``_ids``; words of letters alone, which byte-level tokenizers never split, go straight to the model."""
        if self._letters is None:
            return self._ids(words)
        written = [w.translate(self._letters) for w in words]
        split = [w for w, s in zip(words, written) if _SPLITS in s]
        ids, tokenize = iter(self._ids(split)), self._tokenizer.model.tokenize
        return [next(ids) if _SPLITS in s else array("I", [t.id for t in tokenize(s)]).tobytes() for s in written]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words; stops and commas after a letter or digit have ids of their own."""
        cut = {w: core for w in words if w[-1:] in (".", ",") and _ends_plainly(core := w.rstrip(".,"))}
        ends = {w: w[len(core):] for w, core in cut.items()}
        whole = [w for w in {*cut.values(), *ends.values(), *(words - cut.keys())} if w not in self._known]
        self._known.update(zip(whole, self._ids_of_words(whole)))
        self._known.update((w, self._known[core] + self._known[ends[w]]) for w, core in cut.items())

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word; when too many are remembered, only those of ``words`` are kept."""
        found = list(map(self._known.get, words))
        new = {w for w, ids in zip(words, found) if ids is None}
        if not new:
            return found
        if len(self._known) + 2 * len(new) > _CACHED_WORDS:
            self._known = {w: ids for w, ids in zip(words, found) if ids is not None}
        self._learn(new)
        return [self._known[w] if ids is None else ids for w, ids in zip(words, found)]

    def _encode_unusual(self, text: str) -> np.ndarray:
        """The ids of a text with an added token, or with white space of several kinds in a row."""
        whole = any(a in text for a in self._added)
        return np.frombuffer(b"".join(self._ids([text]) if whole else self._look_up(_WORDS.findall(text))), "<u4")

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without begin, end or other special tokens of the tokenizer's own; null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        unusual = pc.match_substring_regex(texts, self._unusual)
        usual = pa.concat_arrays([pc.if_else(unusual, "", texts)])
        ends = np.frombuffer(usual.buffers()[1], np.int32)[usual.offset:usual.offset + len(usual) + 1]
        if ends[-1] == ends[0]:
            encoded = [np.empty(0, np.uint32)] * len(texts)
        else:
            signs = np.frombuffer(usual.buffers()[2], np.uint8)[ends[0]:ends[-1]]
            ends = ends - ends[0]
            starts = word_starts(signs, np.unique(ends[:-1][np.diff(ends) > 0]))
            words = pa.Array.from_buffers(pa.string(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(signs)).astype(np.int32)), pa.py_buffer(signs)]).dictionary_encode()
            known = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32),
                                           np.frombuffer(b"".join(known), "<u4")).take(words.indices)
            cuts = ids.offsets.to_numpy()[np.searchsorted(starts, ends)]
            encoded = [ids.values.to_numpy()[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for i in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)):
            encoded[i] = self._encode_unusual(texts[i].as_py())
        return encoded

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text, as :meth:`encode_all` gives them."""
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def encoder(settings: str) -> TextEncoder:
    """The encoder for a tokenizer's JSON settings; a worker process keeps it for its next tasks."""
    return TextEncoder(settings)
