"""Exact token ids of whole texts, remembering the ids of pieces already seen.

Calling a tokenizer on every text spends most of its time on words it has
encoded before. Byte-pair tokenizers first split a text into runs of letters, of
marks and of white space, and never merge across two of them. So a text can be cut
there, each distinct piece encoded once by the tokenizers library, and the results
joined. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
# Separators that Python counts as white space and the tokenizers do not.
_SPACE, _NO_SPACE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Cuts on which every pre-tokenizer agrees. A single space stays with what follows it.
# Letters end before any ASCII character, marks before white space, digits and letters.
# What holds an apostrophe or other characters is left whole up to the next white space.
_PIECES = re.compile(
    rf" ?(?:[{_LETTERS}]++(?![^\x00-\x7f])|[{_MARKS}]++(?![^ \t-\r0-9{_LETTERS}]))"
    rf"|{_SPACE}+(?!{_NO_SPACE})| ?{_NO_SPACE}+|{_SPACE}"
)
_WORD = re.compile(f" ?[{_LETTERS}]+")
HELD_PIECES = 600_000  # remembered by a worker, unless it may use more memory
_TEXT_AT_ONCE = 1 << 20  # characters of text encoded together, if no text is longer


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in own)}


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer into little-endian uint32 bytes.

    ``definition`` is the tokenizer's JSON text. Strings of special tokens in a
    text become these tokens, as by default in the tokenizers library, or with
    ``plain_specials`` are ordinary text. About ``limit`` pieces are remembered, so
    memory stays bounded on any input: when half of them are held, they become the
    older half, which replaces the one before it; older pieces that occur again move up.
    """

    def __init__(self, definition: str, limit: int = HELD_PIECES, plain_specials: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        specials = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.specials = re.compile("|".join(specials)) if specials and not plain_specials else None
        self.letters = _byte_letters()
        # The same model for words that need no more splitting.
        self.word_tokenizer = Tokenizer(self.tokenizer.model)
        # Vocabularies with word ends drop white space and case; the others keep both.
        word_end = self.tokenizer.model.end_of_word_suffix or ""
        self.drops_space = bool(word_end)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token.removesuffix(word_end))
        self.limit = limit
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        """The tokenizers library's own ids of ``text``."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word, a run of letters with or without a space before it."""
        if self.drops_space:
            words = [word.lstrip(" ").lower() for word in words]
        space = self.letters[ord(" ")]
        spelled = [
            word.replace(" ", space) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            for word in words
        ]
        ids = np.array(self.word_tokenizer.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)[0].ids, dtype="<u4")
        # The tokens of a word are together as long as the word.
        ends = 4 * np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([*map(len, spelled)])) + 4
        joined, ends = ids.tobytes(), ends.tolist()
        return (joined[start:end] for start, end in zip([0, *ends], ends))

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; equal to ``encode_whole`` for every text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as from ``encode``; the new pieces of many texts are encoded together."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= _TEXT_AT_ONCE:
                yield from self._encode_block(held)
                held, size = [], 0
        yield from self._encode_block(held)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        whole = [bool(self.specials and self.specials.search(text)) for text in texts]
        cut = [[] if special else _PIECES.findall(text) for text, special in zip(texts, whole)]
        pieces = [*chain.from_iterable(cut)]
        found = [*map(self.memo.get, pieces)]
        gaps = [i for i, ids in enumerate(found) if ids is None]
        new = self._encode_new({pieces[i] for i in gaps})
        for i in gaps:
            found[i] = new[pieces[i]]
        rest = iter(found)
        for text, special, own in zip(texts, whole, cut):
            yield self.encode_whole(text) if special else b"".join(islice(rest, len(own)))

    def _encode_new(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces that are not in the memo, which learns them unless they are very long."""
        new = {piece: self.older[piece] for piece in pieces & self.older.keys()}
        words = [piece for piece in pieces if piece not in new and _WORD.fullmatch(piece)]
        if words:
            new.update(zip(words, self.encode_words(words)))
        new.update((piece, self.encode_whole(piece)) for piece in pieces - new.keys())
        if len(self.memo) >= self.limit // 2:
            self.memo, self.older = {}, self.memo
        self.memo.update((piece, ids) for piece, ids in new.items() if len(piece) <= 64)
        return new


_ENCODERS: dict[tuple[int, bool, int], TextEncoder] = {}


def shared_encoder(definition: str, plain_specials: bool = False, limit: int = HELD_PIECES) -> TextEncoder:
    """This process's encoder for a tokenizer, kept between tasks with its memo."""
    key = hash(definition), plain_specials, limit
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition, limit, plain_specials)
    return _ENCODERS[key]
