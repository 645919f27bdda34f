"""Token ids of whole texts, by the ``tokenizers`` library.

Natural text repeats its words, and a byte-level tokenizer never joins bytes
across the start of a " word". So texts are cut before each single space that
precedes a visible character, and Arrow numbers the distinct pieces of a few
megabytes of text. Each word among them that is new to the process is encoded,
many in one call, and the texts' ids are put together by number. The result
equals encoding each text in one call; it takes a fraction of the time.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of distinct words kept per process before those not in use are dropped.
CACHE_CHARS = 8_000_000
#: Characters of text that are cut and put together at once.
TOGETHER_CHARS = 8_000_000
#: Words in one string that goes to the library.
STRING_WORDS = 256
#: What stands in cut texts for: the start of a piece without a space before it, a cut inside a piece, a space that belongs to the piece before it.
_START, _INNER, _SPACE = "\0", "\1", "\2"
_LOOSE_SPACE = re.compile(r" (?!\S)")
#: Letters that every version of Unicode since 5 knows as such.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁぁ-ゖァ-ヺ一-龥가-힣]+"
_VISIBLE = r"[^\x00-\x02\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_open: dict[str, "Encoder"] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts with one byte-level BPE file, as the library does; so special tokens written out in a text become their own ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(self.vocabulary.values()) < 1 << 16 else "<u4")
        self.line_feed = self.vocabulary.get("Ċ")  # U+010A stands for it in byte-level vocabularies
        self.words, self.apart = _word_tokenizer(path, self.tokenizer, self.vocabulary)
        self.forget()

    def forget(self) -> None:
        """Start without known words."""
        self.known: dict[str, int] = {}  # words by their place in ``packed``, which holds their ids
        self.packed = pa.array([], pa.large_binary())
        self.size = 0

    def ids(self, text: str) -> bytes:
        """The ids of a text as packed integers of ``self.dtype``."""
        return next(self.each([text]))

    def each(self, texts: list[str]):
        """The ids of each text in turn, packed like those of ``ids``."""
        lo = size = 0
        for hi, text in enumerate(texts, 1):
            size += len(text)
            if size >= TOGETHER_CHARS or hi == len(texts):
                yield from self._together(texts[lo:hi])
                lo, size = hi, 0
        # Arrow keeps the memory of cut texts, which later tasks of this process would have to do without
        pa.default_memory_pool().release_unused()

    def _together(self, texts: list[str]):
        marks = (_START, _INNER, _SPACE, *self.added)
        whole = [any(m in text for m in marks) for text in texts]  # these go to the library as they are
        cut = pc.split_pattern(pa.array([_START + ("" if w else _LOOSE_SPACE.sub(_SPACE, t)) for t, w in zip(texts, whole, strict=True)]), " ")
        pieces = cut.values.dictionary_encode()
        found = _join(cut, self._pieces(pieces.dictionary).take(pieces.indices))
        for text, w, ids in zip(texts, whole, found, strict=True):
            yield self._packed(self.tokenizer.encode(text, add_special_tokens=False)).tobytes() if w else ids.as_py()

    def _packed(self, encoding) -> np.ndarray:
        return np.array(encoding.ids, self.dtype)

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces, put together from those of their words."""
        cut = pc.split_pattern(_cut_inside(pieces), _INNER)
        words = cut.values.dictionary_encode()
        at = self._places(words.dictionary)
        return _join(cut, self.packed.take(pa.array(at).take(words.indices)))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of distinct words stand in ``packed``, once those of new words are added."""
        spelt = _strings(words)
        at = np.array([self.known.get(w, -1) for w in spelt], np.int64)
        new = np.flatnonzero(at < 0)
        if not len(new):
            return at
        added = sum(len(spelt[k]) for k in new.tolist())
        if self.size + added > CACHE_CHARS:
            used = np.flatnonzero(at >= 0)
            self.packed = self.packed.take(pa.array(at[used]))
            at[used] = np.arange(len(used))
            self.known = {spelt[k]: n for n, k in enumerate(used.tolist())}
            self.size = sum(map(len, self.known))
        self.size += added
        for some, ids in self._encode(words, new):
            first = len(self.packed)
            at[some] = np.arange(first, first + len(some))
            self.known.update(zip([spelt[k] for k in some.tolist()], range(first, first + len(some)), strict=True))
            self.packed = pa.concat_arrays([self.packed, ids])
        return at

    def _encode(self, words: pa.Array, new: np.ndarray):
        """The ids of the words at ``new``: first those of letters, then other visible ones, then the rest."""
        some = lambda at: words.take(pa.array(at))
        consists = lambda at, of: pc.match_substring_regex(some(at), f"^\\x00?{of}$").to_numpy(zero_copy_only=False)
        if self.words:
            letters = consists(new, _LETTERS)
            yield new[letters], self._joined(some(new[letters]), self.words, chr(self.apart), self.vocabulary[chr(256 + self.apart)])
            new = new[~letters]
        visible = consists(new, _VISIBLE)
        # a line feed before a visible word is always one id
        yield new[visible], self._joined(some(new[visible]), self.tokenizer, "\n", self.line_feed)
        yield new[~visible], self._joined(some(new[~visible]), self.tokenizer, "", None)

    def _joined(self, words: pa.Array, tokenizer, between: str, mark: int | None) -> pa.Array:
        """Encode many words in one string and part its ids at ``mark``, the id of what stands between them; without a mark, one by one."""
        spelt, ids, sizes = _spelt(words), [], []
        for lo in range(0, len(spelt), STRING_WORDS):
            some = spelt[lo:lo + STRING_WORDS]
            if mark is not None:
                found = self._packed(tokenizer.encode_batch_fast([between.join(some)], add_special_tokens=False)[0])
                ends = np.flatnonzero(found == mark)
                if len(ends) == len(some) - 1:
                    ids.append(np.delete(found, ends))
                    sizes.append(np.diff(ends, prepend=-1, append=len(found)) - 1)
                    continue
            apart = [self._packed(e) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids += apart
            sizes.append([len(a) for a in apart])
        ends = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64) * self.dtype.itemsize
        flat = np.concatenate([np.zeros(0, self.dtype), *ids])
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(flat)])


def _join(lists: pa.ListArray, values: pa.Array) -> pa.Array:
    """Join the values that take the place of each list's own."""
    return pc.binary_join(pa.LargeListArray.from_arrays(lists.offsets.cast(pa.int64()), values), pa.scalar(b"", values.type))


def _cut_inside(pieces: pa.Array) -> pa.Array:
    """Mark in pieces where no id can reach across: around a single line feed, and between letters and a last sign."""
    pieces = pc.replace_substring_regex(pieces, f"^(\\x00?{_VISIBLE})\n({_VISIBLE})$", "\\1\1\0\n\1\0\\2")
    return pc.replace_substring_regex(pieces, f"(^\\x00?|\\x01\\x00)({_LETTERS})([.,;:!?])(\\x01|$)", "\\1\\2\1\0\\3\\4")


def _spelt(words: pa.Array) -> list[str]:
    """Words as they stand in their texts."""
    spaced = pc.binary_join_element_wise("", words, " ")
    return _strings(pc.replace_substring(pc.replace_substring(spaced, " " + _START, ""), _SPACE, " "))


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()  # many times as fast as to_pylist


def _word_tokenizer(path: str, tokenizer, vocabulary: dict[str, int]):
    """The same model without the search for word boundaries, and a byte that it never joins to another.

    That search leaves a word of letters whole, with the space before it, and
    takes half of the time. (None, 0) if the file asks for more than that.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, search = spec["model"], spec["pre_tokenizer"] or {}
    usual = search.get("type") == "ByteLevel" and search.get("use_regex", True) and not search.get("add_prefix_space")
    special = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if not usual or spec["normalizer"] or spec["post_processor"] or model["type"] != "BPE" or any(model.get(k) for k in special):
        return None, 0
    for byte in range(1, 9):  # in byte-level vocabularies U+0100 and what follows stand for the first bytes
        if [t for t in vocabulary if chr(256 + byte) in t] == [chr(256 + byte)]:
            words = Tokenizer(tokenizer.model)
            words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            return words, byte
    return None, 0


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if path not in _open:
        _open[path] = Encoder(path)
    return _open[path]


def forget_words() -> None:
    """Drop the words that earlier tasks have left in this process, before other work that needs the memory."""
    for enc in _open.values():
        if enc.size:
            enc.forget()
            pa.default_memory_pool().release_unused()
