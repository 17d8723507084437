"""Token ids of whole texts, through the distinct words of many texts.

A tokenizer that drops white space gives a text the ids of its
space-separated pieces one after the other, and most pieces are a word with
some punctuation behind it.  Text repeats its words, so each is encoded once
for a slice of texts, and the texts are put together from them.  This is several
times faster than encoding every text afresh and gives the same ids.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers
_NOTHING = pa.scalar(b"", pa.large_binary())
#: White space to Arrow, but not to tokenizers.
_SEPARATORS = "[\x1c-\x1f]"
#: Words of letters that have one lower-case form and are never decomposed.
_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]*[A-Za-z]$"


def default_tokenizer() -> str:
    """The tokenizer file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_definition(path: str | None) -> str:
    """The tokenizer's JSON, read once on the driver and sent to the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def _word_merges(definition: str):
    """The tokenizer's merges in a form that takes many words at once, for words
    that end in a letter a-z; None if there is no such form.

    A word's end is written as a capital there: ``hellOworlD``.
    """
    import tiktoken

    model = json.loads(definition)["model"]
    suffix = model.get("end_of_word_suffix")
    if not suffix:
        return None
    merges = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merges != sorted(merges):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    # Byte-level vocabularies write each byte as one visible character.
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {}
    for token, i in model["vocab"].items():
        letters = token.removesuffix(suffix)
        if not all(c in byte_of and (c > "\x7f" or c in string.ascii_lowercase) for c in letters):
            continue
        if letters == token:
            ranks[bytes(byte_of[c] for c in letters)] = i
        elif letters[-1:].isascii() and letters:
            ranks[bytes(byte_of[c] for c in letters[:-1] + letters[-1].upper())] = i
    # The remaining single bytes never occur in such words.
    ranks |= {bytes([b]): len(model["vocab"]) + b for b in range(256) if bytes([b]) not in ranks}
    return tiktoken.Encoding("words", pat_str="[^A-Z]*[A-Z]", mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Encodes whole texts; the result equals that of the tokenizer's own
    ``encode(text, add_special_tokens=False)``.

    On construction a few probes show whether the tokenizer lets texts be
    encoded by piece and pieces by word; if not, each text is encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = _word_merges(definition)
        if self.words:
            suffix = self.tokenizer.model.end_of_word_suffix
            size = self.tokenizer.get_vocab_size()
            self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(size)])
        probes = pa.array(["One  two,\nthree's 4 WORDS...", "Über naïveté, Слово? año!"])
        whole = [self.whole(p) for p in probes.to_pylist()]
        self.by_piece = True
        if self._by_piece(probes) != whole:
            self.words = None
            self.by_piece = self._by_piece(probes) == whole

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _each_whole(self, texts: pa.Array) -> pa.Array:
        encoded = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([_packed(e.ids) for e in encoded], pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Packed ids of lower-case words that end in a letter a-z."""
        ends = pc.utf8_upper(pc.utf8_slice_codeunits(words, -1))
        marked = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, -1), ends, "")
        ids = self.words.encode_to_numpy("".join(marked.to_pylist()), disallowed_special=()).astype("<u4")
        offsets = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1]) * ID_BYTES
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """A word and then punctuation is a word and a mark to the tokenizer; any
        other piece is encoded whole."""
        if not self.words:
            return self._each_whole(pieces)
        stems = pc.ascii_rtrim(pieces, string.punctuation)
        simple = pc.match_substring_regex(stems, _WORD)
        words = pc.utf8_lower(stems.filter(simple)).dictionary_encode()
        marks = pc.utf8_ltrim(pieces.filter(simple), string.ascii_letters + _ACCENTED).dictionary_encode()
        ids = pc.binary_join_element_wise(
            self._encode_words(words.dictionary).take(words.indices), self._each_whole(marks.dictionary).take(marks.indices), _NOTHING
        )
        others = self._each_whole(pieces.filter(pc.invert(simple)))
        first = simple.to_numpy(zero_copy_only=False)
        place = np.where(first, np.cumsum(first) - 1, len(ids) + np.cumsum(~first) - 1)
        return pa.concat_arrays([ids, others]).take(pa.array(place))

    def _by_piece(self, texts: pa.Array) -> list[bytes]:
        split = pc.utf8_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), ids), _NOTHING).to_pylist()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; none for a null or empty text."""
        texts = pc.fill_null(texts, "")
        if not self.by_piece:
            return [self.whole(t) for t in texts.to_pylist()]
        packed = self._by_piece(texts)
        for i in np.flatnonzero(pc.match_substring_regex(texts, _SEPARATORS)):
            packed[i] = self.whole(texts[i].as_py())
        return packed


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TextEncoder(definition)
