"""Token ids of texts, by encoding each piece between white space once per Python worker.

A byte-pair tokenizer that splits at white space never merges across it, so a
text may be cut before any white space that follows other characters: the
tokens of the pieces are the tokens of the text. Words repeat, so most pieces
are already known.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

#: What the tokenizers and Unicode call white space, beyond ASCII and in all.
WIDE_SPACE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = r"\t-\r " + WIDE_SPACE
WITH_SPACE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_WIDE = re.compile(f"[{WIDE_SPACE}]")
#: Pieces kept per worker, and the longest piece that is kept.
MAX_PIECES, MAX_PIECE_CHARS = 400_000, 64
#: New pieces are encoded in batches of about this many characters.
BATCH_CHARS = 50_000

_LOADED: dict[str, "PieceEncoder"] = {}


class PieceEncoder:
    """Encodes lists of pieces; ``as_counts`` keeps token counts instead of ids."""

    def __init__(self, tokenizer, as_counts: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.as_counts, self.known = tokenizer, as_counts, {}

    def _encode(self, pieces: list[str]) -> list:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [len(x) for x in found] if self.as_counts else [np.array(x.ids, "<u4").tobytes() for x in found]

    def values(self, texts: Iterable[list[str]]) -> list[list]:
        """Per text, its pieces' token counts or ids (little-endian 32-bit numbers)."""
        texts = list(texts)
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        known = self.known
        new = list(set().union(*texts).difference(known))
        at = 0
        while at < len(new):
            end, size = at, 0
            while end < len(new) and size < BATCH_CHARS:
                size += len(new[end])
                end += 1
            known.update(zip(new[at:end], self._encode(new[at:end])))
            at = end
        out = [list(map(known.__getitem__, pieces)) for pieces in texts]
        for p in new:
            if len(p) > MAX_PIECE_CHARS:
                del known[p]
        return out


def worker_encoder(source: str, load: Callable[[str], PieceEncoder]) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file's content, kept between tasks."""
    key = f"{hashlib.md5(source.encode()).hexdigest()}-{load.__module__}"
    if key not in _LOADED:
        _LOADED[key] = load(source)
    return _LOADED[key]


#: Which bytes of UTF-8 text are white space, and which ASCII letters.
_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = np.isin(_BYTES, [*range(9, 14), 32])
_IS_LETTER = np.isin(_BYTES | 32, range(97, 123)) & (_BYTES < 128)

#: A word of Latin letters, with at most a space before and a few punctuation marks after it.
_PLAIN = re.compile("( ?[a-zA-ZÀ-ÖØ-öø-įı-ž]+)([!-/:-@[-`{-~]{0,3})")
_PROBES = ["Word", "word.", "Äpfel,", "élève", "straße", "ŠKODA", "Thereandbackagain."]


class WordEncoder(PieceEncoder):
    """For byte-level tokenizers that encode runs of letters as words, in lower case or as they are.

    Where white space yields no token, pieces must come without it. Most new
    pieces are a plain word, and the tokenizer's model encodes them together,
    past the steps that find words in a text. Whether the tokenizer is of that
    kind is tried on a few words first; if not, everything takes the full way.
    """

    def __init__(self, tokenizer, lower: bool):
        super().__init__(tokenizer)
        self._lower = lower
        from geocluster.llm.byte_bpe import byte_characters
        from tokenizers import Tokenizer, pre_tokenizers

        self._characters = np.array([ord(c) for c in byte_characters()], "<u4")
        self._characters[ord("\n")] = ord("\n")
        self._words_only = Tokenizer(tokenizer.model)
        self._words_only.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        vocab = tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        self._lengths[[*vocab.values()]] = [len(token.removesuffix(suffix)) for token in vocab]
        # Words end before these marks, which no added token contains.
        self._added = {c for token in tokenizer.get_added_tokens_decoder().values() for c in token.content}
        marks = [c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in self._added]
        self._marks = {"": b""} | dict(zip(marks, super()._encode(marks)))
        self._is_mark = np.isin(_BYTES, [ord(c) for c in marks])
        probes = _PROBES + ["Word" + c for c in marks]
        if not lower:
            probes += [" " + p for p in probes]
        self._direct = self._plain([_PLAIN.fullmatch(p) for p in probes]) == super()._encode(probes)

    def _plain(self, matches: list[re.Match]) -> list[bytes]:
        """The ids of plain words, encoded together; the tokens' lengths tell where each word ends."""
        text = "\n".join([m[1] for m in matches])
        codes = np.frombuffer(f"{text.lower() if self._lower else text}\n".encode(), np.uint8)
        text = self._characters[codes].tobytes().decode("utf-32-le")
        ids = np.array(self._words_only.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(codes == ord("\n"))
        stops = (4 * np.searchsorted(np.cumsum(self._lengths[ids]), ends - np.arange(len(ends)), "right")).tolist()
        data = ids.tobytes()
        return [data[a:b] + self._marks[m[2]] for a, b, m in zip([0, *stops], stops, matches)]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        if not self._direct:
            return super()._encode(pieces)
        found = [_PLAIN.fullmatch(p) for p in pieces]
        new = [m for m in {match[2] for match in found if match}.difference(self._marks) if self._added.isdisjoint(m)]
        self._marks.update(zip(new, super()._encode(new)))
        found = [match if match and match[2] in self._marks else None for match in found]
        plain = iter(self._plain([match for match in found if match]))
        rest = iter(super()._encode([p for p, match in zip(pieces, found) if not match]))
        return [next(plain if match else rest) for match in found]

    def text_ids(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end. White space must yield no token.

        The words are found and compared as arrays of bytes, so only the
        different ones become Python objects. A word counts as the same in upper
        and lower case, and whatever punctuation follows it, when the tokenizer
        treats it so.
        """
        data = [(t if t.isascii() else _WIDE.sub(" ", t)).encode() for t in texts]
        ends = np.cumsum([len(t) + 1 for t in data])
        codes = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
        space = _IS_SPACE[codes]
        begins = ~space
        begins[1:] &= space[:-1]
        if self._direct:
            begins[1:] |= self._is_mark[codes[1:]] & _IS_LETTER[codes[:-1]]
        words_before = np.searchsorted(np.flatnonzero(begins), ends)
        codes, begins = codes[~space], np.flatnonzero(begins[~space])
        edges = np.append(begins, len(codes)).astype(np.int32)
        if self._direct and self._lower and len(codes):
            only_letters = np.logical_and.reduceat(_IS_LETTER[codes], begins)
            codes |= np.repeat(only_letters.astype(np.uint8) << 5, np.diff(edges))
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(edges), pa.py_buffer(codes)).dictionary_encode()
        found = self.values([words.dictionary.to_numpy(zero_copy_only=False).tolist()])[0]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        n, first = sizes[word], (np.cumsum(sizes) - sizes)[word]
        stops = np.concatenate(([0], np.cumsum(n)))
        return ids[np.repeat(first - stops[:-1], n) + np.arange(stops[-1])], stops[words_before]
