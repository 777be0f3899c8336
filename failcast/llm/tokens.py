"""Token ids of whole texts, with each distinct word encoded once per Python worker.

The byte-level and word-level tokenizers used here first split a text into
pieces and never merge across two pieces.  A single space between two other
characters always ends a piece, so the ids of a text are those of its words in
a row, and most words of a corpus repeat.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word's trailing punctuation is a piece of its own; the apostrophe may start a contraction.
TRAILING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# A letter and what closes its word, without the characters of special tokens.  In small letters İ ends with a dot of its own.
CLOSING = r"([^\PLİ])([!-&(-/:;=?@\[-`{}~]+)( |$)"
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
LAST_LATIN = "ɏ"

# The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable bytes for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


BYTE_OF = _byte_characters()


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids of pieces of text.  ``space`` is what a word keeps
    of the space before it: ``" "`` if the tokenizer attaches it to the word,
    ``""`` if it drops white space.  ``lower`` says that the tokenizer ignores case.
    ``most`` bounds the words remembered; a memory is emptied when it is full, which
    costs time and changes no id.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], space: str, lower: bool = False,
                 most: int = 400_000):
        self.encode, self.space, self.lower, self.most = encode, space, lower, most
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        for memory in (self.words, self.pieces):
            if len(memory) > self.most:
                memory.clear()
        if not self.space:
            return self._gather(texts)
        once: dict[str, bytes] = {}
        split = self._keep_white_space(texts, [text.split(" ") for text in texts])
        new = {w for words in split for w in words[1:] if w not in self.words}
        self._learn(new, {words[0] for words in split}, once)
        known, pieces = self.words, self.pieces
        if not once:
            return [pieces[words[0]] + b"".join([known[w] for w in words[1:]]) for words in split]
        return [pieces[words[0]] + b"".join([once[w] if w in once else known[w] for w in words[1:]])
                for words in split]

    def _gather(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose white space is dropped: all words alike, looked up by number.

        Lower case and a space before closing punctuation change no id here, and leave
        fewer distinct words.
        """
        text = pa.array(texts, pa.large_string())
        if self.lower:  # special tokens keep their case
            text = pc.if_else(pc.match_substring(text, "<|"), text, pc.ascii_lower(text))
        split = pc.split_pattern(pc.replace_substring_regex(text, CLOSING, r"\1 \2\3"), " ")
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.words]
        self.words.update(zip(new, self.encode(new)))
        data = [self.words[w] for w in distinct]
        sizes = np.array([len(x) // 4 for x in data], np.int64)
        starts = np.cumsum(sizes) - sizes
        index = words.indices.to_numpy()
        counts = sizes[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(starts[index] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(data), np.uint32)[places]
        at = ends[split.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in zip(at, at[1:])]

    def _keep_white_space(self, texts: list[str], split: list[list[str]]) -> list[list[str]]:
        """Split again, at lone spaces only, the texts where other white space meets a space."""
        unknown = {w for words in split for w in words if w not in self.words}
        odd = {w for w in unknown if self._touches_space(w)}
        if not odd:
            return split
        return [words if odd.isdisjoint(words) else LONE_SPACE.split(text)
                for text, words in zip(texts, split)]

    @staticmethod
    def _touches_space(word: str) -> bool:
        return not word or word[0].isspace() or word[-1].isspace()

    def _learn(self, words: set[str], first: set[str], once: dict[str, bytes]) -> None:
        parts = {}
        for w in words:
            core = w.rstrip(TRAILING)
            if len(core) < len(w) and core.isalpha() and core[-1] <= LAST_LATIN:
                parts[w] = (self.space + core, w[len(core):])
            else:
                parts[w] = (self.space + w,)
        new = [p for p in {*first, *(p for x in parts.values() for p in x)} if p not in self.pieces]
        self.pieces.update(zip(new, self.encode(new)))
        for w, x in parts.items():
            # White space at the end of a text is split differently from the same within it.
            known = once if self._touches_space(w) else self.words
            known[w] = b"".join([self.pieces[p] for p in x])


@functools.lru_cache(maxsize=2)
def library_encoder(definition: str, space: str) -> WordEncoder:
    """An encoder for a ``tokenizers`` definition (the JSON text of its file)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    parsed = json.loads(definition)
    suffix = parsed["model"].get("end_of_word_suffix")
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        last[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True

    def one_by_one(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def joined(words: list[str]) -> list[bytes]:
        """Words encoded as one text, which takes half the time; the ids tell where each word ends."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(last[ids]) + 1
        if len(ends) != len(words):  # lower case can split a word in two
            return one_by_one(words)
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def encode(pieces: list[str]) -> list[bytes]:
        words = [p for p in pieces if suffix and p.isalpha()]
        found = {}
        for some, way in ((words, joined), ([p for p in pieces if not (suffix and p.isalpha())], one_by_one)):
            for lo in range(0, len(some), 1000):
                found.update(zip(some[lo:lo + 1000], way(some[lo:lo + 1000])))
        return [found[p] for p in pieces]

    normal = parsed["normalizer"] or {}
    return WordEncoder(encode, space, "Lowercase" in {x["type"] for x in normal.get("normalizers", [normal]) if x})


@functools.lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """An encoder for a ``tokenizers`` definition of the byte-level BPE kind, on ``tiktoken``.

    Gives the ids that the ``tokenizers`` library gives, special tokens in the text
    included, several times faster.  It merges by id, so the ids must follow the order
    of the merges; other definitions are refused.
    """
    import tiktoken

    parsed = json.loads(definition)
    vocabulary, steps = parsed["model"]["vocab"], parsed["model"]["merges"]
    merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in steps]
    if (parsed["normalizer"], parsed["pre_tokenizer"]["type"], merged) != (None, "ByteLevel", sorted(merged)):
        raise ValueError("the tokenizer is not a byte-level BPE with ids in the order of its merges")
    special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
    ranks = {bytes(BYTE_OF[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [encoding.encode_to_numpy(text, allowed_special="all").tobytes() for text in texts]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
