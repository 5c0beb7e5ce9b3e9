"""Token counts and token ids, computed once per distinct pre-token.

Subword tokenizers treat each pre-token (about a word) on its own, and a
corpus repeats its words. So a task keeps what it has learnt about a pre-token
and looks it up for every further document. What is kept is bounded, which changes
speed but no result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from riffhouse.llm.batches import map_texts

#: Pre-tokens whose counts a task keeps.
KEPT = 700_000


def _short(known: dict) -> dict:
    """What to keep when full: short strings, which recur most, if they are few."""
    kept = {s: value for s, value in known.items() if len(s) < 8}
    return kept if len(kept) < KEPT // 2 else {s: known[s] for s in ("", " ") if s in known}


class PieceCounts:
    """Number of sentencepiece pieces by pre-token.

    A pre-token is a run of blanks with the characters after it. Splitting
    there is exact for models whose pieces hold the blank mark only in front,
    which is checked. The model puts one blank before every text, so a
    pre-token is encoded without its first blank.
    """

    MARK = "▁"

    def __init__(self, model: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        if any(self.MARK in self.model.id_to_piece(i).lstrip(self.MARK) for i in range(self.model.vocab_size())):
            raise ValueError(f"{model} has pieces that go across blanks; its texts can't be split into pre-tokens")
        self.known = {"": 0, " ": 1}  # a blank at the end of a text is a piece

    def learn(self, pretokens: list[str]) -> None:
        self.known.update(zip(pretokens, map(len, self.model.encode([p[1:] for p in pretokens], num_threads=1)), strict=True))

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.known) > KEPT:
            self.known = _short(self.known)
        plain = " " + text.replace(self.MARK, " ")
        if "  " in plain or plain[-1] == " ":
            often = Counter(re.findall(r" +[^ ]*", plain))
        else:
            often = Counter(f" {w}" for w in plain[1:].split(" "))
        self.learn([p for p in often if p not in self.known])
        return sum(n * self.known[p] for p, n in often.items())


class WordIds:
    """Token ids by word.

    For byte-pair tokenizers that mark word ends, drop white space and never
    join characters across it. A batch of texts is split and its distinct
    strings are numbered in Arrow; only these are looked up. A word of letters
    with ASCII punctuation behind it is put together from both parts.
    """

    TAIL = ".,;:!?*$%&#()="

    def __init__(self, path: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.normalizer = self.tokenizer.normalizer
        self.parts: dict[str, bytes] = {}

    def _tokenize(self, strings: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> None:
        """All words in one call, told apart by their word ends."""
        joined = " ".join(words)
        if is_normalized("NFC", joined) and joined == joined.lower():  # nothing to normalise, which saves much of the time
            self.tokenizer.normalizer = tokenizers.normalizers.Sequence([])
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        self.tokenizer.normalizer = self.normalizer
        ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(ends) == len(words):
            joined = ids.tobytes()
            self.parts.update(zip(words, (joined[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        else:  # lower case or composition has split a word
            self.parts.update(zip(words, self._tokenize(words), strict=True))

    def _look_up(self, strings: list[str]) -> list[bytes]:
        """The ids of each distinct word or other string."""
        new = [s for s in strings if s not in self.parts]
        words = sorted(filter(str.isalpha, new))
        for some in ([w for w in words if w == w.lower()], [w for w in words if w != w.lower()]):
            if some:
                self._learn_words(some)
        if others := [s for s in new if not s.isalpha()]:
            self.parts.update(zip(others, self._tokenize(others), strict=True))
        found = list(map(self.parts.__getitem__, strings))
        # What this batch has used is kept for the next one.
        self.parts = dict(zip(strings, found, strict=True))
        return found

    def _split(self, strings: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Distinct strings in two parts, the punctuation behind a word being the
        second: the parts, and two part numbers for each string."""
        cores = pc.utf8_rtrim(strings, self.TAIL)
        word = pc.utf8_is_alpha(cores)
        cores = pc.if_else(word, cores, strings)
        # ASCII words are the same in either case; other scripts have rules of their own.
        cores = pc.if_else(pc.and_(word, pc.string_is_ascii(cores)), pc.ascii_lower(cores), cores)
        sizes = pc.subtract(pc.utf8_length(strings), pc.utf8_length(cores)).to_numpy()
        behind = np.flatnonzero(sizes)
        tails = [s[-n:] for s, n in zip(strings.take(pa.array(behind)).to_pylist(), sizes[behind].tolist(), strict=True)]
        parts = pa.concat_arrays([cores, pa.array(["", *tails], pa.string())]).dictionary_encode()
        numbers = parts.indices.to_numpy()
        second = np.full(len(strings), numbers[len(strings)], np.int32)
        second[behind] = numbers[len(strings) + 1 :]
        return parts.dictionary, np.stack((numbers[: len(strings)], second), axis=1)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        strings = split.flatten().dictionary_encode()
        parts, numbers = self._split(strings.dictionary)
        found = self._look_up(parts.to_pylist())
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        which = strings.indices.to_numpy()
        for start, end in pairwise(split.offsets.to_pylist()):
            pieces = numbers[which[start:end]].ravel()
            pieces = pieces[sizes[pieces] > 0]
            count = sizes[pieces]
            ends = np.cumsum(count, dtype=np.int32)
            # Every place in the text, counted from the start of its part's ids.
            yield ids[np.repeat(starts[pieces] - ends + count, count) + np.arange(count.sum(), dtype=np.int32)]


@cache
def piece_counts(model: str) -> PieceCounts:
    return PieceCounts(model)


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` without text, plus n_bytes (UTF-8) and n_tokens.

    ``model`` is the path of a sentencepiece model that every machine has.
    NULL texts are empty and have no tokens; no begin or end token is counted.
    """

    def run(texts: list[str]) -> list[tuple]:
        counts = piece_counts(model)
        return [(len(t.encode("utf-8", "surrogatepass")), counts.count(t)) for t in texts]

    return map_texts(docs, "text", "n_bytes long, n_tokens long", run)
