"""Token ids of texts, with a memory for words seen before."""

from __future__ import annotations

from functools import cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

WORDS_KEPT = 800_000


class WordEncoder:
    """Encodes texts with a byte-level BPE whose tokens never reach across a space.

    Every word with the space before it has tokens of its own, so a text's ids
    are those of its words, which mostly have been met already.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocab.values()) + 1, bool)
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.opens[[i for t, i in vocab.items() if t.startswith(space)]] = True
        self.known: dict[str, bytes] = {}
        self.firsts: dict[str, bytes] = {}
        self.mark = {m: self.whole(m).tobytes() for m in ",."}

    def whole(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            bare = word[:-1]
            if word[-1] in self.mark and bare in self.known and bare[-1].isalpha():
                self.known[word] = self.known[bare] + self.mark[word[-1]]
            else:
                rest.append(word)
        if not rest:
            return
        words = rest
        ids = self.whole(" " + " ".join(words))
        starts = np.flatnonzero(self.opens[ids])
        data, ends = ids.tobytes(), np.append(starts[1:], len(ids))
        for word, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist(), strict=True):
            self.known[word] = data[a:b]

    def joined(self, word: str) -> bool:
        """Whether a word's tokens can depend on what surrounds it: white space at its
        ends runs together with a space beside it, a special token cuts through words."""
        return not word or word[0].isspace() or word[-1].isspace() or any(t in word for t in self.special)

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        if first not in self.firsts:
            if self.joined(first):
                return self.whole(text)
            if len(self.firsts) > WORDS_KEPT:
                self.firsts.clear()
            self.firsts[first] = self.whole(first).tobytes()
        new = set(words).difference(self.known)
        if new:
            if any(map(self.joined, new)):
                return self.whole(text)
            if len(self.known) > WORDS_KEPT:
                for word in list(islice(self.known, WORDS_KEPT // 2)):
                    del self.known[word]
                new = set(words).difference(self.known)
            self.learn(list(new))
        ids = [self.firsts[first], *map(self.known.__getitem__, words)]
        return np.frombuffer(b"".join(ids), np.uint32)


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)
