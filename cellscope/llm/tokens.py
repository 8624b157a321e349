"""Token ids of texts, from a vocabulary file of the ``tokenizers`` library.

The library spends most of its time on merging the same words again.  Byte-level
vocabularies split a text at white space before they merge, so each word's ids
are asked for once and kept.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa

#: Words whose ids are kept; then the store starts anew.
KEPT_WORDS = 1_000_000
#: New words that the library gets as one text.
JOINED_WORDS = 500
#: Texts that are encoded together, so that new words come together.
TEXTS_AT_ONCE = 200


class WordCache(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``path`` names a byte-level vocabulary without an added prefix space.
    The items map each word, with the line feed before it if there is one, to
    the ids that it has after another word; or to None if white space around a
    space can make one token of two words' ends.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        names = map(self.library.id_to_token, range(self.library.get_vocab_size()))
        # Byte-level vocabularies write a space and a line feed as these characters.
        self.begins = np.array([(name or "")[:1] in ("Ġ", "Ċ") for name in names])

    def plain(self, texts: list[str]) -> list[bytes]:
        """Ids by the library alone."""
        return [array("I", x.ids).tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Add words that the cache lacks."""
        if len(self) > KEPT_WORDS:
            self.clear()
        new = []
        for word in words.difference(self):
            bare = word.removeprefix("\n")
            if bare and not bare[0].isspace() and not bare[-1].isspace():
                new.append(word)
            else:
                self[word] = None
        # In a row, each word starts at the next token with a space or line feed.
        runs = [new[k:k + JOINED_WORDS] for k in range(0, len(new), JOINED_WORDS)]
        units = [[word if word[0] == "\n" else " " + word for word in run] for run in runs]
        for run, unit, ids in zip(runs, units, self.plain(["".join(u) for u in units])):
            ends = [*np.flatnonzero(self.begins[np.frombuffer(ids, "<u4")]) * 4, len(ids)]
            if len(ends) == len(run) + 1:
                self.update(zip(run, (ids[a:b] for a, b in zip(ends, ends[1:]))))
            else:
                self.update(zip(run, self.plain(unit)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        firsts = [words.pop(0) for words in split]
        self.learn(set().union(*split))
        out = self.plain(firsts)
        for k, (first, words) in enumerate(zip(firsts, split)):
            try:
                if words and (not first or first[0].isspace() or first[-1].isspace()):
                    raise TypeError
                out[k] += b"".join(map(self.__getitem__, words))
            except TypeError:  # a word without ids of its own
                out[k] = self.plain([texts[k]])[0]
        return out


_caches: dict[str, WordCache] = {}


def cache_of(path: str) -> WordCache:
    """The process's store for a vocabulary file; a task reuses what earlier
    tasks of the same worker have learnt."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]


def encode_column(column: pa.Array, path: str):
    """Ids of each text of an Arrow column, one after the other; null: none."""
    cache = cache_of(path)
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield from cache.encode([t or "" for t in column[start:start + TEXTS_AT_ONCE].to_pylist()])


def default_vocabulary() -> str:
    """The byte-level vocabulary of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
