"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words, by the word's UTF-8 bytes.

    For tokenizers that drop white space, so that a text's ids are those of its words in turn.
    Other tokenizers get whole texts. New words are encoded many at a time: words of letters side
    by side, if their last tokens can be told, others with a special token between them. Once
    `most` words are known the table starts again.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        same = self._ids("a b, C") == self._ids("a") + self._ids("b") + self._ids(",") + self._ids("C")
        special = self.tokenizer.get_added_tokens_decoder()
        self.gap, self.gap_text = next(((i, t.content) for i, t in special.items() if t.special), (None, ""))
        self.by_word = same and self.gap is not None
        made = json.loads(self.tokenizer.to_str())
        rules, suffix = made.get("normalizer") or {}, made["model"].get("end_of_word_suffix")
        self.folds = any(rule.get("type") == "Lowercase" for rule in [rules, *rules.get("normalizers", [])])
        # Tokens that can only stand at the end of a run of letters.
        last = [i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]
        self.ends = np.zeros(max(last, default=-1) + 1, bool)
        self.ends[last] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        """A word with a full stop or comma after a letter is that word's ids and the mark's."""
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = np.array(self._ids(word.decode("utf-8", "replace")), "<u4").tobytes()
        self[word] = ids
        return ids

    def _learn(self, words: list[bytes]) -> None:
        stems = {w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalpha() else w for w in words}
        new = [w for w in stems if w not in self and b"<|" not in w]
        texts = [w.decode("utf-8", "replace") for w in new]
        letters = [i for i, text in enumerate(texts) if text.isalpha()] if len(self.ends) else []
        rest = set(range(len(new))).difference(letters)
        for start in range(0, len(letters), 1000):
            part = letters[start : start + 1000]
            ids = np.array(self._ids(" ".join([texts[i] for i in part])), "<u4")
            at = np.flatnonzero(self.ends[np.minimum(ids, len(self.ends) - 1)]) + 1
            if len(at) == len(part):
                data, first = ids.tobytes(), 0
                for i, end in zip(part, (4 * at).tolist(), strict=True):
                    self[new[i]] = data[first:end]
                    first = end
            else:
                # Some word is more than one run of letters to the tokenizer.
                rest.update(part)
        if rest:
            rest = sorted(rest)
            ids = np.array(self._ids(f" {self.gap_text} ".join([texts[i] for i in rest])), "<u4")
            ends = np.append(np.flatnonzero(ids == self.gap), len(ids))
            start = 0
            for i, end in zip(rest, ends.tolist(), strict=True):
                self[new[i]] = ids[start:end].tobytes()
                start = end + 1

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (large_binary, without NULL)."""
        if not self.by_word:
            return [np.array(self._ids(t.decode("utf-8", "replace")), "<u4").tobytes() for t in texts.to_pylist()]
        texts = texts.cast(pa.large_string())
        if self.folds:
            # Special tokens are found before letters are folded, so texts with their marks stay as they are.
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        different = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.string()))
        known = pc.binary_join(different, " ")[0].as_py().encode().split(b" ")
        if not coded.dictionary:
            return [b""] * len(texts)
        if len(self) > self.most:
            self.clear()
        self._learn([word for word in known if word and word not in self])
        ids = [self[word] if word else b"" for word in known]
        # Python sees each different word once; Arrow puts their ids in the order of the texts.
        ends = np.cumsum([0, *map(len, ids)])
        joined = pa.LargeListArray.from_arrays(ends // 4, pa.array(np.frombuffer(b"".join(ids), "<u4"))).take(coded.indices)
        places = np.append(0, np.cumsum(np.diff(ends)[coded.indices.to_numpy()]))[words.offsets.to_numpy() - words.offsets[0].as_py()]
        data = joined.flatten().to_numpy().tobytes()
        return [data[start:end] for start, end in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]


@lru_cache(maxsize=1)
def worker_word_ids(path: str) -> WordIds:
    """The word table of this worker process, which later tasks find filled."""
    return WordIds(path)
