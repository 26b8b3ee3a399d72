"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton's states are the tokens and an arc a -> b, labelled with b's bytes, says
that BPE may write b right after a. It starts with a state and all arcs for the 256
bytes. Each merge (u, v) -> w in turn adds a gadget: w gets the arcs that lead to u and
those that leave v, and the arc u -> v goes. What remains spells exactly the
tokenizations that BPE makes, so every text has one path. Written out, 50,000 states
have 2.5 billion possible arcs; an arc is worked out from the gadgets when it is first
asked for, and kept in a table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.llm.words import text_slices

# The public split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word goes on over white space, so a text may first be cut in front of it.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
KEPT = 1 << 17  # encoded chunks, word ends and arcs that a worker remembers, each at most
LONG = 64  # bytes from which a word is searched without recursion, and not remembered


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters for themselves, the other bytes in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _token_bytes(vocab: dict[str, int]) -> dict[int, bytes]:
    letters = _byte_letters()
    return {i: bytes(letters[c] for c in token) for token, i in vocab.items()}


class Automaton(dict):
    """The automaton of one tokenizer definition (a ``tokenizers`` JSON text with a
    byte-level BPE model). As a dictionary it maps each chunk of text met so far to its token
    ids, four little-endian bytes each."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.ids = {label: i for i, label in _token_bytes(vocab).items()}
        self.reach: dict[bytes, int] = {}  # the longest label that begins with three given bytes
        sizes: dict[bytes, set[int]] = {}
        for label in self.ids:
            self.reach[label[:3]] = max(self.reach.get(label[:3], 2), len(label))
            sizes.setdefault(label[:4], {1, 2, 3}).add(len(label))
        # The sizes of all labels that a word with four given bytes in front may begin with.
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items() if len(start) == 4}
        self.ends: dict[bytes, tuple[int, bytes]] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v = vocab[left], vocab[right]
            self.merged[u, v] = rank
            self.made.setdefault(vocab[left + right], (rank, u, v))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.arcs: dict[tuple[int, int], bool] = {}

    def _arc(self, a: int, b: int, before: int) -> bool:
        """Whether the arc a -> b stood before merge number ``before``."""
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                before, _, a = made_a  # a's arcs are those of its right half
            elif a == b:
                before, b, a = made_a
            else:
                before, u, v = made_b  # b is entered like its left half
                if u == v == a:  # three of a kind merge from the left
                    return False
                b = u

    def follows(self, a: int, b: int) -> bool:
        known = self.arcs.get((a, b))
        if known is None:
            if len(self.arcs) >= KEPT:
                self.arcs.clear()
            known = self.arcs[a, b] = self._arc(a, b, len(self.merged))
        return known

    def path(self, word: bytes) -> list[int]:
        """The tokens on the one path that spells ``word``. From each state the longest
        label that fits is tried first. A prefix has one path as well, so a position
        that led nowhere once is not entered again."""
        get, reach, follows, n = self.ids.get, self.reach.get, self.follows, len(word)
        out: list[int] = []
        stops = [0]  # where each token so far ends, after the start
        dead: set[int] = set()
        at, size = 0, n
        while at < n:
            size = min(size, n - at, reach(word[at : at + 3], 2))
            last = out[-1] if out else None
            while size:
                token = get(word[at : at + size])
                if token is not None and at + size not in dead and (last is None or follows(last, token)):
                    break
                size -= 1
            if size:
                out.append(token)
                at += size
                stops.append(at)
                size = n
            else:
                dead.add(at)
                stops.pop()
                size = at - stops[-1] - 1
                at = stops[-1]
                out.pop()
        return out

    def _rest(self, word: bytes) -> tuple[int, bytes]:
        """The first token and all ids of ``word``. The end of a path is the path of the
        end, and many words end alike, so the paths of word ends are kept too."""
        known = self.ends.get(word)
        if known is not None:
            return known
        length = len(word)
        for size in self.sizes.get(word[:4], (3, 2, 1)):
            token = self.ids.get(word[:size]) if size <= length else None
            if token is not None:
                if size == length:
                    found = token, token.to_bytes(4, "little")
                    break
                first, ids = self._rest(word[size:])
                if self.follows(token, first):
                    found = token, token.to_bytes(4, "little") + ids
                    break
        self.ends[word] = found
        return found

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KEPT or len(self.ends) >= KEPT:
            self.clear()
            self.ends.clear()
        if len(chunk) <= LONG // 4 and chunk.removeprefix(" ").isalpha():  # one word, as most are
            self[chunk] = ids = self._rest(chunk.encode())[1]
            return ids
        ids = b""
        for word in map(str.encode, WORDS.findall(chunk)):
            ids += self._rest(word)[1] if len(word) <= LONG else b"".join(t.to_bytes(4, "little") for t in self.path(word))
        if len(chunk) <= LONG:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four little-endian bytes each."""
        if not self.specials or not self.specials.search(text):
            return b"".join(map(self.__getitem__, CHUNKS.findall(text)))
        parts = self.specials.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.__getitem__, CHUNKS.findall(p))) for i, p in enumerate(parts)
        )


@lru_cache(maxsize=1)
def automaton(definition: str) -> Automaton:
    """The automaton of a definition, kept from task to task by a Python worker."""
    return Automaton(definition)


@lru_cache(maxsize=1)
def labels(definition: str) -> dict[int, bytes]:
    """The label of every arc, by the token that the arc leads to."""
    spec = json.loads(definition)
    return _token_bytes(spec["model"]["vocab"]) | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}


def encoder(definition: str) -> Callable[[str], bytes]:
    return automaton(definition).encode


def decoder(definition: str) -> Callable[[bytes], str]:
    """Puts together the labels on the arcs of a path; bytes that are no UTF-8 become U+FFFD."""
    label = labels(definition).__getitem__
    return lambda ids: b"".join(map(label, memoryview(ids).cast("I").tolist())).decode("utf-8", "replace")


def _map(df: DataFrame, definition: str, source: str, target: str, kind: pa.DataType, sql_type: str, prepare: Callable) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = prepare(shared.value)
        for batch in batches:
            for part in text_slices(batch, source):
                made = pa.array([convert(x.as_py()) for x in part[source]], kind)
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, target])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), f"`{target}` {sql_type}"])
    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): the token ids of the whole
    text as little-endian unsigned 32-bit integers in one binary value.

    ``definition`` is the text of a tokenizer file. Special tokens in a text get their
    own ids. A null or empty text has no ids; repeated rows stay; no rows give no rows;
    other columns are ignored."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _map(texts, definition, "text", "ids", pa.binary(), "binary", encoder).drop("text")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that ``ids`` spell; null ids
    count as none."""
    ids = encoded.withColumn("ids", F.coalesce("ids", F.lit(b"")))
    return _map(ids, definition, "ids", "decoded", pa.string(), "string", decoder)
