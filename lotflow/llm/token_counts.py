"""Token counts that follow edits without encoding a text again.

A text is cut into leaves at places where the tokenizer's split pattern always
cuts, before white space that follows another character.  So a leaf's tokens
depend on nothing outside it.  A binary tree above the leaves holds sums of
characters and tokens: an edit's place is found by descending through the
characters, its leaves are encoded anew, together with a neighbour if the edit
removed the cut between them, and the sums above are updated.

Many texts are counted at once: their words are cut from the bytes of the Arrow
column, and only the different words of a batch are looked up or encoded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.words import SPACES as ASCII_SPACES
from lotflow.llm.words import slices, text_bytes

#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as that pattern has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACES = re.compile(f"[{SPACE}]")
#: The same white space beyond ASCII: by the first byte in UTF-8, the number that the bytes after it make.
WIDE_SPACES = {
    lead: np.array([int.from_bytes(c.encode()[1:]) for c in found])
    for lead in (0xC2, 0xE1, 0xE2, 0xE3)
    if (found := [c for c in map(chr, range(0x80, 0x3001)) if SPACES.match(c) and c.encode()[0] == lead])
}
LEAF_WORDS = 64
#: Word counts that a worker remembers, and the longest word that it remembers.
REMEMBERED = 500_000
REMEMBERED_CHARS = 32
#: Bytes of text that are counted at once.  In more text a larger share of the words are repeats.
BATCH_BYTES = 8 << 20

LEAVES = "array<struct<chars: int, tokens: int>>"
EDITS = "array<struct<start: int, end: int, text: string>>"

#: What stands before and after the @ of an e-mail address.
MAILBOX_CHARS = re.compile(r"[\w.+-]*")
MAILBOX_LENGTH = 64
MAIL_DOMAIN = re.compile(r"[\w-]{1,63}(?:\.[\w-]{1,63})+")
# It begins with the characters that a number can begin with, as a search then skips all others quickly.
NUMBER = re.compile(r"[(\d](?<![\d.].)(?:(?<=\()\d{3}\) \d{3}-\d{4}|(?<=\d)(?:\d{0,2}(?:\.\d{1,3}){3}|\d{12,18}))(?![\d.]*\d)")


def default_ranks() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Counter:
    """Counts the tokens of words, each with the white space before it."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode, self.encode_array = encoding.encode_ordinary, encoding.encode_to_numpy
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(x) for x in ranks]
        self.known: dict[str, int] = {}
        self.seen, self.seen_counts = pa.array([], pa.string()), np.zeros(0, np.int64)

    def of_words(self, words: list[str]) -> int:
        known, total = self.known, 0
        for word in words:
            count = known.get(word)
            if count is None:
                count = len(self.encode(word))
                if len(word) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = count
            total += count
        return total

    def of_array(self, words: pa.StringArray) -> np.ndarray:
        """Tokens of different words, each with white space before it and none at its end.

        A token never reaches from one of them into the next, so all new ones are
        encoded end to end in one call, and the tokens' bytes tell where each ends.
        """
        at = pc.index_in(words, value_set=self.seen)
        old = at.is_valid().to_numpy(zero_copy_only=False)
        counts = np.zeros(len(words), np.int64)
        counts[old] = self.seen_counts[at.drop_null().to_numpy()]
        new = words.filter(pa.array(~old))
        data, ends = text_bytes(new)
        tokens = np.cumsum(self.token_bytes[self.encode_array(data.tobytes().decode())])
        counts[~old] = found = np.diff(np.searchsorted(tokens, ends, "right"))
        short = np.flatnonzero(np.diff(ends) <= REMEMBERED_CHARS)[: REMEMBERED - len(self.seen)]
        self.seen = pa.concat_arrays([self.seen, new.take(pa.array(short))])
        self.seen_counts = np.append(self.seen_counts, found[short])
        return counts


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The worker's counter for a rank file."""
    return Counter(path)


class TokenTree:
    """The leaves of a text below a binary tree of sums."""

    def __init__(self, parts: list[str], tokens: list[int]):
        self.parts = parts
        self.size = 1 << max(len(parts) - 1, 0).bit_length()
        self.chars, self.tokens = ([0] * self.size + x + [0] * (self.size - len(x)) for x in ([len(x) for x in parts], tokens))
        for i in range(self.size - 1, 0, -1):
            self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
            self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        i = 1
        while i < self.size:
            i *= 2
            if char >= self.chars[i] and self.chars[i + 1]:
                char -= self.chars[i]
                i += 1
        return i - self.size, char

    def _put(self, leaf: int, part: str, tokens: int) -> None:
        self.parts[leaf] = part
        i = leaf + self.size
        chars, more = len(part) - self.chars[i], tokens - self.tokens[i]
        while i and (chars or more):
            self.chars[i] += chars
            self.tokens[i] += more
            i //= 2

    def edit(self, start: int, end: int, text: str, count: Counter) -> int:
        """Replace characters start to end by ``text``; returns how many characters were encoded."""
        first, begin = self.leaf_at(start)
        last, stop = self.leaf_at(end)
        if not self.parts:
            self.parts, first, last = [""], 0, 0
        head, tail = self.parts[first][:begin], self.parts[last][stop:]
        part = head + text + tail
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "", 0)
        # Without a cut on either side, the neighbour's tokens can change too.
        before = first - 1
        while before >= 0 and not (self.parts[before] and part and SPACES.match(part) and not SPACES.match(self.parts[before][-1])):
            part = self.parts[before] + part
            self._put(before, "", 0)
            before -= 1
        after = last + 1
        while after < len(self.parts) and not (self.parts[after] and part and SPACES.match(self.parts[after]) and not SPACES.match(part[-1])):
            part += self.parts[after]
            self._put(after, "", 0)
            after += 1
        self._put(first, part, count.of_words(WORD.findall(part)))
        return len(part)


def _in_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 texts belongs to white space."""
    inside = ASCII_SPACES[data]
    for lead, rest in WIDE_SPACES.items():
        at = np.flatnonzero(data == lead)
        width = 2 if lead < 0xE0 else 3
        number = data[at + 1].astype(np.int64) if width == 2 else data[at + 1].astype(np.int64) << 8 | data[at + 2]
        at = at[np.isin(number, rest)]
        for k in range(width):
            inside[at + k] = True
    return inside


def leaf_counts(texts: pa.Array, count: Counter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters and tokens of the leaves of all texts, and where each text's leaves begin."""
    data, at = text_bytes(texts)
    space = _in_space(data)
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, at)
    # The words stand end to end in the column's own bytes, so no word is copied to make an array of them.
    ends = np.append(start, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    tokens = np.zeros(len(start), np.int64)
    plain = space[start] & ~space[ends[1:] - 1]
    different = words.filter(pa.array(plain)).dictionary_encode()
    tokens[plain] = count.of_array(different.dictionary)[different.indices.to_numpy()]
    tokens[~plain] = [count.of_words([x]) for x in words.filter(pa.array(~plain)).to_pylist()]

    leaves = np.concatenate([[0], np.cumsum(-(-np.diff(first) // LEAF_WORDS))])
    word = np.repeat(first[:-1] - leaves[:-1] * LEAF_WORDS, np.diff(leaves)) + np.arange(leaves[-1]) * LEAF_WORDS
    if not len(word):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), leaves
    chars = np.add.reduceat((data & 0xC0) != 0x80, start[word], dtype=np.int64)
    return chars, np.add.reduceat(tokens, word), leaves


def build_tree(text: str, count: Counter) -> TokenTree:
    chars, tokens, _ = leaf_counts(pa.array([text]), count)
    return _cut(text, [{"chars": c, "tokens": t} for c, t in zip(chars.tolist(), tokens.tolist())])


def _cut(text: str, leaves: list[dict]) -> TokenTree:
    parts, at = [], 0
    for leaf in leaves:
        parts.append(text[at : at + leaf["chars"]])
        at += leaf["chars"]
    return TokenTree(parts, [x["tokens"] for x in leaves])


def _leaves(tree: TokenTree) -> list[dict]:
    return [{"chars": len(part), "tokens": tree.tokens[tree.size + i]} for i, part in enumerate(tree.parts) if part]


def _added(docs: DataFrame, columns: Callable[[pa.RecordBatch, pa.Schema], dict[str, pa.Array]], needs: list[str], schema: str) -> DataFrame:
    """``docs`` with the columns of ``schema``, which ``columns`` computes batch by batch from the columns ``needs``."""
    names = [x.strip().split(" ")[0] for x in re.split(r",(?![^<]*>)", schema)]
    kept = docs.drop(*[x for x in names if x not in needs])
    rest = [x for x in kept.schema if x.name not in names]
    full = ", ".join([f"`{x.name}` {x.dataType.simpleString()}" for x in rest] + [schema])
    kinds = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BATCH_BYTES):
            new = columns(batch, kinds)
            yield pa.RecordBatch.from_arrays([batch.column(x.name) for x in rest] + [new[x] for x in names], [x.name for x in rest] + names)

    return kept.mapInArrow(run, full)


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the ``leaves`` of each text's token tree.

    Needs ``text``; a null text has no tokens.  ``ranks`` is the path of a
    byte-pair rank file on every executor.
    """
    path = ranks or default_ranks()

    def columns(batch: pa.RecordBatch, kinds: pa.Schema) -> dict[str, pa.Array]:
        chars, tokens, at = leaf_counts(batch.column("text"), counter(path))
        sums = np.concatenate([[0], np.cumsum(tokens)])[at]
        kind = kinds.field("leaves").type
        leaves = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (chars, tokens)], fields=list(kind.value_type))
        return {"n_tokens": pa.array(np.diff(sums)), "leaves": pa.ListArray.from_arrays(pa.array(at, pa.int32()), leaves, type=kind)}

    return _added(docs, columns, ["text"], f"n_tokens long, leaves {LEAVES}")


def apply_edits(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Edit texts and bring their token counts up to date.

    ``docs`` has ``text``, ``n_tokens`` and ``leaves`` from ``count_tokens`` and
    ``edits``: parts of the text (in characters, the end excluded, ascending
    and apart) and what replaces them.  Null edits are none.  Returns all
    columns with the new text, count and leaves, and ``encoded_chars``, the
    characters that had to be encoded.  A null text stays one without edits.
    """
    path, edited = ranks or default_ranks(), ["text", "n_tokens", "leaves"]

    def edit(text: str | None, leaves: list[dict] | None, edits: list[dict]) -> dict:
        tree = _cut(text or "", leaves or [])
        encoded = sum(tree.edit(x["start"], x["end"], x["text"] or "", counter(path)) for x in reversed(edits))
        return {"text": "".join(tree.parts), "n_tokens": tree.tokens[1], "leaves": _leaves(tree), "encoded_chars": encoded}

    def columns(batch: pa.RecordBatch, kinds: pa.Schema) -> dict[str, pa.Array]:
        """Only rows with edits become Python objects; the others pass as they are."""
        out = {x: batch.column(x) for x in (*edited, "edits")}
        encoded = np.zeros(batch.num_rows, np.int64)
        rows = np.flatnonzero(pc.fill_null(pc.list_value_length(out["edits"]), 0).to_numpy(zero_copy_only=False))
        if len(rows):
            new = [edit(*x) for x in zip(*(out[x].take(pa.array(rows)).to_pylist() for x in ("text", "leaves", "edits")))]
            encoded[rows] = [x["encoded_chars"] for x in new]
            order = np.arange(batch.num_rows)
            order[rows] = batch.num_rows + np.arange(len(rows))
            for name in edited:
                out[name] = pa.concat_arrays([out[name], pa.array([x[name] for x in new], out[name].type)]).take(pa.array(order))
        return out | {"encoded_chars": pa.array(encoded)}

    return _added(docs, columns, [*edited, "edits"], f"text string, n_tokens long, leaves {LEAVES}, edits {EDITS}, encoded_chars long")


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses stand, found from each @ on, as texts hold few of them."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = MAILBOX_CHARS.match(text[max(at - MAILBOX_LENGTH - 1, 0) : at][::-1]).end()
        domain = MAIL_DOMAIN.match(text, at + 1)
        if domain and 1 <= before <= MAILBOX_LENGTH and at - before >= end:
            end = domain.end()
            yield at - before, end
        at = text.find("@", at + 1)


def redactions(text: str) -> list[dict]:
    """Edits that mask e-mail addresses, and phone, card and network numbers."""
    found = [(a, b, "[email]") for a, b in _addresses(text)]
    taken = [(a, b) for a, b, _ in found]
    found += [(a, b, "[number]") for a, b in (x.span() for x in NUMBER.finditer(text)) if not any(a < d and c < b for c, d in taken)]
    return [{"start": a, "end": b, "text": mask} for a, b, mask in sorted(found)]


def find_redactions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``edits`` that mask the personal data of ``text``."""

    def columns(batch: pa.RecordBatch, kinds: pa.Schema) -> dict[str, pa.Array]:
        return {"edits": pa.array([redactions(x or "") for x in batch.column("text").to_pylist()], kinds.field("edits").type)}

    return _added(docs, columns, ["text"], f"edits {EDITS}")
