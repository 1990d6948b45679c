"""Token counts of documents that stay right while the documents are edited.

Each document keeps a segment tree: its leaves are runs of pre-tokens, its nodes the characters and
tokens below them. An edit re-encodes only the leaves that it touches, with a neighbour where the
edit reaches the border between them, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from rangewise.llm.storage import with_key
from rangewise.llm.words import slices

LEAF_CHARS = 1_000
#: Split pattern of byte-level vocabularies in rank files.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters always begins a pre-token and ends the one before.
_BORDER = re.compile(r"(?<=\S) (?=\S)")
#: Text that names a person or machine or opens a door: e-mail and network addresses, keys, long numbers.
_PRIVATE = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]+|\b\d{1,3}(?:\.\d{1,3}){3}\b|\b[0-9a-f]{32,}\b|\b\d(?:[ -]?\d){8,}\b")

_workers: dict[str, tiktoken.Encoding] = {}


def worker_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file, kept between a worker's tasks."""
    if rank_file not in _workers:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _workers[rank_file] = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    return _workers[rank_file]


def leaves(text: str) -> list[str]:
    """Cut a text at borders that no pre-token crosses, about every ``LEAF_CHARS`` characters."""
    cuts = [0]
    while border := _BORDER.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(border.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """The text of one document with the characters and tokens of each part of it."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.encoded = 0  # characters encoded so far
        self._build(leaves(text))

    def _build(self, texts: list[str]) -> None:
        self.texts = texts
        self.width = 1 << max(0, len(texts) - 1).bit_length()
        self.chars, self.tokens = [0] * 2 * self.width, [0] * 2 * self.width
        for i, part in enumerate(texts):
            self.chars[self.width + i], self.tokens[self.width + i] = len(part), self._count(part)
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoding.encode_ordinary(text))

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the characters before that leaf."""
        i, before = 1, 0
        while i < self.width:
            i *= 2
            if at - before >= self.chars[i] and self.chars[i + 1]:
                before += self.chars[i]
                i += 1
        return i - self.width, before

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters ``start`` to ``end`` (exclusive) of the present text."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, before = self._find(start)
        if start - before < 2 and before:  # the border is a space and the character behind it
            first, before = self._find(before - 1)
        last, ahead = self._find(end)
        if end == ahead and last > first:
            last, ahead = self._find(max(end - 1, before))
        if end >= ahead + self.chars[self.width + last] and ahead + self.chars[self.width + last] < self.chars[1]:
            last, ahead = self._find(ahead + self.chars[self.width + last])
        region = "".join(self.texts[first : last + 1])
        parts = leaves(region[: start - before] + new + region[end - before :])
        if len(parts) > last - first + 1:  # more text than leaves: the tree gets new ones
            done = self.texts[:first], self.texts[last + 1 :]
            counts = self.tokens[self.width : self.width + len(self.texts)]
            self._grow([*done[0], *parts, *done[1]], counts[:first], counts[last + 1 :], len(parts))
            return
        for i in range(first, last + 1):
            part = parts[i - first] if i - first < len(parts) else ""
            self.texts[i] = part
            i += self.width
            self.chars[i], self.tokens[i] = len(part), self._count(part)
            while i > 1:
                i //= 2
                self._sum(i)

    def _grow(self, texts: list[str], head: list[int], tail: list[int], new: int) -> None:
        counts = [*head, *map(self._count, texts[len(head) : len(head) + new]), *tail]
        self.texts, self.width = texts, 1 << max(0, len(texts) - 1).bit_length()
        rest = [0] * (self.width - len(texts))
        self.chars = [0] * self.width + [len(t) for t in texts] + rest
        self.tokens = [0] * self.width + counts + rest
        for i in range(self.width - 1, 0, -1):
            self._sum(i)


def private_spans(text: str, mask: str = "***") -> list[tuple[int, int, str]]:
    """Edits that put ``mask`` in the place of private text, the last one first."""
    return [(m.start(), m.end(), mask) for m in _PRIVATE.finditer(text)][::-1]


def masking_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the text and, as ``edits``, what masks its private parts."""
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("new", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            edits = [[dict(zip(("start", "end", "new"), e)) for e in private_spans(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text"), pa.array(edits, kind)], names=["key", "text", "edits"])

    return rows.mapInArrow(run, with_key(rows, "text string, edits array<struct<start: long, `end`: long, new: string>>")).withColumnsRenamed({"key": key, "text": text})


def count_edited_tokens(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Tokens of every whole text before and after its edits.

    ``edits`` is an array of ``start``, ``end`` and ``new``: the characters from start to end of the
    text as the edits before have left it are replaced. Positions beyond the text count as its end,
    null ones as 0, a null ``new`` as empty. Returns one row per input row: the key, ``n_edits``,
    ``tokens_before``, ``tokens_after`` and ``reencoded_chars`` (what the edits made the encoder
    read again). A null text counts as empty; other columns are left out.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"), docs[edits].alias("edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = worker_encoding(rank_file)
        for batch in slices(batches, "text"):
            found = []
            for content, changes in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                tree = TokenTree(content or "", encoding)
                before, read = tree.n_tokens, tree.encoded
                changes = [c for c in changes or [] if c]
                for c in changes:
                    tree.edit(c["start"] or 0, c["end"] or 0, c["new"] or "")
                found.append((len(changes), before, tree.n_tokens, tree.encoded - read))
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], names=["key", "n_edits", "tokens_before", "tokens_after", "reencoded_chars"])

    schema = "n_edits long, tokens_before long, tokens_after long, reencoded_chars long"
    return rows.mapInArrow(run, with_key(rows, schema)).withColumnRenamed("key", key)
