"""Byte-level BPE encoding and decoding of whole texts as a stream, in constant memory.

The merge list itself bounds how far a later byte can change an earlier token. Text therefore
enters in chunks, and tokens leave as soon as they lie further back than that. Decoding is a state
machine too: it keeps only the bytes of a character whose end hasn't arrived.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from rangewise.llm.storage import with_key
from rangewise.llm.words import slices

CHUNK = 1 << 16  # characters fed at once
KEPT_WORDS = 500_000  # words whose ids a worker remembers
LONG_WORD = 256  # characters; longer words aren't remembered, and open ones are encoded before they end
LONG_RUN = 100  # bytes; the pairs of longer runs are kept in a heap
WINDOW = 4096  # bytes of a long word merged at once, beside the lookahead

# Words as the vocabulary was trained on them: a contraction, or a run of letters, of digits or of
# other signs with the space before it, or white space up to the last one before a word.
CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
LONGEST_CONTRACTION = 3


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def taken_for_signs(chars: set[str]) -> set[str]:
    """The letters and numbers among ``chars`` that the tokenizers library, with an older Unicode version, takes for other signs."""
    asked = [c for c in sorted(chars) if regex.match(r"[\p{L}\p{N}]", c)]
    pieces = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str("".join(f"!{c}\n" for c in asked))
    # A sign stays in one piece with the exclamation mark; a letter or number begins a piece.
    return {asked[start // 3] for _, (start, end) in pieces if start % 3 == 0 and end - start == 2}


class WordPatterns:
    """How text is cut into words, and what continues a word of each kind."""

    def __init__(self, signs: set[str] | None = None):
        known = f"[{''.join(map(regex.escape, sorted(signs)))}]" if signs else ""
        letter, number = (rf"[{kind}--{known}]" if known else kind for kind in (r"\p{L}", r"\p{N}"))
        sign = rf"[[^\s\p{{L}}\p{{N}}]||{known}]" if known else r"[^\s\p{L}\p{N}]"
        self.words = regex.compile(rf"{CONTRACTION}| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+", regex.V1)
        self.runs = [regex.compile(f"{kind}*", regex.V1) for kind in (r"\s", letter, number, sign)]

    def kind(self, char: str) -> int:
        return next(i for i, run in enumerate(self.runs) if run.match(char).end())


SPACE = 0  # its place among the kinds of runs


class MergeList:
    """Tokens, merges and added tokens of one vocabulary file."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            data = json.load(source)
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]):
            raise ValueError("added tokens that take white space or whole words are not supported")
        alphabet = byte_alphabet()
        vocabulary, merges = data["model"]["vocab"], data["model"]["merges"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.any_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        self.byte_ids = [vocabulary[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        pairs = [(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead([(self.token_bytes[vocabulary[a]], self.token_bytes[vocabulary[b]]) for a, b in pairs])
        self.patterns, self.seen = WordPatterns(), set()
        self.signs: set[str] = set()  # among the seen characters
        self.known = KnownWords(self)

    def patterns_for(self, text: str) -> WordPatterns:
        if not text.isascii() and (new := set(text) - self.seen):
            self.seen |= new
            if signs := taken_for_signs(new):
                self.signs |= signs
                self.patterns = WordPatterns(self.signs)
        return self.patterns

    def merge(self, data: bytes) -> list[int]:
        """Ids of a run of bytes: the earliest merge of the list first, the leftmost of equal ones."""
        ids = [self.byte_ids[b] for b in data]
        if len(ids) > LONG_RUN:
            return self._merge_long(ids)
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same from a heap of pairs; the work grows with n log n."""
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapify(agenda)
        while agenda:
            rank, i = heappop(agenda)
            j = after[i]
            if j >= n or self.ranks.get((ids[i], ids[j])) != rank:
                continue  # one of the two has been merged with another neighbour meanwhile
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := self.ranks.get((ids[a], ids[b]))) is not None:
                    heappush(agenda, (rank, a))
        return [i for i in ids if i >= 0]


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """The number of bytes before the end of a text from which later text can still change tokens.

    Text that follows moves the first difference back by the left part of a merge across it. The
    next merge to do so comes later in the list, and its right part begins with that left part. The
    longest such chain is the bound. It holds if every part of a merge is made by an earlier one.
    """
    made: set[bytes] = set()
    longest: dict[bytes, int] = {}
    for left, right in merges:
        if any(len(part) > 1 and part not in made for part in (left, right)):
            raise ValueError("a merge uses a token that only a later one makes")
        made.add(left + right)
        chain = len(left) + max((longest.get(right[:i], 0) for i in range(1, len(right) + 1)))
        longest[left] = max(longest.get(left, 0), chain)
    return max(longest.values(), default=0)


class KnownWords(dict):
    """Packed ids of words seen before; new ones are merged when asked for."""

    def __init__(self, merges: MergeList):
        super().__init__()
        self.merges = merges

    def __missing__(self, word: str) -> bytes:
        ids = Window(self.merges).feed(word.encode(), True)
        if len(word) <= LONG_WORD:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Window:
    """The bytes of one word whose tokens later bytes may still change."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.held = b""

    def feed(self, data: bytes, last: bool) -> bytes:
        merges, out, at = self.merges, array("I"), 0
        data = self.held + data
        stable = merges.lookahead + WINDOW
        while len(data) - at > stable + merges.lookahead:
            end = at + stable
            for i in merges.merge(data[at : end + merges.lookahead]):
                if at + len(merges.token_bytes[i]) > end:
                    break
                out.append(i)
                at += len(merges.token_bytes[i])
        if last:
            out.extend(merges.merge(data[at:]))
        self.held = b"" if last else data[at:]
        return out.tobytes()


class Encoder:
    """Turns text that arrives in pieces into packed little-endian 32-bit ids.

    ``feed`` returns the ids that no later text can change. What it keeps is bounded: the start of an
    added token, a word of ``LONG_WORD`` characters, and the window of a longer word.
    """

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.tail = self.held = ""
        self.run: int | None = None  # the kind of a long word that is still open
        self.window = Window(merges)

    def feed(self, text: str, last: bool = False) -> bytes:
        added = self.merges.added
        text = self.tail + text
        keep = 0 if last else max((n for token in added for n in range(1, len(token)) if text.endswith(token[:n])), default=0)
        self.tail, text = text[len(text) - keep :], text[: len(text) - keep]
        if not any(token in text for token in added):
            return self._words(text, last)
        *closed, rest = self.merges.any_added.split(text)
        out = []
        for part, token in zip(closed[::2], closed[1::2]):
            out += [self._words(part, True), array("I", [added[token]]).tobytes()]
        return b"".join([*out, self._words(rest, last)])

    def _words(self, text: str, last: bool) -> bytes:
        """Ids of text without added tokens; ``last`` if one of them or the end follows."""
        text, self.held = self.held + text, ""
        patterns = self.merges.patterns_for(text)
        out, at = b"", 0
        if self.run is not None:
            at = patterns.runs[self.run].match(text).end()
            ended = last or at < len(text)
            if self.run == SPACE and not (last and at == len(text)):
                at = max(at - 1, 0)  # the last white space goes with what follows
            out = self.window.feed(text[:at].encode(), ended)
            if not ended:
                self.held = text[at:]
                return out
            self.run = None
        words = patterns.words.findall(text, at)
        if last:
            return out + b"".join(map(self.merges.known.__getitem__, words))
        # A word can change while it reaches the end, or while it may become a contraction.
        end = len(text)
        while words and (end == len(text) or end - len(words[-1]) > len(text) - LONGEST_CONTRACTION):
            end -= len(words.pop())
        self.held = text[end:]
        out += b"".join(map(self.merges.known.__getitem__, words))
        if len(self.held) > LONG_WORD:
            self.run = patterns.kind(self.held[-1])
            cut = len(self.held) - (self.run == SPACE)
            out += self.window.feed(self.held[:cut].encode(), False)
            self.held = self.held[cut:]
        return out


class Decoder:
    """Turns packed ids that arrive in pieces into text.

    The state between pieces is at most three bytes of an unfinished character. Bytes that are no
    valid UTF-8 become U+FFFD; ids without a token give nothing.
    """

    def __init__(self, merges: MergeList):
        self.token_bytes = merges.token_bytes
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        return self.characters.decode(b"".join([self.token_bytes.get(i, b"") for i in memoryview(ids).cast("I")]), last)


_workers: dict[str, MergeList] = {}


def worker_merges(file: str) -> MergeList:
    """The merge list and known words of this worker, kept between its tasks."""
    if file not in _workers:
        _workers[file] = MergeList(file)
    return _workers[file]


def encode_byte_pairs(docs: DataFrame, file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``file`` is a vocabulary of the tokenizers library, readable at the same path on every worker.
    Returns one row per input row: the key, ``ids`` (binary, little-endian unsigned 32-bit ids) and
    ``decoded``. Strings of added tokens in a text become those tokens. A null text counts as empty
    and gives no ids. Repeated rows are encoded alike; other columns are left out.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = worker_merges(file)
        for batch in slices(batches, "text"):
            encoded, decoded = [], []
            for value in batch.column("text"):
                whole = value.as_py() or ""
                encoder, decoder = Encoder(merges), Decoder(merges)
                ids = [encoder.feed(whole[at : at + CHUNK], at + CHUNK >= len(whole)) for at in range(0, max(len(whole), 1), CHUNK)]
                encoded.append(b"".join(ids))
                decoded.append("".join([decoder.feed(part, i == len(ids) - 1) for i, part in enumerate(ids)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(encoded, pa.binary()), pa.array(decoded, pa.string())], names=["key", "ids", "decoded"]
            )

    return rows.mapInArrow(run, with_key(rows, "ids binary, decoded string")).withColumnRenamed("key", key)
