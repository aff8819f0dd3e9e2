"""Byte-pair encoding as a streaming transducer, and decoding back to text.

A merge list assigns every prefix of a symbol stream one last token: the only
one that may follow the last token of the prefix before it. "May follow" means
that no merge across their border comes before the merges that form the two.
So the encoder reads symbols once and keeps, for each position, just the token
that ends there.

No token spans more symbols than the merge list's longest one. Whatever comes
later, the final tokens therefore pass through one of that many latest
positions; where the chains from all of them meet, the tokens before are stable
and leave the encoder. What it keeps does not grow with the stream.

The tokenizer file (JSON) states the vocabulary, the merges, how text is
normalized and split, and how tokens become text again.
"""

from __future__ import annotations

import codecs
import json
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pkgfleet.llm.storage import with_fields

#: Short runs of text and token pairs that a Python worker remembers, of each. Workers keep them between tasks.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64
_ROWS_PER_BATCH = 512
_IDS_PER_PIECE = 4096
_GPT_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Letters and digits that came with Unicode 16: tokenizers know them, Python's character database may not.
_UNICODE_16 = (
    r"\u1C89-\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D65"
    r"\U00010D6F-\U00010D85\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E"
    r"\U00011390-\U000113B5\U000113B7\U000113D1\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BE0"
    r"\U00011BF0-\U00011BF9\U00013460-\U000143FA\U00016100-\U0001611D\U00016130-\U00016139"
    r"\U00016D40-\U00016D6C\U00016D70-\U00016D79\U00018CFF\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5ED"
    r"\U0001E5F0-\U0001E5FA"
)
#: The capitals that came with Unicode 16 and 17, with their small forms.
_SMALL_FORMS = {"\uA7CB": "\u0264", "\uA7DC": "\u019B"}
_SMALL_FORMS |= {c: chr(ord(c) + 1) for c in "\u1C89\uA7CC\uA7CE\uA7D2\uA7D4\uA7DA"}
_SMALL_FORMS |= {chr(c): chr(c + 0x20) for c in range(0x10D50, 0x10D66)}
_SMALL_FORMS |= {chr(c): chr(c + 0x1B) for c in range(0x16EA0, 0x16EB9)}
_NEW_CAPITALS, _FOLDED = frozenset(_SMALL_FORMS), str.maketrans(_SMALL_FORMS)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """A merge list: which tokens may follow each other, and how far a token reaches."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str):
        self.vocab, self.suffix = vocab, suffix
        self.rank: dict[tuple[str, str], int] = {}
        for pair in map(tuple, merges):
            self.rank.setdefault(pair, len(self.rank))
        self.lookahead = max((self.length(a) + self.length(b) for a, b in self.rank), default=1)
        self.tokens = ahocorasick.Automaton()
        for token in vocab:
            self.tokens.add_word(token, (token, len(token) - 1, bool(suffix) and token.endswith(suffix)))
        self.tokens.make_automaton()
        self.may_follow = lru_cache(REMEMBERED)(self._may_follow)
        self.last_merge = lru_cache(None)(self._last_merge)
        self.edge = lru_cache(None)(self._edge)

    def length(self, token: str) -> int:
        """Symbols in a token; the end of a word is part of the last one."""
        suffix = self.suffix
        return len(token) - len(suffix) if suffix and token.endswith(suffix) and token != suffix else len(token)

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The pair that forms a token in the end, or None if its symbols end up otherwise."""
        n = self.length(token)
        parts, pair = [*token[: n - 1], token[n - 1 :]], None
        while len(parts) > 1:
            rank, at = min((self.rank.get(p, len(self.rank)), k) for k, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                return None
            pair = parts[at], parts[at + 1]
            parts[at : at + 2] = ["".join(pair)]
        return pair or ("", token)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of a token while it forms, with the rank of the merge that replaces it."""
        found, until = [], len(self.rank)
        while True:
            found.append((token, until))
            pair = self.last_merge(token)
            if not pair[0]:
                return found
            token, until = pair[side], self.rank[pair]

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether no merge across the border comes before those inside the two tokens."""
        if self.last_merge(token) is None:
            return False
        if not before:
            return True
        rank, never = self.rank, len(self.rank)
        for left, left_until in self.edge(before, 1):
            for right, right_until in self.edge(token, 0):
                # Of equal merges the leftmost comes first.
                across = rank.get((left, right), never)
                if across < left_until and across <= right_until and across < never:
                    return False
        return True


class Transducer:
    """Takes one word's symbols as they come and hands out tokens once nothing later can change them."""

    def __init__(self, merges: Merges):
        self.merges = merges
        # Symbols since the last stable position, and the token that ends at each position.
        self.seen, self.ending = "", [""]

    def _read(self, symbols: str, tail: str = "") -> None:
        """Find the token that ends at each further symbol; ``tail`` marks the end of a word."""
        follows, ending, old = self.merges.may_follow, self.ending, len(self.seen)
        self.seen += symbols
        ending.extend([None] * len(symbols))
        text, size = self.seen + tail, len(self.seen)
        # The last symbol of a word is one with its mark, so only marked tokens end there.
        marked_from, text_end = (size if tail else size + 1), len(text)
        for last, (token, back, marked) in self.merges.tokens.iter(text, max(0, old + 1 - self.merges.lookahead)):
            end = last + 1
            if end >= marked_from:
                if end < text_end or not marked:
                    continue
                end = size
            if end > old and ending[end] is None:
                before = ending[last - back]
                if before is not None and follows(before, token):
                    ending[end] = token

    def _take(self, end: int) -> list[str]:
        """The chain of tokens that ends at a position."""
        out = []
        while end:
            out.append(self.ending[end])
            end -= self.merges.length(self.ending[end])
        return out[::-1]

    def feed(self, symbols: str) -> Iterator[str]:
        step = 8 * self.merges.lookahead
        for at in range(0, len(symbols), step):
            self._read(symbols[at : at + step])
            if len(self.seen) >= step:
                yield from self._stable()

    def _stable(self) -> list[str]:
        end = len(self.seen)
        open_ends = {p for p in range(end - self.merges.lookahead, end + 1) if self.ending[p] is not None}
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(last - self.merges.length(self.ending[last]))
        (agreed,) = open_ends
        if not agreed:
            return []
        out = self._take(agreed)
        # The last stable token stays as context for what may follow it.
        self.seen, self.ending = self.seen[agreed:], [out[-1], *self.ending[agreed + 1 :]]
        return out

    def finish(self, symbols: str) -> list[str]:
        """The remaining tokens, after the word's last symbols."""
        self._read(symbols, self.merges.suffix)
        return self._take(len(self.seen))


class Tokenizer:
    """Encodes and decodes as a tokenizer file says."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-pair models are supported")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(model["vocab"], pairs, model.get("end_of_word_suffix") or "")
        self.normalize = _chain(_normalizer, spec["normalizer"], "normalizers")
        self.split, self.prefix_space, self.spaced = _splitter(spec["pre_tokenizer"])
        self.bytes = byte_symbols()
        self.symbols = dict(enumerate(self.bytes))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(special, key=len, reverse=True)
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        names = {i: t for t, i in [*model["vocab"].items(), *special.items()]}
        self.short_ids = lru_cache(REMEMBERED)(self._run_ids)
        decoder = (spec.get("decoder") or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder {decoder}")
        back = {c: b for b, c in enumerate(self.bytes)}
        self.gap = b"" if decoder else b" "
        self.pieces = {
            i: bytes(back[c] for c in t) if decoder and all(c in back for c in t) else t.encode() for i, t in names.items()
        }

    def _run_ids(self, run: str) -> bytes:
        """The packed ids of all words in a run of text."""
        words = self.split(run)
        return self._word_ids(run) if words == [run] else b"".join(self._ids(words))

    def _ids(self, runs: list[str]) -> Iterator[bytes]:
        if len(max(runs, key=len, default="")) <= LONGEST_REMEMBERED:
            return map(self.short_ids, runs)
        return (self.short_ids(run) if len(run) <= LONGEST_REMEMBERED else self._run_ids(run) for run in runs)

    def _word_ids(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        transducer = Transducer(self.merges)
        # A short word is read in one go.
        rest = max(0, len(symbols) - LONGEST_REMEMBERED)
        tokens = [*transducer.feed(symbols[:rest]), *transducer.finish(symbols[rest:])]
        return _packed([self.merges.vocab[t] for t in tokens])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        ids: list[bytes] = []
        for part in self.special_split.split(text) if any(t in text for t in self.special) else [text]:
            if part in self.special:
                ids.append(_packed([self.special[part]]))
                continue
            part = self.normalize(part)
            if self.prefix_space and part and not part[0].isspace():
                part = " " + part
            ids.extend(self._ids(part.split(" ") if self.spaced else self.split(part)))
        return b"".join(ids)

    def decode(self, ids: bytes) -> Iterator[str]:
        """Pieces of text as their bytes become complete characters; unknown ids are left out."""
        state, gap = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for at in range(0, len(ids), 4 * _IDS_PER_PIECE):
            some = np.frombuffer(ids[at : at + 4 * _IDS_PER_PIECE], dtype="<u4").tolist()
            pieces = [piece for piece in map(self.pieces.get, some) if piece is not None]
            if pieces:
                yield state.decode(gap + self.gap.join(pieces))
                gap = self.gap
        yield state.decode(b"", final=True)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _chain(make: Callable, spec: dict | None, parts: str) -> Callable[[str], str]:
    steps = [make(x) for x in ([] if spec is None else spec[parts] if spec["type"] == "Sequence" else [spec])]

    def run(text: str) -> str:
        for step in steps:
            text = step(text)
        return text

    return run


def _normalizer(spec: dict) -> Callable[[str], str]:
    kind = spec["type"]
    if kind in ("NFC", "NFD", "NFKC", "NFKD"):
        return lambda text: unicodedata.normalize(kind, text)
    if kind == "Lowercase":
        # Letter by letter: a capital sigma has one small form wherever it stands.
        return lambda text: text.lower() if text.isascii() else _lowered(text)
    if kind == "Replace":
        pattern = regex.compile(spec["pattern"].get("Regex") or regex.escape(spec["pattern"]["String"]))
        return lambda text: spec["content"].join(pattern.split(text))
    raise ValueError(f"unsupported normalizer {kind}")


def _lowered(text: str) -> str:
    text = text.replace("Σ", "σ").lower()
    return text if _NEW_CAPITALS.isdisjoint(text) else text.translate(_FOLDED)


def _splitter(spec: dict) -> tuple[Callable[[str], list[str]], bool, bool]:
    """What cuts a text into words, whether a text gets a leading space, and whether spaces always part words."""
    parts = spec["pretokenizers"] if spec["type"] == "Sequence" else [spec]
    if parts[-1]["type"] != "ByteLevel" or len(parts) > 2:
        raise ValueError("only byte-level vocabularies are supported")
    if len(parts) == 2:
        rule = parts[0]
        if rule["type"] != "Split" or rule["behavior"] != "Removed" or not rule["invert"] or parts[1]["use_regex"]:
            raise ValueError("only patterns that match words are supported")
        pattern = rule["pattern"]["Regex"]
    else:
        pattern = _GPT_SPLIT
    return _word_finder(pattern), parts[-1]["add_prefix_space"], len(parts) == 2 and not _may_hold_space(pattern)


@lru_cache(1)
def _recent_characters() -> frozenset[str]:
    """Letters and digits that came after Unicode 16: tokenizers see them as neither."""
    points = (chr(c) for c in range(0x80, 0x110000) if unicodedata.category(chr(c)) == "Cn")
    return frozenset(regex.findall(rf"(?V1)[[\p{{L}}\p{{N}}]--[{_UNICODE_16}]]", "".join(points)))


def _word_finder(pattern: str) -> Callable[[str], list[str]]:
    words, recent = regex.compile(pattern), _recent_characters()
    # Any character that is never assigned shows where the words are.
    stand_in = dict.fromkeys(map(ord, recent), "\uffff")

    def find(text: str) -> list[str]:
        if text.isascii() or recent.isdisjoint(text):
            return words.findall(text)
        return [text[m.start() : m.end()] for m in words.finditer(text.translate(stand_in))]

    return find


def _may_hold_space(pattern: str) -> bool:
    """Whether a match may hold or look at a space, as far as simple patterns tell."""
    return " " in pattern or "(?" in pattern or regex.search(pattern, " ") is not None


@lru_cache(2)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``tokens`` (binary), ``n_tokens`` (long) and ``decoded`` (string).

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers;
    ``decoded`` is the text that the ids stand for. Null counts as an empty text,
    which has no tokens. ``tokenizer_file`` is read once, on the driver. Columns
    named like the added ones are replaced.
    """
    added = ("tokens", "n_tokens", "decoded")
    docs = docs.drop(*added)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    place = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_PER_BATCH):
                part = batch.slice(at, _ROWS_PER_BATCH)
                ids = [tokenizer.encode(t or "") for t in part.column(place).to_pylist()]
                columns = [
                    pa.array(ids, pa.binary()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(["".join(tokenizer.decode(x)) for x in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return docs.mapInArrow(encode, with_fields(docs, tokens="binary", n_tokens="long", decoded="string"))
