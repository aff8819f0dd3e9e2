"""Fill-in-the-middle examples: a text is cut in three, and its middle is moved to the end.

A draw from a document's id cuts its text at two token bounds. Texts are
handled as UTF-8 bytes. To tell a cut's place in characters, only characters of
several bytes are indexed: where each begins, and how many excess bytes lie
before it. Between them, bytes and characters differ by a constant, so ASCII
text costs no index at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.storage import with_fields
from pkgfleet.llm.words import BLOCK_BYTES, blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ADDED = {"n_tokens": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "example": "string"}

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class MultibyteIndex:
    """Converts between byte and character positions of UTF-8 data."""

    def __init__(self, data: np.ndarray):
        starts, widths = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for at in range(0, len(data), BLOCK_BYTES):
            piece = data[at : at + BLOCK_BYTES]
            found = np.flatnonzero(piece >= 0xC0)
            starts.append((found + at).astype(np.int32))
            widths.append(1 + (piece[found] >= 0xE0).astype(np.int32) + (piece[found] >= 0xF0))
        self.starts = np.concatenate(starts)
        self.excess = np.zeros(len(self.starts) + 1, np.int32)
        np.cumsum(np.concatenate(widths), out=self.excess[1:])

    def chars(self, at: np.ndarray) -> np.ndarray:
        """Characters before each byte position."""
        return at - self.excess[np.searchsorted(self.starts, at)]

    def bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte position of each character."""
        return chars + self.excess[np.searchsorted(self.starts - self.excess[:-1], chars)]


def _token_starts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(begin, end, starts)`` for pieces of the data: a run of A-Z and a-z is a token, and so is any other character."""
    for at in range(0, len(data), BLOCK_BYTES):
        piece = data[at : at + BLOCK_BYTES]
        letter = _IS_LETTER[piece]
        goes_on = letter.copy()
        goes_on[1:] &= letter[:-1]
        goes_on[0] &= at > 0 and _IS_LETTER[data[at - 1]]
        begins = ~goes_on & (piece & 0xC0 != 0x80)
        begins[bounds[(bounds >= at) & (bounds < at + len(piece))] - at] = True
        yield at, at + len(piece), np.flatnonzero(begins) + at


def _token_ranks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many tokens lie before each bound."""
    ranks, total = np.zeros(len(bounds), dtype=np.int64), 0
    for at, end, starts in _token_starts(data, bounds):
        here = (bounds >= at) & (bounds < end)
        ranks[here] = total + np.searchsorted(starts, bounds[here])
        total += len(starts)
    ranks[bounds == len(data)] = total
    return ranks


def _token_places(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Byte position of each token, given by the number of tokens before it."""
    places, total = np.full(ranks.shape, len(data), dtype=np.int64), 0
    for _, _, starts in _token_starts(data, bounds):
        here = (ranks >= total) & (ranks < total + len(starts))
        places[here] = starts[ranks[here] - total]
        total += len(starts)
    return places


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(b"".join(digests), dtype=">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "token",
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """``docs`` plus ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``example``.

    Of the texts, ``percent`` in a hundred are rearranged: most as prefix, suffix,
    middle (form ``psm``), ``suffix_first_percent`` in a hundred of them with the
    suffix first (``spm``). The rest, empty texts and texts that hold one of the
    three marks stay as they are (``plain``, lengths null). Cuts fall between
    tokens or, with ``unit="character"``, between any characters; ``n_tokens``
    counts these units. The same id and text always give the same example; rows
    without an id share one draw. Null counts as an empty text. Columns named like
    the added ones are replaced. Memory is a small multiple of the longest text.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"unit must be token or character, not {unit!r}")
    docs = docs.drop(*ADDED)
    at_id, at_text = docs.columns.index(id_col), docs.columns.index(text_col)
    schema = with_fields(docs, **ADDED)

    def cut(ids: list, data: np.ndarray, bounds: np.ndarray) -> dict[str, list]:
        draws, index = _draws(ids, seed), MultibyteIndex(data)
        ranks = _token_ranks(data, bounds) if unit == "token" else index.chars(bounds)
        sizes = np.diff(ranks)
        cuts = ranks[:-1, None] + np.sort(draws[:, :2] % (sizes[:, None] + 1), axis=1)
        cuts = _token_places(data, bounds, cuts) if unit == "token" else index.bytes(cuts)
        chars = np.diff(index.chars(np.column_stack([bounds[:-1], cuts])), axis=1)
        out = {name: [] for name in ADDED}
        for row, (first, second) in enumerate(cuts.tolist()):
            text = data[bounds[row] : bounds[row + 1]].tobytes()
            first, second = first - int(bounds[row]), second - int(bounds[row])
            marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
            form = "plain" if not text or marked or draws[row, 2] % 100 >= percent else "psm"
            if form == "psm":
                before, after = PREFIX + text[:first], SUFFIX + text[second:]
                form = "spm" if draws[row, 3] % 100 < suffix_first_percent else form
                text = (after + before if form == "spm" else before + after) + MIDDLE + text[first:second]
            out["form"].append(form)
            out["prefix_chars"].append(None if form == "plain" else int(chars[row, 0]))
            out["middle_chars"].append(None if form == "plain" else int(chars[row, 1]))
            out["example"].append(text)
        return out | {"n_tokens": sizes.tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in blocks(batch.column(at_text)):
                part = batch.slice(first, end - first)
                found = cut(part.column(at_id).to_pylist(), data, bounds)
                found["example"] = pa.array(found["example"], pa.binary()).view(pa.string())
                added = [pa.array(found[name], pa.int64()) if kind == "long" else pa.array(found[name]) for name, kind in ADDED.items()]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

    return docs.mapInArrow(run, schema)


def original_text(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(example, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(example)
    )
