"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is split before every run of word-boundary marks that follows another
character.  No piece of such a vocabulary spans that point, so each unit is
merged on its own: an agenda holds the adjacent symbol pairs that form a piece,
best score first and leftmost among equals, and the top pair is merged until
none is left.  Symbols outside the vocabulary fall back to byte pieces.  Units
are cached, and each newly met unit is checked against the sentencepiece
library, a batch of texts at a time.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from matchlens.llm.corpus import map_texts

MARK = "▁"
SHORT = 40  # symbols up to which units are merged side by side
ROOM = 64  # rows an agenda entry can tell apart; more than SHORT
NO_PIECE = 1 << 24  # rank of a pair that is no piece
NO_PAIR = np.iinfo(np.int64).max
NO_SYMBOL = -1
_UNITS = re.compile(f"{MARK}+[^{MARK}]*")


class PieceTokenizer:
    """Encoder and decoder of one vocabulary, given the bytes of its model file."""

    def __init__(self, model: bytes, cached_units: int = 1_000_000):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        special = {i for i in range(len(pieces)) if lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i)}
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        order = {score: rank for rank, score in enumerate(sorted({lib.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {piece: order[lib.get_score(i)] for piece, i in self.ids.items()}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            raise ValueError("a piece spans a word boundary; this vocabulary can't be encoded unit by unit")
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.content = [b"" if i in special else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)]
        for b, i in enumerate(self.byte_ids):
            self.content[i] = bytes([b])
        # Characters of one id: pieces, and single bytes such as the line feed that occur in no piece.
        in_pieces = set().union(*self.ids)
        self.known = {char: i for char, i in zip(map(chr, range(128)), self.byte_ids) if char not in in_pieces}
        self.known |= {piece: i for piece, i in self.ids.items() if len(piece) == 1}
        self.char_ids = np.full(0x110000, NO_SYMBOL, np.int32)
        self.char_ids[list(map(ord, self.known))] = list(self.known.values())
        self.rank_of = np.full(len(pieces) + 1, NO_PIECE, np.int32)
        for piece, i in self.ids.items():
            self.rank_of[i] = self.ranks[piece]
        self.pair_keys, self.pair_ids = self._pairs()
        self.decimals = list(map(str, range(len(pieces))))
        self.cached_units = cached_units
        self.ids_text: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def merge(self, unit: str) -> list[int]:
        """Ids of one unit, by merging the best-scored adjacent pair until no pair is a piece.

        The agenda is a heap, so that time stays near-linear in a run of any length.
        """
        ranks, symbols = self.ranks, list(unit)
        n = len(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        # An agenda entry is rank * n + position: best score first, then leftmost.
        agenda = [rank * n + i for i, rank in enumerate(map(ranks.get, map(add, symbols, symbols[1:]))) if rank is not None]
        heapify(agenda)
        while agenda:
            rank, i = divmod(heappop(agenda), n)
            j = right[i]
            # Skip a pair of which one half was merged elsewhere meanwhile.
            if j >= n or not symbols[i] or ranks.get(pair := symbols[i] + symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = pair, ""
            k = right[i] = right[j]
            if k < n:
                left[k] = i
                if (after := ranks.get(pair + symbols[k])) is not None:
                    heappush(agenda, after * n + i)
            h = left[i]
            if h >= 0 and (before := ranks.get(symbols[h] + pair)) is not None:
                heappush(agenda, before * n + h)
        return [i for s in filter(None, symbols)
                for i in ([self.ids[s]] if s in self.ids else map(self.byte_ids.__getitem__, s.encode()))]

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys (left id * vocabulary size + right id) of all pairs that form a piece, and the pieces' ids."""
        ids, size = self.ids, len(self.content)
        pairs = {ids[piece[:cut]] * size + ids[piece[cut:]]: i for piece, i in ids.items()
                 for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        # The last key, above all others, stands for every pair that is no piece.
        return np.append(keys[order], NO_PAIR), np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], size)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the piece that each pair of ids forms; the vocabulary's size where there is none."""
        wanted = left.astype(np.int64) * len(self.content) + right
        at = np.searchsorted(self.pair_keys, wanted)
        return np.where(self.pair_keys[at] == wanted, self.pair_ids[at], len(self.content))

    def merge_short(self, units: list[str]) -> list[list[int]]:
        """Ids of many units of at most SHORT symbols, all with an id of their own, merged side by side.

        Column u of the tables belongs to unit u and row i to its i-th symbol.  The
        agenda holds rank * ROOM + row for the pair that starts there, so a column's
        least entry is its best pair, leftmost among equals.  In every round each unit
        merges that pair; the row behind the last symbol closes the ring of neighbours.
        """
        n, none = len(units), len(self.content)
        lengths = np.fromiter(map(len, units), np.int64, n)
        end = int(lengths.max(initial=0))
        symbols = np.full((end + 1, n), NO_SYMBOL, np.int32)
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        unit = np.repeat(np.arange(n), lengths)
        symbols[np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths), unit] = self.char_ids[codes]
        after = np.repeat(np.arange(1, end + 2, dtype=np.int32)[:, None], n, 1)
        before = after - 2
        before[0], after[end] = end, 0
        pieces = np.full((end + 1, n), none, np.int32)  # what the pair that starts here forms
        i, u = np.nonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        pieces[i, u] = self._joined(symbols[i, u], symbols[i + 1, u])
        agenda = self.rank_of[pieces] * ROOM + np.arange(end + 1, dtype=np.int32)[:, None]
        while True:
            best = agenda.min(0)
            u = np.flatnonzero(best < NO_PIECE * ROOM)
            if not len(u):
                break
            i = best[u] % ROOM
            j = after[i, u]
            k, h, merged = after[j, u], before[i, u], pieces[i, u]
            symbols[i, u], symbols[j, u] = merged, NO_SYMBOL
            after[i, u], before[k, u] = k, i
            agenda[j, u] = NO_PIECE * ROOM
            for row, left, right in ((i, merged, symbols[k, u]), (h, symbols[h, u], merged)):
                formed = np.where((left >= 0) & (right >= 0), self._joined(left, right), none)
                pieces[row, u] = formed
                agenda[row, u] = self.rank_of[formed] * ROOM + row
        kept = symbols.T >= 0
        flat, ends = symbols.T[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, new: list[str]) -> None:
        """Encode units not met before and check them against the library."""
        short = [unit for unit in new if len(unit) <= SHORT and self.known.keys() >= set(unit)]
        rest = list(set(new).difference(short))
        new, found = short + rest, [*self.merge_short(short), *map(self.merge, rest)]
        checked_ids = self.library.encode([u[1:].replace(MARK, " ") for u in new], num_threads=1)
        for unit, ids, checked in zip(new, found, checked_ids, strict=True):
            if ids != checked and len(unit) > 1:
                raise ValueError(f"{unit!r} encodes to {ids}, but to {checked} in the library")
            self.ids_text[unit] = ",".join(map(self.decimals.__getitem__, ids))
            self.decoded[unit] = b"".join(map(self.content.__getitem__, ids)).decode(errors="replace")

    def units(self, text: str) -> list[str]:
        return _UNITS.findall(MARK + text.replace(" ", MARK)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for unit in self.units(text) for i in self.merge(unit)]

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the space that encoding puts in front is taken off again."""
        return b"".join(map(self.content.__getitem__, ids)).decode(errors="replace").removeprefix(" ")

    def encode_batch(self, texts: list[str]) -> list[tuple[str, str]]:
        """For every text its ids as comma-joined decimals, and the text they decode to."""
        by_text = [self.units(text) for text in texts]
        new = list(set().union(*by_text).difference(self.ids_text))
        self.learn(new)
        out = [(",".join(map(self.ids_text.__getitem__, units)),
                "".join(map(self.decoded.__getitem__, units)).removeprefix(" ")) for units in by_text]
        if len(self.ids_text) > self.cached_units:  # the frequent units came first; later ones go again
            for unit in new:
                del self.ids_text[unit], self.decoded[unit]
        return out


@lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a Python worker, kept with its learned units for the worker's later tasks."""
    return PieceTokenizer(model)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
               with_ids: bool = False) -> DataFrame:
    """Encode and decode whole texts.

    One row per document: id, `n_tokens`, `ids_sha256` of the comma-joined ids and
    `decoded_sha256` of the decoded text; `with_ids` adds the ids themselves.  A
    null or empty text has no ids.  The model file is read once on the driver.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def setup():
        tokenizer = _tokenizer(model.value)

        def work(ids, texts):
            encoded = tokenizer.encode_batch(texts)
            out = {id_column: ids, "n_tokens": [e[0].count(",") + 1 if e[0] else 0 for e in encoded],
                   "ids_sha256": [_sha256(e[0]) for e in encoded], "decoded_sha256": [_sha256(e[1]) for e in encoded]}
            if with_ids:
                out["ids"] = [[int(i) for i in e[0].split(",")] if e[0] else [] for e in encoded]
            return out
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, schema + ", ids array<int>" * with_ids, setup, id_column, text_column)
