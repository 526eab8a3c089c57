"""Subword pieces of whole texts with the source bytes that each stands for.

Reads the model files of byte-pair encodings with byte fallback. A text is
normalised from left to right: the longest entry of the model's compiled
character map that fits is replaced, any other character stays. Each normalised
character keeps the place in the source where it began, which leads every piece
back to its bytes there. Pieces never span the start of a word, so each distinct
word is merged once per worker.

A null or empty text has no pieces but the begin and end marks.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quarry.session import table_path

SPACE = "▁"
#: The model file in the tokenizer folder that the document query uses.
PIECE_MODEL = "piece_bpe_32k.model"
CACHED_WORDS = 200_000
#: Longer words are merged with a heap and not kept.
LONG_WORD = 100
#: Pieces that are returned to Spark at once.
PIECES_AT_ONCE = 1 << 20

_NORMAL, _BYTE = 1, 6
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def read_character_map(compiled: bytes) -> dict[str, str]:
    """The entries of a compiled character map: a double-array trie of sources, then their replacements."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4)
    targets = compiled[4 + size :]
    labels = np.arange(256)
    entries: dict[str, str] = {}
    open_nodes = [(0, b"")]
    while open_nodes:
        node, source = open_nodes.pop()
        unit = int(units[node])
        # Bits 10-30 lead to the children, in steps of 256 if bit 9 is set; bit 8 says that an entry ends here.
        base = node ^ (unit >> 10 << (unit >> 6 & 8))
        if unit >> 8 & 1:
            start = int(units[base]) & 0x7FFFFFFF
            entries[source.decode()] = targets[start : targets.index(b"\0", start)].decode()
        children = base ^ labels
        children = children[children < len(units)]
        # The upper bit marks a value, which no label equals.
        held = (units[children] & 0x800000FF) == (children ^ base)
        open_nodes += [(int(c), source + bytes([int(c) ^ base])) for c in children[held] if c != base]
    return entries


class PieceModel:
    """Encodes and decodes texts by a model file's content."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules = model.normalizer_spec
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not kinds <= {1, 2, 3, _BYTE} or _BYTE not in kinds:
            raise ValueError("only byte-pair models with byte fallback and without user-defined pieces can be read")
        if rules.remove_extra_whitespaces or not rules.escape_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep all spaces, and add one at the start, can be read")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.costs = {p.piece: -p.score for p in model.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("only models without pieces that run over a space can be read")
        self.begin, self.end = (next(i for i, p in enumerate(model.pieces) if p.piece == mark) for mark in (model.trainer_spec.bos_piece, model.trainer_spec.eos_piece))
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" for p in model.pieces]
        self.map = read_character_map(rules.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        # Where an entry may begin: a character that has one of its own, or the first two of a longer one.
        single, first, second = ("".join(sorted({re.escape(s[k]) for s in self.map if (len(s) == 1) == own})) for k, own in ((0, True), (0, False), (1, False)))
        starts = [f"[{single}]"] * bool(single) + [f"[{first}][{second}]"] * bool(first)
        self.mapped = re.compile("|".join(starts)) if starts else None
        self._words: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its characters and its end, the source character where it began."""
        parts, places, at = [SPACE], [np.zeros(1, np.int64)], 0
        while self.mapped and (found := self.mapped.search(text, at)):
            start = found.start()
            source = next((s for n in range(self.longest, 0, -1) if (s := text[start : start + n]) in self.map), None)
            plain_end = start if source is not None else start + 1
            target = "" if source is None else self.map[source]
            parts += [text[at:plain_end], target]
            places += [np.arange(at, plain_end), np.full(len(target), start)]
            at = plain_end + len(source or "")
        parts.append(text[at:])
        places.append(np.arange(at, len(text) + 1))
        return "".join(parts).replace(" ", SPACE), np.concatenate(places)

    def _merged(self, word: str) -> list[str]:
        """The word's pieces: the best pair of neighbours is joined until no two make a piece; of equal ones the first."""
        if len(word) > LONG_WORD:
            return self._merged_long(word)
        parts, cost = list(word), self.costs.get
        costs = [cost(a + b, math.inf) for a, b in zip(word, word[1:], strict=False)]
        while costs and (least := min(costs)) < math.inf:
            k = costs.index(least)
            parts[k] += parts.pop(k + 1)
            del costs[k]
            if k:
                costs[k - 1] = cost(parts[k - 1] + parts[k], math.inf)
            if k < len(costs):
                costs[k] = cost(parts[k] + parts[k + 1], math.inf)
        return parts

    def _merged_long(self, word: str) -> list[str]:
        """The same with a heap of pairs, whose time hardly grows faster than the word."""
        parts = list(word)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        pairs: list[tuple[float, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (cost := self.costs.get(parts[left] + parts[right])) is not None:
                heapq.heappush(pairs, (cost, left, right, len(parts[left]) + len(parts[right])))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while pairs:
            _, left, right, length = heapq.heappop(pairs)
            # A part that was joined to its left neighbour is empty; one that has grown makes a longer text.
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != length:
                continue
            parts[left], parts[right] = parts[left] + parts[right], ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p]

    def _word(self, word: str) -> bytes:
        """Pairs of piece id and number of characters, as unsigned 32-bit numbers."""
        pairs: list[int] = []
        for part in self._merged(word):
            if (known := self.ids.get(part)) is not None:
                pairs += (known, len(part))
            else:  # the character belongs to the last of its bytes
                for b in part.encode():
                    pairs += (self.bytes[b], 0)
                pairs[-1] = 1
        found = array("I", pairs).tobytes()
        if len(word) <= LONG_WORD:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            self._words[word] = found
        return found

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and where each piece starts and ends in the text's UTF-8 bytes."""
        if not text:
            return np.array([self.begin, self.end], "<u4"), np.zeros(2, np.int64), np.zeros(2, np.int64)
        normal, places = self.normalise(text)
        known = self._words
        pairs = np.frombuffer(b"".join([known.get(w) or self._word(w) for w in _WORDS.findall(normal)]), np.uint32).reshape(-1, 2)
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
            places = np.concatenate([[0], np.cumsum(sizes)])[places]
        bounds = places[np.concatenate([[0, 0], np.cumsum(pairs[:, 1], dtype=np.int64)])]
        ids = np.concatenate([[self.begin], pairs[:, 0], [self.end]]).astype("<u4")
        return ids, np.append(bounds[:-1], bounds[-1]), np.append(bounds[1:], bounds[-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of encoded ids; the space added at the start is taken off."""
        surfaces = self.surfaces
        return b"".join([surfaces[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, starts, ends, decoded`` of every text, ``model`` being a model file's content.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``starts`` and ``ends``
    the bytes of the text that each stands for, ``decoded`` the text that the ids
    give back. Other columns are left out; repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            start, size, found = 0, 0, []
            for end, text in enumerate(batch.column(1), 1):
                found.append(pieces.encode(text.as_py()))
                size += len(found[-1][0])
                if size >= PIECES_AT_ONCE or end == len(batch):
                    ids, starts, ends = zip(*found, strict=True)
                    offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32())
                    spans = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (starts, ends)]
                    columns = [batch.column(0).slice(start, end - start), pa.array([x.tobytes() for x in ids], pa.binary()), *spans, pa.array([pieces.decode(x) for x in ids], pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "ends", "decoded"])
                    start, size, found = end, 0, []

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, starts array<int>, ends array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and digests of all documents, and the number of source bytes that the pieces cover."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        model = file.read()
    encoded = encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), model)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.array_max("ends").alias("source_bytes"),
    )
