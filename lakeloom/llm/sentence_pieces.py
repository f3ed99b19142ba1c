"""Encode texts into SentencePiece ids and back, by a streaming Viterbi search.

The model merges pairs of pieces, best score first.  A row of pieces is what it
makes of a text if merging would leave each piece and the one before it as they
are.  So for every boundary just one last piece comes into question, and the
search finds it from the boundaries before.  It keeps a window no longer than the
longest piece.  Whenever all paths that are still alive lead back to one
boundary, everything before it is final: its ids are committed and the window
moves on.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = float("-inf")
RUNS_KEPT = 700_000
RUN_LENGTH_KEPT = 100
PAIRS_KEPT = 2_000_000
ENCODED = "doc_id long, ids array<int>, n_ids long, exact boolean"


class Pieces:
    """A model's pieces, scores and byte pieces; ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(source.vocab_size()) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.names = [source.id_to_piece(i) for i in range(source.vocab_size())]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: source.get_score(i) for i in plain}
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(source.vocab_size()) if source.is_byte(i)}
        self.longest = max(map(len, self.ids))
        # Every beginning of a piece, by its first character: what may follow, and its name and ids where it is a piece itself.
        self.begins: dict[str, list] = {}
        for name, i in self.ids.items():
            follow = self.begins
            for character in name:
                begin = follow.setdefault(character, [{}, None, None])
                follow = begin[0]
            begin[1:] = name, (i,)
        self.unknown = source.unk_id()
        self.pairs: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_pairs = 0
        # Characters by number (0: in no longer piece), and which of them stand side by side in a piece.
        beside = {p[n : n + 2] for p in self.ids for n in range(len(p) - 1)}
        kinds = {c: n for n, c in enumerate(sorted(set("".join(beside))), 1)}
        self.kinds = np.zeros(max(map(ord, kinds), default=0) + 2, np.int32)
        self.kinds[[ord(c) for c in kinds]] = [*kinds.values()]
        self.beside = np.zeros((len(kinds) + 1, len(kinds) + 1), bool)
        for a, b in beside:
            self.beside[kinds[a], kinds[b]] = True
        self.runs: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # The bytes of all pieces end to end, for decoding.
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        spelled = [values.get(i) or name.replace(SPACE, " ").encode() for i, name in enumerate(self.names)]
        self.size = np.array([len(b) for b in spelled])
        self.start = np.cumsum(self.size) - self.size
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def fallback(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in character.encode()) if self.bytes else (self.unknown,)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: merges the pair with the best score, the first of equals, until none is left."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            scores[max(at - 1, 0) : at + 2] = [score(parts[i] + parts[i + 1], NEVER) for i in (at - 1, at) if 0 <= i < len(parts) - 1]
        return parts

    def _lasts(self, before: str, name: str) -> bool:
        """Whether merging leaves the piece ``name`` after ``before`` (empty at the start) as it is."""
        if self.n_pairs >= PAIRS_KEPT:
            self.pairs.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        lasts = self.pairs[before][name] = self.merged(before + name) == [p for p in (before, name) if p]
        return lasts

    def search(self, text: str) -> Iterator[int]:
        """Ids of ``text``, committed as soon as they are final."""
        longest, begins, pairs, size = self.longest, self.begins, self.pairs, len(text)
        done, last, back, ids = 0, [""], [0], [()]  # by boundary, counted from the last final one
        for start in range(size):
            at = start - done
            if at >= longest:  # a full window: look for a boundary that all paths share
                final = 0
                if len(last) == at + 1:
                    final = at  # no piece crosses this one
                elif at % longest == 0:
                    final = self._meet(back, at)
                if final:
                    yield from self._path(back, ids, final)
                    done, at = done + final, at - final
                    last, ids = last[final:], ids[final:]
                    back = [max(0, b - final) for b in back[final:]]
            before, first, to, end = last[at], text[start], at, start
            known, reached = pairs[before], len(last)
            begin = begins.get(first)
            if begin is None or begin[1] is None:
                begin = begin[0] if begin else {}, first, self.fallback(first)
            while begin:
                follow, name, piece = begin
                to += 1
                end += 1
                if to == reached:
                    reached += 1
                    last.append(None)
                    back.append(at)
                    ids.append(())
                if piece and last[to] is None:
                    lasts = known.get(name)
                    if lasts or lasts is None and self._lasts(before, name):
                        last[to], back[to], ids[to] = name, at, piece
                if end == size:
                    break
                begin = follow.get(text[end])
        yield from self._path(back, ids, len(text) - done)

    @staticmethod
    def _meet(back: list[int], at: int) -> int:
        """The last boundary that the best paths to all boundaries from ``at`` on have in common."""
        alive = set(range(at, len(back)))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last])
        return alive.pop()

    @staticmethod
    def _path(back: list[int], ids: list[tuple], end: int) -> Iterator[int]:
        parts = []
        while end > 0:
            parts.append(ids[end])
            end = back[end]
        for part in reversed(parts):
            yield from part

    def _run(self, run: str) -> bytes:
        """Ids of a run.  Short ones are remembered; when they are many, those not met for long are forgotten."""
        ids = self.older.get(run)
        if ids is None:
            ids = np.array([*self.search(run)], np.int32).tobytes()
        if len(run) <= RUN_LENGTH_KEPT:
            if len(self.runs) >= RUNS_KEPT // 2:
                self.runs, self.older = {}, self.runs
            self.runs[run] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; runs between boundaries that every path shares are looked up once.

        Such a boundary lies between any two characters that no piece has side by side.
        """
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        kinds = self.kinds[np.minimum(np.frombuffer(marked.encode("utf-32-le"), np.uint32), len(self.kinds) - 1)]
        cuts = (np.flatnonzero(~self.beside[kinds[:-1], kinds[1:]]) + 1).tolist()
        runs = [marked[a:b] for a, b in zip([0, *cuts], [*cuts, len(marked)])]
        return np.frombuffer(b"".join([self.runs.get(r) or self._run(r) for r in runs]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        size = self.size[ids]
        at = np.repeat(self.start[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.spelled[at].tobytes().decode(errors="replace")[1:]


def kept_pieces(model: bytes) -> Pieces:
    """One ``Pieces`` for each worker process, so that later tasks know the runs and pairs of earlier ones.

    Spark loads this module anew for every task, so what should last is held in a module of its own.
    """
    kept = sys.modules.setdefault("lakeloom_kept_pieces", ModuleType("lakeloom_kept_pieces"))
    if getattr(kept, "model", None) != model:
        kept.model, kept.pieces = model, Pieces(model)
    return kept.pieces


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, their number ``n_ids``, and ``exact``: whether decoding gives the text back.

    The ids are those of the model's own encoder for byte-pair models.  No normalisation is applied: case, white space and line breaks stay, and
    characters without a piece become byte pieces.  ``exact`` is false only
    for texts that hold the space mark U+2581 itself, or where the model has
    no byte pieces.  NULL text gives NULL ids, an empty text no ids; repeated rows are
    encoded each, and an empty table gives no rows.  The search itself needs memory
    for one window, but a document's text and ids are held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept_pieces(model)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part["text"].to_pylist()
                ids = [None if t is None else pieces.encode(t) for t in texts]
                exact = [None if t is None else pieces.decode(i) == t for t, i in zip(texts, ids, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array([None if i is None else len(i) for i in ids], pa.int64()), pa.array(exact, pa.bool_())], names=["doc_id", "ids", "n_ids", "exact"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)
