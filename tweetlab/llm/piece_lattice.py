"""SentencePiece segmentation as a best path over a text's pieces, whole or in chunks.

A path's weight is the sum of its steps. For a unigram model a step weighs what its piece
scores. For a byte-pair model every step that merging could have left weighs nothing and any
other minus infinity: a segmentation is the one that merging gives exactly when it gives each
two neighbouring pieces for those two alone. Either way the best path is the model's own
segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

SPACE = "▁"
#: Bounds of what a worker remembers: segments, their beginnings, and pairs of pieces.
_SEGMENTS, _BEGINNINGS, _PAIRS = 50_000, 200_000, 200_000
_NONE = -np.inf


@dataclass
class PieceModel:
    """The pieces of a SentencePiece model with their ids and scores."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    merges: bool
    unknown_score: float
    source: bytes = field(default=b"", repr=False)
    longest: int = 0
    #: Whether no piece reaches from a word over the space after it, or over a line break.
    ends_at_spaces: bool = False
    ends_at_lines: bool = False
    _neighbours: dict[tuple[str, str], float] = field(default_factory=dict, repr=False)
    _segments: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)
    _joins: dict[str, tuple[float, str, str] | None] = field(default_factory=dict, repr=False)
    _ends: dict[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        inner = {a + b for p in self.ids for a, b in zip(p, p[1:], strict=False)}
        joined = {c for pair in inner for c in pair}
        self.ends_at_spaces = spaces = not any(p[1] == SPACE and p[0] != SPACE for p in inner)
        self.ends_at_lines = "\n" not in joined
        line = "\n" if self.ends_at_lines else ""
        self._parts = re.compile(f"\n|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" if spaces else r"(?s).+")
        self._cuts = re.compile(f"(?<=[^{SPACE}])(?={SPACE})" + (r"|(?<=\n)|(?=\n)" if line else "")) if spaces else None

    def forget(self) -> None:
        """Free what was remembered from texts encoded so far."""
        for remembered in (self._neighbours, self._segments, self._ends):
            remembered.clear()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file of the unigram or the byte-pair kind, without text rewriting rules."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(path, "rb") as f:
            source = f.read()
        model = proto.ModelProto.FromString(source)
        spec, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError(f"{path} rewrites texts before it splits them")
        kind = model.trainer_spec.model_type
        if kind not in (1, 2):
            raise ValueError(f"{path} is neither a unigram nor a byte-pair model")
        plain = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        by_byte = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        return cls({p: i for p, (i, _) in plain.items()}, {p: s for p, (_, s) in plain.items()},
                   [by_byte.get(f"<0x{b:02X}>", unknown) for b in range(256)], kind == 2,
                   min(s for _, s in plain.values()) - 10, source)

    def merged(self, text: str, joins: list[tuple[str, str]] | None = None) -> list[str]:
        """Neighbours joined in order of score, the leftmost first among equals, while a piece results.

        ``joins`` gets every pair that was joined.
        """
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            if joins is not None:
                joins.append((parts[i], parts[i + 1]))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def step(self, before: str, piece: str) -> float:
        """The weight of ``piece`` after ``before``, which is empty at the start of a text."""
        if not self.merges:
            return self.scores.get(piece, self.unknown_score)
        key = (before, piece)
        weight = self._neighbours.get(key)
        if weight is None:
            if len(self._neighbours) >= _PAIRS:
                self._neighbours.clear()
            weight = self._neighbours[key] = 0.0 if self.stay_apart(before, piece) else _NONE
        return weight

    def _halves(self, piece: str) -> tuple[float, str, str] | None:
        """When a piece is joined (its negated score) and from what; None if merging never gives it."""
        if piece not in self._joins:
            joins: list[tuple[str, str]] = []
            whole = self.merged(piece, joins) == [piece]
            self._joins[piece] = ((-self.scores[piece], *joins[-1]) if joins else (_NONE, piece, piece)) if whole else None
        return self._joins[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives exactly these two.

        Both are taken apart in the reverse order of their joins. At no time may the parts at
        the border have been a pair that was due before the next join on either side.
        """
        a, b = self._halves(left) if left else (_NONE, "", ""), self._halves(right)
        if a is None or b is None:
            return False
        if not left:
            return True
        if not left.strip(SPACE) and not right.strip(SPACE):
            return self.merged(left + right) == [left, right]
        due, ties = np.inf, False
        while True:
            score = self.scores.get(left + right)
            if score is not None and (-score < due or ties and -score == due):
                return False
            if a[0] == b[0] == _NONE:
                return True
            if a[0] > b[0]:
                due, ties, left = a[0], False, a[2]
                a = self._halves(left)
            else:
                due, ties, right = b[0], True, b[1]
                b = self._halves(right)

    def walk(self, text: str, first: int, before: str, weight: float = 0.0) -> tuple[list[float], list[str | None]]:
        """Best weight and last piece of the paths from ``first`` to every later place of ``text``.

        Merging gives every stretch one segmentation, so its first path found is its only one.
        """
        size, longest, ids, known = len(text), self.longest, self.ids, self._neighbours.get
        best, last = [_NONE] * (size + 1), [None] * (size + 1)
        best[first], last[first] = weight, before
        for end in range(first + 1, size + 1):
            for start in range(max(first, end - longest), end):
                prior = last[start]
                if prior is None:
                    continue
                piece = text[start:end]
                if piece not in ids and end - start > 1:
                    continue
                step = known((prior, piece))
                total = best[start] + (self.step(prior, piece) if step is None else step)
                if total > best[end]:
                    best[end], last[end] = total, piece
                    if self.merges:
                        break
        return best, last

    def last_pieces(self, text: str) -> list[str | None]:
        """The last piece of each beginning of a segment.

        For a merging model it depends on nothing that follows, so words that begin alike share it.
        """
        if not self.merges or len(text) > 64:
            return self.walk(text, 0, "")[1]
        known, last, done = self._ends, [None] * (len(text) + 1), 0
        last[0] = ""
        while done < len(text) and (piece := known.get(text[:done + 1])) is not None:
            done += 1
            last[done] = piece
        if len(known) + len(text) > _BEGINNINGS:
            known.clear()
        ids, longest, pair = self.ids, self.longest, self._neighbours.get
        for end in range(done + 1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                prior = last[start]
                if prior is None:
                    continue
                piece = text[start:end]
                if piece in ids or end - start == 1:
                    step = pair((prior, piece))
                    if (self.step(prior, piece) if step is None else step) == 0:
                        last[end] = known[text[:end]] = piece
                        break
        return last

    def piece_ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]

    def trace(self, last: list[str | None], first: int, end: int) -> list[int]:
        """Ids of the pieces that led from ``first`` to ``end``."""
        pieces = []
        while end > first:
            pieces.append(last[end])
            end -= len(last[end])
        return [i for p in reversed(pieces) for i in self.piece_ids(p)]

    def encode_parts(self, text: str) -> list[int]:
        """Ids of a text that starts and ends where no piece can cross."""
        out: list[int] = []
        known = self._segments
        for part in self._parts.findall(text):
            ids = known.get(part)
            if ids is None:
                ids = tuple(self.trace(self.last_pieces(part), 0, len(part)))
                if len(part) <= 64:
                    if len(known) >= _SEGMENTS:
                        known.clear()
                    known[part] = ids
            out += ids
        return out

    def weigh_parts(self, text: str) -> float:
        return 0.0 if self.merges else sum(self.walk(p, 0, "")[0][-1] for p in self._parts.findall(text))

    def cuts(self, text: str, begin: int = 0) -> tuple[int, int] | None:
        """The first (from ``begin`` on) and the last place in ``text`` that no piece can cross."""
        places = [m.start() for m in self._cuts.finditer(text, begin)] if self._cuts else []
        return (places[0], places[-1]) if places else None


def normal(text: str) -> str:
    """The text as pieces spell it: a mark for every space, and one before the first word."""
    return SPACE + text.replace(" ", SPACE) if text else ""


@dataclass(frozen=True)
class Chunk:
    """``text[begin:end]`` of a longer text, with ``text`` reaching a piece's length to both sides."""

    text: str
    begin: int
    end: int
    is_first: bool
    is_last: bool


def states(model: PieceModel, text: str, border: int, outermost: bool) -> list[tuple[int, int]]:
    """Pieces, as start and end in ``text``, that a path may have across ``border`` or end there with.

    At the outer ends of the whole text only the empty piece stands.
    """
    if outermost:
        return [(border, border)]
    return [(a, b) for a in range(max(0, border - model.longest), border)
            for b in range(border, min(len(text), a + model.longest) + 1)
            if text[a:b] in model.ids or b - a == 1]


def transfer(model: PieceModel, chunk: Chunk) -> np.ndarray:
    """Best weight from every state at a chunk's begin to every state at its end.

    A state's own piece is paid for by the chunk that it starts in; one that reaches over a
    whole short chunk is the state at both borders. Where the chunk has a
    place that no piece can cross, all paths run through it, and only the stretches before
    the first and after the last such place are walked for every state.
    """
    t = chunk.text
    into, out = states(model, t, chunk.begin, chunk.is_first), states(model, t, chunk.end, chunk.is_last)
    matrix = np.full((len(into), len(out)), _NONE)
    cut = model.cuts(t[:chunk.end], chunk.begin + model.longest)
    if cut and cut[1] < chunk.end:
        low, high = cut
        body = model.weigh_parts(t[low:high])
        tail = model.walk(t[:chunk.end], high, "")
        ends = np.array([_arrive(model, tail, t, s, chunk.end) for s in out])
        for i, (a, b) in enumerate(into):
            matrix[i] = model.walk(t[:low], b, t[a:b])[0][low] + body + ends
        return matrix
    for i, (a, b) in enumerate(into):
        if b >= chunk.end and not chunk.is_last:
            matrix[i] = [0.0 if s == (a, b) else _NONE for s in out]
            continue
        found = model.walk(t[:chunk.end], b, t[a:b])
        matrix[i] = [_arrive(model, found, t, s, chunk.end) for s in out]
    return matrix


def _arrive(model: PieceModel, found: tuple[list[float], list[str | None]], text: str, state: tuple[int, int],
            border: int) -> float:
    best, last = found
    a, b = state
    if a == b:
        return best[border]
    return best[a] + model.step(last[a], text[a:b]) if best[a] != _NONE else _NONE


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The transfer matrix of two stretches in a row: a product with maximum for sum and sum for product."""
    return (first[:, :, None] + second[None]).max(1)


def choose_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every border of the best path, from prefix products and one look back."""
    reached = [np.zeros((1, 1))]
    for m in matrices:
        reached.append(combine(reached[-1], m))
    chosen = [int(reached[-1][0].argmax())]
    for m, before in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        chosen.append(int((before[0] + m[:, chosen[-1]]).argmax()))
    return chosen[::-1]


def encode_chunk(model: PieceModel, chunk: Chunk, state_in: int, state_out: int,
                 between: Callable[[str], list[int]] | None = None) -> list[int]:
    """Ids of the pieces that start in a chunk, given the states at its borders.

    ``between`` encodes the stretch from the first to the last place that no piece can cross,
    which is the same for all states; without it that stretch is traced like the rest.
    """
    t = chunk.text
    a, b = states(model, t, chunk.begin, chunk.is_first)[state_in]
    c, d = states(model, t, chunk.end, chunk.is_last)[state_out]
    if b >= chunk.end and not chunk.is_last:
        return []
    own = model.piece_ids(t[c:d]) if d > c else []
    cut = model.cuts(t[b:c])
    if not cut:
        return model.trace(model.walk(t[:c], b, t[a:b])[1], b, c) + own
    low, high = b + cut[0], b + cut[1]
    return (model.trace(model.walk(t[:low], b, t[a:b])[1], b, low) + (between or model.encode_parts)(t[low:high])
            + model.trace(model.walk(t[:c], high, "")[1], high, c) + own)
