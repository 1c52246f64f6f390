"""SentencePiece encoding and decoding of whole tables, with giant documents spread over tasks.

A text of ordinary length is encoded where it is, by the library itself. A giant one is cut
into chunks that are dealt over the cluster. A piece may lie across a cut, so each chunk first reports how good
its best path is from every piece that may cross its begin to every piece that may cross its
end. Those matrices combine into the pieces at all cuts, and then every chunk is encoded on
its own.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts, without, written
from tweetlab.llm.piece_lattice import (SPACE, Chunk, PieceModel, choose_states, encode_chunk, normal, transfer)
from tweetlab.session import ship_package

#: Characters from which a text is giant, and in one of its chunks.
CHUNK_CHARS = 32_768
_CHUNKS_AT_ONCE = 64
_LOADED: dict[int, PieceModel] = {}
#: Words that a worker remembers, and the length up to which it does.
_WORDS, _WORD_BYTES = 150_000, 64
#: Bytes of text that are split into words at once.
_BATCH_BYTES = 1 << 21


def share_model(spark: SparkSession, path: str) -> Broadcast:
    """Read a ``.model`` file on this machine and send its pieces to the executors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(PieceModel.load(path))


def _model(shared: Broadcast) -> PieceModel:
    """One model per worker process, so segments found for one task serve the next."""
    model = shared.value
    key = hash((len(model.ids), model.merges, model.unknown_score))
    return _LOADED.setdefault(key, model)


class WordEncoder:
    """Encodes texts with the library, which sees each distinct word of a batch once at most.

    Texts are split where no piece can cross, with a byte that UTF-8 never uses as the mark.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model.source)
        self._line = len(self._library.encode("\n"))
        self._space = array("i", model.piece_ids(SPACE)).tobytes()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of every text; null for null."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        turns = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _BATCH_BYTES)) + 1
        bounds = [0, *turns.tolist(), len(texts)]
        return pa.concat_arrays([self._encode_batch(texts[a:b]) for a, b in pairwise(bounds)])

    def _encode_batch(self, texts: pa.Array) -> pa.ListArray:
        spaced = pc.replace_substring(texts.cast(pa.binary()), SPACE.encode(), b" ")
        spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 0), b"",
                            pc.binary_join_element_wise(b" ", spaced, b""))
        offsets, ids = self._encode(spaced)
        return pa.ListArray.from_arrays(offsets, ids, mask=pc.is_null(texts))

    def encode_stretch(self, text: str) -> list[int]:
        """The ids of a part of a text, as pieces spell it, that starts and ends where no piece can cross."""
        return self._encode(pa.array([text.replace(SPACE, " ").encode()]))[1].to_numpy().tolist()

    def _encode(self, spaced: pa.Array) -> tuple[pa.Array, pa.Array]:
        if self._model.ends_at_spaces:
            if self._model.ends_at_lines:
                spaced = pc.replace_substring(spaced, b"\n", b"\xff\n\xff")
            spaced = pc.replace_substring(spaced, b" ", b"\xff ")
            for _ in range(2):  # The first pass leaves every other mark within a run of spaces.
                spaced = pc.replace_substring(spaced, b" \xff ", b"  ")
        split = pc.split_pattern(spaced, b"\xff")
        words = split.flatten().dictionary_encode()
        found = pc.take(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), words.indices)
        starts = np.asarray(split.offsets) - split.offsets[0].as_py()
        return pa.array(np.asarray(found.offsets)[starts]), found.values

    def _ids(self, words: list[bytes]) -> pa.ListArray:
        known = self._known
        if len(known) > _WORDS:
            known.clear()
        known[b" "] = self._space
        new = [w for w in words if w not in known]
        # The library puts a space before each text; a word that has none comes after a line break.
        asked = [(w[1:] if w[:1] == b" " else b"\n" + w).decode(errors="replace") for w in new]
        for word, ids in zip(new, self._library.encode(asked, num_threads=1), strict=True):
            known[word] = array("i", ids if word[:1] == b" " else ids[self._line:]).tobytes()
        found = [known[w] for w in words]
        for word in new:
            if len(word) > _WORD_BYTES:
                del known[word]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _cut(text: str, size: int, reach: int) -> Iterator[Chunk]:
    starts = range(0, len(text), size)
    for at in starts:
        low, end = max(0, at - reach), min(len(text), at + size)
        yield Chunk(text[low:end + reach], at - low, end - low, at == 0, end == len(text))


_CHUNK_FIELDS = "row long, chunk int, text string, begin int, end int, is_first boolean, is_last boolean"


def _giant_ids(giants: DataFrame, text: str, shared: Broadcast, chunk_chars: int) -> DataFrame:
    """``row, ids`` of giant documents, which have a unique ``row`` number."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach, rows = _model(shared).longest, []
        names = [f.split()[0] for f in _CHUNK_FIELDS.split(", ")]
        for frame in frames:
            for row, whole in zip(frame["row"], frame["text"], strict=True):
                for i, c in enumerate(_cut(normal(whole), chunk_chars, reach)):
                    rows.append((row, i, c.text, c.begin, c.end, c.is_first, c.is_last))
                    if len(rows) == _CHUNKS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    chunks = written(giants.select("row", F.col(f"`{text}`").alias("text")).mapInPandas(cut, _CHUNK_FIELDS)
                     .repartition("row", "chunk"), "chunks")
    as_chunk = lambda r: Chunk(r.text, r.begin, r.end, r.is_first, r.is_last)

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(shared)
        for frame in frames:
            found = [transfer(model, as_chunk(r)) for r in frame.itertuples()]
            yield pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "width": [m.shape[1] for m in found],
                                "matrix": [m.ravel() for m in found]})

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        chosen = choose_states([np.reshape(m, (-1, w)) for m, w in zip(frame["matrix"], frame["width"], strict=True)])
        return pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "state_in": chosen[:-1], "state_out": chosen[1:]})

    settled = (chunks.mapInPandas(weigh, "row long, chunk int, width int, matrix array<double>")
               .groupBy("row").applyInPandas(settle, "row long, chunk int, state_in int, state_out int"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(shared)
        between = WordEncoder(model).encode_stretch
        for whole in frames:
            for first in range(0, len(whole), _CHUNKS_AT_ONCE):
                frame = whole.iloc[first:first + _CHUNKS_AT_ONCE]
                ids = [np.array(encode_chunk(model, as_chunk(r), r.state_in, r.state_out, between), np.int32)
                       for r in frame.itertuples()]
                yield pd.DataFrame({"row": frame["row"].to_numpy(), "chunk": frame["chunk"].to_numpy(), "ids": ids})

    parts = chunks.join(settled, ["row", "chunk"]).mapInPandas(encode, "row long, chunk int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return parts.groupBy("row").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


class Speller:
    """Spells the text of a list of piece ids, as UTF-8."""

    def __init__(self, model: PieceModel):
        self._spelled = {i: p.replace(SPACE, " ").encode() for p, i in model.ids.items()}
        self._spelled |= {i: bytes([b]) for b, i in enumerate(model.byte_ids)}

    def decode(self, ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid:
            return None
        return b"".join(map(self._spelled.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist()))[1:]

    def gives_back(self, ids: pa.ListArray, texts: list[bytes | None]) -> list[bool]:
        """For each text, whether its ids spell it."""
        return [self.decode(one) == text for one, text in zip(ids, texts, strict=True)]


def encode_pieces(docs: DataFrame, model: Broadcast, text: str = "text", result: str = "ids",
                  chunk_chars: int = CHUNK_CHARS, lossless: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of every whole text, as the model itself would split it.

    A null text has null ids and an empty one none. Repeated rows get a list each. ``lossless``
    names a further column that says whether the ids spell the text again, which they do not
    where it holds characters that no piece and no byte covers; null ids stand for a null text.
    An input column named like a result is replaced. ``model`` comes from :func:`share_model`.
    """
    added = T.StructType([T.StructField(result, T.ArrayType(T.IntegerType()))])
    if lossless:
        added.add(lossless, T.BooleanType())

    def start():
        pieces = _model(model)
        pieces.forget()
        words, speller = WordEncoder(pieces), Speller(pieces) if lossless else None

        def apply(texts):
            ids = words.encode(pa.array(texts, pa.binary()))
            return (ids, speller.gives_back(ids, texts)) if lossless else (ids,)

        return apply

    giant = F.coalesce(F.length(f"`{text}`") > chunk_chars, F.lit(False))
    short = map_texts(docs.filter(~giant), text, added, start)
    kept = without(docs, added.names)
    whole = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]
    giants = written(docs.filter(giant).select(F.monotonically_increasing_id().alias("row"),
                                               F.col(f"`{text}`").alias("_text"), *whole), "giants")
    found = _giant_ids(giants, "_text", model, chunk_chars)
    if lossless:
        found = _checked(giants.select("row", "_text").join(found, "row"), model)
    found = giants.drop("_text").join(found, "row")
    return short.union(found.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)),
                                    *(F.col(c).alias(n) for c, n in zip(("ids", "lossless"), added.names, strict=False))))


def _checked(encoded: DataFrame, shared: Broadcast) -> DataFrame:
    """``row, ids, lossless`` from ``row, _text, ids``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(_model(shared))
        for whole in batches:
            for first in range(0, whole.num_rows, _CHUNKS_AT_ONCE):
                row, texts, ids = whole.slice(first, _CHUNKS_AT_ONCE).columns
                same = speller.gives_back(ids, texts.cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([row, ids, pa.array(same)], names=["row", "ids", "lossless"])

    return encoded.select("row", "_text", "ids").mapInArrow(check, "row long, ids array<int>, lossless boolean")


def decode_pieces(rows: DataFrame, model: Broadcast, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """``rows`` with the text that a list of piece ids spells.

    Null ids give null, no ids an empty text. Bytes that form no character are replaced by
    the replacement character. An input column named like the result is replaced.
    """
    ship_package(rows.sparkSession)
    kept = without(rows, [result])
    places, at = [rows.columns.index(c) for c in kept], rows.columns.index(ids)
    schema = T.StructType([*(rows.schema[i] for i in places), T.StructField(result, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(_model(model))
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                found = map(speller.decode, batch.column(at))
                texts = pa.array([t if t is None else t.decode(errors="replace") for t in found], pa.string())
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), texts], names=schema.names)

    return rows.mapInArrow(run, schema)
