import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from tweetlab.llm.piece_lattice import PieceModel, choose_states, encode_chunk, normal, transfer
from tweetlab.llm.sentencepiece_codec import WordEncoder, _cut, decode_pieces, encode_pieces, share_model

PARTS = ["the", "and", " ", "  ", "\n", "é", "inter", "national", "ization", " a", "ß", "日本", "😀", "x" * 20, "    " * 5,
         ".", "1234", "\t", "Hello", "tion"]


def texts(n, longest, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def merging():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram(merging, tmp_path_factory):
    """The same pieces as a unigram model, with made-up scores that fall with the rank."""
    with open(merging, "rb") as f:
        model = proto.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = 1
    for i, p in enumerate(model.pieces):
        if p.type == proto.ModelProto.SentencePiece.NORMAL:
            p.score = -((i % 9973) ** 0.5) / 7 - 3 - i * 1e-5
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def in_chunks(model, text, size, between=None):
    chunks = list(_cut(normal(text), size, model.longest))
    chosen = choose_states([transfer(model, c) for c in chunks]) if chunks else [0]
    return [i for c, a, b in zip(chunks, chosen, chosen[1:], strict=False) for i in encode_chunk(model, c, a, b, between)]


def test_merging_model_splits_as_the_library_does(merging):
    model, library = PieceModel.load(merging), sentencepiece.SentencePieceProcessor(model_file=merging)
    for t in texts(1500, 12):
        assert model.encode_parts(normal(t)) == library.encode(t), t
    for size in (3, 17, 40, 200):
        for t in texts(60, 40, size):
            assert in_chunks(model, t, size) == library.encode(t), (size, t)


def test_batches_are_encoded_as_the_library_does(merging):
    model, library = PieceModel.load(merging), sentencepiece.SentencePieceProcessor(model_file=merging)
    encoder = WordEncoder(model)
    rows = [None, "", " ", "\n", "▁ a ▁", "  a\n\n b   c \n", "a    \n     b", *texts(300, 12), None]
    want = [None if t is None else library.encode(t) for t in rows]
    assert encoder.encode(pa.array(rows)).to_pylist() == want
    assert encoder.encode(pa.array(rows)[3:9]).to_pylist() == want[3:9]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []
    for t in texts(60, 60, 5):
        assert in_chunks(model, t, 90, encoder.encode_stretch) == library.encode(t), t


def test_unigram_model_finds_paths_as_good_as_the_library_does(unigram):
    model, library = PieceModel.load(unigram), sentencepiece.SentencePieceProcessor(model_file=unigram)
    weight = lambda ids: sum(library.get_score(i) for i in ids)
    encoder = WordEncoder(model)
    for t in (t.replace("😀", "").replace("日本", "") for t in texts(300, 12)):
        want = library.encode(t)
        for got in (model.encode_parts(normal(t)), in_chunks(model, t, 23), encoder.encode(pa.array([t])).to_pylist()[0]):
            assert library.decode(got) == library.decode(want) and abs(weight(got) - weight(want)) < 1e-3, t


def test_rows_round_trip(spark, merging):
    shared = share_model(spark, merging)
    library = sentencepiece.SentencePieceProcessor(model_file=merging)
    rows = [(i, t, "x") for i, t in enumerate([*texts(60, 200), None, "", "", "the " * 9000, "y" * 3000])]
    docs = spark.createDataFrame(rows + [rows[3]], "row long, text string, IDS string")
    encoded = encode_pieces(docs, shared, chunk_chars=300, lossless="Same")
    got = decode_pieces(encoded, shared).collect()
    assert encoded.columns == ["row", "text", "ids", "Same"] and len(got) == len(rows) + 1
    for r in got:
        assert r.Same and r.decoded == r.text and r.ids == (None if r.text is None else library.encode(r.text))
    assert decode_pieces(encode_pieces(docs.limit(0), shared), shared).count() == 0
