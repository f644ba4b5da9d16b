"""Unigram models, with a small model file written by hand: made-up pieces and scores."""

import random
import struct

import sentencepiece

from scigraph.llm import piece_codec
from scigraph.llm.piece_codec import BYTE, CONTROL, NORMAL, UNKNOWN, UNUSED


def _number(field: int, value: int) -> bytes:
    out, value = bytes(), value
    for part in (field << 3, value):
        while part > 127:
            out, part = out + bytes([part & 127 | 128]), part >> 7
        out += bytes([part])
    return out


def _block(field: int, data: bytes) -> bytes:
    head, size = _number(field, 0)[:-1], len(data)
    head = head[:-1] + bytes([head[-1] | 2])
    while size > 127:
        head, size = head + bytes([size & 127 | 128]), size >> 7
    return head + bytes([size]) + data


def model_file(pieces: list[tuple[str, float, int]]) -> bytes:
    body = b"".join(_block(1, _block(1, t.encode()) + bytes([2 << 3 | 5]) + struct.pack("<f", s) + _number(3, k)) for t, s, k in pieces)
    return body + _block(2, _number(3, 1) + _number(35, 1)) + _block(3, _number(3, 1) + _number(4, 0))


def test_texts_that_spell_control_pieces(tmp_path, spark):
    rng = random.Random(5)
    words = ["▁", *"abcdehlo<>/sx014", "▁he", "llo", "▁hello", "<s", "</", "s>", "ab", "abc", "0x", "▁<"]
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL), ("[end]", 0.0, CONTROL), ("hel", -0.1, UNUSED),
              *[(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)], *[(w, -rng.uniform(2, 9), NORMAL) for w in words]]
    data = model_file(pieces)
    peer = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ["<s> hello </s>", "<0x41>", "a<0x41>b", "[end]", "hello hel", "héllo", "<unk>", " a  b ", "<", "<<s>>"]
    texts += ["".join(rng.choice(["<s>", "</s>", "<0x41>", "a", "b", "c", " ", "hello", "é", "<"]) for _ in range(12)) for _ in range(200)]
    own = piece_codec.build_tokenizer(data)
    assert [own.encode(t, add_special_tokens=False).ids for t in texts] == peer.encode(texts)

    path = tmp_path / "unigram.model"
    path.write_bytes(data)
    rows = piece_codec.encode_documents(spark.createDataFrame([(t,) for t in texts], "text string"), str(path), verify=True)
    assert rows.where("NOT parity OR NOT round_trip").count() == 0
    assert [r["text"] for r in piece_codec.decode_documents(rows, str(path)).collect()] == texts
