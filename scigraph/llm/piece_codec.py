"""Encoding text with SentencePiece models on the tokenizers library.

The model file is a protocol buffer.  It is parsed here and rebuilt as a
tokenizer: the normaliser with its character map, the marker that stands for a
space, the vocabulary with its scores (unigram models) or the merges that the
scores imply (pair-merging models), and the bytes used for characters outside
the vocabulary.

No token of such models reaches from one word into the next word's space, so
words are encoded one by one and a worker process remembers the common ones.

Null and empty texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from scigraph.llm.partitions import use_small_batches

SPACE = "▁"
# Stands for "<" inside unigram models; not a character that texts may exchange.
LESS_THAN = "\uFDD0"
UNIGRAM, PAIR_MERGING = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass
class PieceModel:
    """What a model file says about its tokenizer."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                                 piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.char_map = rules.get(2, b"")
            model.add_dummy_prefix = bool(rules.get(3, 1))
            model.remove_extra_whitespaces = bool(rules.get(4, 1))
    if model.kind not in (UNIGRAM, PAIR_MERGING):
        raise ValueError("only unigram and pair-merging models are supported")
    return model


def implied_merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """The merges of a pair-merging model: every split of a piece into two pieces, best score first."""
    ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = []
    for text, i in ids.items():
        for cut in range(1, len(text)):
            left, right = ids.get(text[:cut]), ids.get(text[cut:])
            if left is not None and right is not None:
                found.append((-pieces[i][1], left, right, text[:cut], text[cut:]))
    return [(left, right) for *_, left, right in sorted(found)]


def unigram_vocabulary(pieces: list[tuple[str, float, int]]) -> list[tuple[str, float]]:
    """Pieces and scores in which no text can spell a control, byte or unused piece.

    These pieces hold a "<", which normal pieces and texts have as another sign.
    """
    out = []
    for text, score, kind in pieces:
        if kind == NORMAL:
            out.append((text.replace("<", LESS_THAN), score))
        elif kind in (BYTE, USER_DEFINED):
            out.append((text, 0.0))
        else:
            out.append(("<" + text, 0.0))
    return out


def build_tokenizer(data: bytes):
    """A tokenizer of the tokenizers library that encodes like the SentencePiece model in ``data``.

    Of two ways to cut a text whose scores differ by a rounding error only, a
    unigram model may take the other one than the SentencePiece library, which
    adds scores in single precision.
    """
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    model = parse_model(data)
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram(unigram_vocabulary(model.pieces), unknown, model.byte_fallback)
    else:
        core = models.BPE({text: i for i, (text, _, _) in enumerate(model.pieces)}, implied_merges(model.pieces),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.kind == UNIGRAM:
        steps.append(normalizers.Replace("<", LESS_THAN))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    plain = [AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == USER_DEFINED]
    if plain:
        tokenizer.add_tokens(plain)
    strip = [decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), *([decoders.Replace(LESS_THAN, "<")] if model.kind == UNIGRAM else []), *([decoders.ByteFallback()] if model.byte_fallback else []), decoders.Fuse(), *strip])
    return tokenizer


def words_stand_alone(model: PieceModel) -> bool:
    """Whether texts can be cut before their spaces without changing any token."""
    return not (model.char_map or model.remove_extra_whitespaces) and model.add_dummy_prefix and not any(
        re.search(f"[^{SPACE}]{SPACE}", text) for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


class _WordEncoder:
    """Encodes texts from words that it has seen, and new words in batches.

    At most about ``most`` words are remembered.  Once half of them are new, the
    words that did not occur again since the last time are forgotten, so common
    words stay and the many that occur once take little memory.  Words that do
    not decode to themselves, and words for which the SentencePiece library gives
    other ids, are remembered apart.
    """

    def __init__(self, data: bytes, verify: bool, most: int = 800_000):
        self.tokenizer, self.most = build_tokenizer(data), most
        self.known, self.older, self.changed, self.differing = {}, {}, set(), set()
        self.cut = re.compile(" +[^ ]*").findall if words_stand_alone(parse_model(data)) else lambda text: [text]
        self.peer = None
        if verify:
            import sentencepiece

            self.peer = sentencepiece.SentencePieceProcessor(model_proto=data)

    def _learn(self, words: list[str]) -> None:
        # The tokenizer puts the first space back, except before nothing: a last, lone space.
        bare = [w[1:] for w in words]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(bare, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        peers = self.peer.encode(bare, num_threads=1) if self.peer else ids
        for word, text, own, back, peer in zip(words, bare, ids, decoded, peers):
            if word == " ":
                own = [self.tokenizer.token_to_id(SPACE)]
            self.known[word] = array("i", own).tobytes()
            if back != text:
                self.changed.add(word)
            if own != peer and word != " ":
                self.differing.add(word)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool, bool]]:
        """The ids as 32-bit integers, whether they decode to the text, and whether the library agrees."""
        cut = [self.cut(" " + t) if t else [] for t in texts]
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known
            self.changed &= self.older.keys()
            self.differing &= self.older.keys()
        new = {w for words in cut for w in words if w not in self.known}
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self._learn(list(new - again))
        find = self.known.__getitem__
        return [(b"".join(map(find, words)), not self.changed or self.changed.isdisjoint(words),
                 not self.differing or self.differing.isdisjoint(words)) for words in cut]


@lru_cache(maxsize=1)
def _process_encoder(data: bytes, verify: bool, most: int) -> _WordEncoder:
    """The encoder of this worker process, which its tasks share one after the other."""
    return _WordEncoder(data, verify, most)


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", verify: bool = False,
                     remembered: int = 800_000, rows_at_once: int = 256) -> DataFrame:
    """Add ``token_ids`` and ``round_trip``, whether the ids decode to the text again.

    With ``verify`` every word is also encoded by the SentencePiece library, and
    ``parity`` says whether both gave the same ids.  Columns of these names are
    replaced.  The model file is read here, once, and sent with the tasks.

    Each worker process remembers up to about ``remembered`` words and encodes the new words
    of ``rows_at_once`` texts together.  Less of both takes less memory and more
    time; the ids are the same.
    """
    with open(model_file, "rb") as f:
        data = f.read()
    added = ["token_ids", "round_trip", *(["parity"] if verify else [])]
    docs = docs.drop("token_ids", "round_trip", "parity")
    kinds = [ArrayType(IntegerType()), BooleanType(), BooleanType()]
    schema = StructType([*docs.schema.fields, *map(StructField, added, kinds)])

    def encode(batches):
        # Tasks already use every core; threads of the library would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _process_encoder(data, verify, remembered)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                found = encoder.encode([t or "" for t in batch.column(text_col).to_pylist()])
                offsets = np.cumsum([0, *(len(f[0]) // 4 for f in found)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join([f[0] for f in found]), dtype=np.int32))
                new = [pa.ListArray.from_arrays(offsets, ids), pa.array([f[1] for f in found], pa.bool_()),
                       pa.array([f[2] for f in found], pa.bool_())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new[:len(added)]], names=[*batch.schema.names, *added])

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, model_file: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Set ``text_col`` to the text that the token ids stand for; null ids give an empty text."""
    with open(model_file, "rb") as f:
        data = f.read()
    held = {}

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        if not held:
            held["own"] = build_tokenizer(data)
        return pd.Series(held["own"].decode_batch([[] if x is None else list(x) for x in ids], skip_special_tokens=False))

    return docs.withColumn(text_col, decode(ids_col))


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Per document: token count, a digest of the ids, whether decoding gives the text back, and parity."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    use_small_batches(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, model_file, verify=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        "round_trip", "parity")
