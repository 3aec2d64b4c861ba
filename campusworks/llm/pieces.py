"""Encoding a corpus with a SentencePiece model, and decoding it again.

The model is read once and travels with the tasks, so executors need no copy of the file. A task cuts its
texts into words, searches each distinct word once with ``piece_lattice``, and shuffles nothing.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from campusworks.llm.arrays import (
    SLICE_BYTES,
    from_list_array,
    map_texts,
    counts_to_offsets,
    slice_by_cost,
    to_bytes,
    to_list_array,
    to_struct_array,
)
from campusworks.llm.columns import with_derived_columns
from campusworks.llm.piece_lattice import Lattice, to_code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# A larger slice than usual, because each distinct word is searched once per slice.
_ENCODING_SLICE_BYTES = 2 * SLICE_BYTES
_CHARACTERS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A model in the form that tasks need. The sentencepiece library only applies its normalisation rules.

    Each id has two ``surfaces``: its usual bytes, and those at the start of a text, without the added space.
    """

    normaliser: SentencePieceProcessor
    lattice: Lattice
    piece_ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: pa.Array
    is_control: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of some texts."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalised = [
            self.normaliser.normalize(text.decode(errors="replace")) for text in raw
        ]
        characters = to_code_points("".join(normalised))
        text_offsets = counts_to_offsets([*map(len, normalised)])
        is_edge = np.ones(len(characters) + 1, bool)
        is_edge[1:-1] = self.lattice.cuts(characters)
        is_edge[text_offsets] = True
        edges = np.flatnonzero(is_edge)

        words = to_bytes(characters, edges).dictionary_encode()
        ids, offsets = from_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        ids = ids.to_numpy()
        offsets = offsets[np.searchsorted(edges, text_offsets)]
        if not len(self.byte_ids):
            ids, offsets = self._fuse_unknowns(ids, offsets)
        return to_list_array(ids, offsets, texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """The texts of some lists of ids."""
        ids, offsets = from_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        size = len(self.is_control)
        ids = np.where((ids >= 0) & (ids < size), ids, self.unknown_id)
        written = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        leading = written[np.searchsorted(written, offsets[:-1])]
        ids[leading[leading < offsets[1:]]] += size
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(ids), offsets, id_lists.is_null()), b""
        )
        texts = [
            None if text is None else text.decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, which are given as the bytes of their code points."""
        lengths = pc.binary_length(words).to_numpy() // 4
        offsets = counts_to_offsets(lengths)
        characters = np.frombuffer(words.buffers()[2] or b"", "<u4", offsets[-1])
        paths = np.empty(len(characters), np.int32)
        for length in np.unique(lengths).tolist():
            starts = offsets[:-1][lengths == length]
            step = max(_CHARACTERS_PER_BATCH // length, 1)
            for first in range(0, len(starts), step):
                places = starts[first : first + step, None] + np.arange(length)
                paths[places] = self.lattice.best_paths(characters[places])

        as_bytes = (paths == self.lattice.unknown) & bool(len(self.byte_ids))
        counts = (paths >= 0).astype(np.int64)
        counts[as_bytes] += np.searchsorted(
            [0x80, 0x800, 0x10000], characters[as_bytes], "right"
        )
        ids = np.repeat(self.piece_ids[paths], counts)
        utf8 = characters[as_bytes].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(as_bytes, counts)] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return to_list_array(ids, counts_to_offsets(counts)[offsets])

    def _fuse_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Without byte pieces, a run of unknown characters within a text is one unknown id."""
        repeats = np.zeros(len(ids) + 1, bool)
        repeats[1:-1] = (ids[1:] == self.unknown_id) & (ids[:-1] == self.unknown_id)
        repeats[offsets] = False
        kept = np.flatnonzero(~repeats[:-1])
        return ids[kept], np.searchsorted(kept, offsets)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a unigram or BPE ``.model`` file; by default ``DEFAULT_MODEL`` in the folder that ``TOKENIZER_DIR`` names.

    Models with user-defined or unused pieces are refused.
    """
    serialized = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    kinds = ModelProto.SentencePiece
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if any(entry.type in (kinds.USER_DEFINED, kinds.UNUSED) for entry in model.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported.")

    def surface(entry: ModelProto.SentencePiece, leading: bool) -> bytes:
        if entry.type == kinds.BYTE:
            return bytes.fromhex(entry.piece[3:5])
        if entry.type == kinds.NORMAL:
            return (
                entry.piece.removeprefix(_SPACE_MARK * leading)
                .replace(_SPACE_MARK, " ")
                .encode()
            )
        return (
            model.trainer_spec.unk_surface.encode()
            if entry.type == kinds.UNKNOWN
            else b""
        )

    normaliser = SentencePieceProcessor(model_proto=serialized)
    scores = {
        entry.piece: entry.score for entry in model.pieces if entry.type == kinds.NORMAL
    }
    lattice = Lattice(scores, merging=model.trainer_spec.model_type == TrainerSpec.BPE)
    ids = {entry.piece: number for number, entry in enumerate(model.pieces)}
    byte_ids = (
        [ids[f"<0x{byte:02X}>"] for byte in range(256)]
        if model.trainer_spec.byte_fallback
        else []
    )
    trims = (
        model.normalizer_spec.add_dummy_prefix
        or model.normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        normaliser=normaliser,
        lattice=lattice,
        piece_ids=np.array(
            [*map(ids.get, lattice.pieces), normaliser.unk_id()], np.int32
        ),
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=normaliser.unk_id(),
        surfaces=pa.array(
            [
                surface(entry, leading)
                for leading in (False, trims)
                for entry in model.pieces
            ]
        ),
        is_control=np.array([entry.type == kinds.CONTROL for entry in model.pieces]),
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, without start or end marks, and ``n_tokens``.

    With ``decode``, the ids are decoded again in the same pass and added as ``decoded_text``. That differs
    from the text only where the model loses something; even a lossless one reads U+2581 as a space.

    A null text has null ids and no tokens, and an empty text has an empty list. Texts and words of any
    length are encoded whole, and each repeated row on its own. Ties between pieces go as in the sentencepiece library.
    An empty table stays empty. Columns named like the results are replaced.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return to_struct_array(
            ids=ids,
            text=model.decode(ids) if decode else pa.nulls(len(ids), pa.string()),
        )

    return with_derived_columns(
        docs,
        map_texts(
            encoded,
            "struct<ids: array<int>, text: string>",
            F.col(text_col),
            slice_bytes=_ENCODING_SLICE_BYTES,
        ),
        lambda result: {
            "token_ids": result.ids,
            "n_tokens": F.coalesce(F.array_size(result.ids), F.lit(0)).cast("long"),
            **({"decoded_text": result.text} if decode else {}),
        },
    )


def decode_pieces(
    rows: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, replacing a column of that name.

    Null gives null and an empty list the empty text. Start and end marks leave no trace, an id that is null
    or out of range reads as the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for some in slice_by_cost(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield model.decode(id_lists[some])

    return rows.withColumn("decoded_text", F.arrow_udf(decoded, "string")(ids_col))
