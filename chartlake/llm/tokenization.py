"""SentencePiece encoding and decoding for BPE models with byte fallback and no text normalisation.

The `sentencepiece` package is only used to load and validate the model. Texts are split into chunks wherever no piece
can span two adjacent bytes. Each distinct chunk in a batch is encoded once with the prefix table, and Arrow gathers
the token ids.
"""

import re
from array import array
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from chartlake.llm.batches import sizes_to_offsets, get_utf8_buffers, with_arrow_columns
from chartlake.llm.prefix_table import BoundedCache, PrefixEncoder

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# A model that normalises, trims, or does not merge by score encodes this text differently from the prefix table.
_PROBE_TEXT = "  Unbelievably tokenised ﬁnal   Ｔext,\tcafé 12345 \U000e0041\n "
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """SentencePiece tokenizer. The vocabulary is serialised with tasks, so only the driver needs the model file."""

    def __init__(self, model_file: str):
        """Load the vocabulary. Raise ValueError for a model type whose output this encoder cannot reproduce."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.start_id = model.bos_id()
        self.end_id = model.eos_id()
        self._byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self._ids, self._scores, surfaces = {}, {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = piece_id, model.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        if self._ids_of(
            PrefixEncoder(self._scores).tokens(f" {_PROBE_TEXT}")
        ).tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback, a dummy prefix and no normaliser."
            )

    def encode(
        self,
        df: DataFrame,
        text_col: str = "text",
        add_start: bool = False,
        add_end: bool = True,
    ) -> DataFrame:
        """Add an `ids` column with the token ids of each full text, in linear time and without a shuffle.

        Null or empty text yields only the requested BOS and EOS ids. Merges with equal scores are applied left to
        right. Duplicate rows are preserved, empty input gives empty output, and an existing `ids` column is overwritten.
        """

        def encode_slice(texts: pa.Array) -> dict:
            return {"ids": self.encode_batch(texts, add_start, add_end)}

        return with_arrow_columns(df, text_col, encode_slice, "ids array<int>")

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a `decoded` column with the text for each list of token ids.

        Control ids and nulls produce no output, so a null list decodes to an empty string. Each invalid UTF-8 byte
        becomes U+FFFD. An out-of-vocabulary id fails the job, since it must come from a different model.
        """
        return with_arrow_columns(
            df,
            ids_col,
            lambda batch: {"decoded": self.decode_batch(batch)},
            "decoded string",
        )

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Compute `decode(encode(df))` with one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = self.encode_batch(texts, add_end=True)
            return {"ids": ids, "decoded": self.decode_batch(ids)}

        return with_arrow_columns(
            df, text_col, encode_and_decode, "ids array<int>, decoded string"
        )

    def encode_batch(
        self, texts: pa.Array, add_start: bool = False, add_end: bool = False
    ) -> pa.ListArray:
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARKER, " ")
        data, text_offsets = get_utf8_buffers(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()

        packed_ids = list(
            map(
                self._chunk_ids.__getitem__,
                chunks.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        offsets = sizes_to_offsets(
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        )
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        ).take(chunks.indices)
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)]
        if add_start:
            values = np.insert(values, offsets[:-1], self.start_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            values = np.insert(values, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, values)

    def decode_batch(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self.end_id).to_numpy()
        list_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = get_utf8_buffers(self._surfaces.take(ids))
        nonempty_indices = np.flatnonzero(np.diff(byte_offsets))
        nonempty_offsets = np.searchsorted(nonempty_indices, list_offsets)
        texts = []
        for low, high in zip(nonempty_offsets, nonempty_offsets[1:]):
            if low == high:
                texts.append("")
                continue
            start = nonempty_indices[low]
            end = nonempty_indices[high - 1] + 1
            if end - start == high - low:
                text = _decode_utf8(
                    data[byte_offsets[start] : byte_offsets[end]].tobytes()
                )
            else:
                # Decode each byte run separately, since a multi-byte character cannot span a control id.
                runs = groupby(self._surfaces.take(ids[start:end]).to_pylist(), bool)
                text = "".join(_decode_utf8(b"".join(run)) for _, run in runs)
            texts.append(text[1:] if ids[start] in self._word_starts else text)
        return texts

    def _ids_of(self, tokens: list[str]) -> array:
        ids = array("i")
        for token in tokens:
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[value] for value in token.encode())
        return ids

    @cached_property
    def _chunk_ids(self) -> BoundedCache:
        encoder = PrefixEncoder(self._scores)
        return BoundedCache(lambda chunk: self._ids_of(encoder.tokens(chunk)).tobytes())

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: those never found inside a piece or a UTF-8 character."""
        table = np.ones((256, 256), bool)
        data, piece_offsets = get_utf8_buffers(self._surfaces)
        interior_indices = np.setdiff1d(np.arange(len(data)), piece_offsets)
        table[data[interior_indices - 1], data[interior_indices]] = False
        table[:, 0x80:0xC0] = False
        return table.ravel()

    @cached_property
    def _word_starts(self) -> frozenset[int]:
        return frozenset(
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        )

    def __getstate__(self) -> dict:
        """Exclude the chunk cache from pickling, so each task builds its own automaton and caches."""
        return {
            name: value for name, value in vars(self).items() if name != "_chunk_ids"
        }


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", data.decode(errors="surrogateescape"))
