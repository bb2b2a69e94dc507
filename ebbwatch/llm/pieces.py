"""SentencePiece BPE encoding and decoding that matches the library's token ids exactly.

The library is only used to load the model. Each task splits its texts into words, applies
vectorised BPE merges to the distinct words (see `merge_rounds`) and reassembles the ids per text.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from ebbwatch.llm.arrays import lengths_to_offsets, slices_by_size, concat_ranges
from ebbwatch.llm.batches import split_bytes, flatten_bytes, text_chunks
from ebbwatch.llm.columns import text_or_empty, with_struct_fields
from ebbwatch.llm.merge_rounds import MergeTable

_CHUNK_BYTES = 3 << 20
_CHUNK_IDS = 1 << 20
# SentencePiece's meta symbol for a space.
_SPACE_MARK = "\u2581"
# Synthetic text used to detect whether a model normalises characters or whitespace.
_PROBE_TEXT = (
    "  The \ufb01rst\t\uff21  e\u0301té 1234 internationalisation\n漢\U000e0100 "
)
# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each text into a `token_ids` column, without BOS or EOS ids. Does not shuffle.

    The model file is read on the driver and shipped with the tasks. It must be a BPE model with
    byte fallback and no normalisation; other models are rejected.

    Null or empty texts yield an empty array. Long texts and words are not truncated. Ties in merge
    rank go to the leftmost pair. Duplicate rows are preserved, and empty input yields empty output.
    Other columns, including nulls, pass through unless they share a name with an output column.
    """
    model = _read_model(model_path)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_codec(model).encode, text_chunks(batches, _CHUNK_BYTES))

    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(text_or_empty())))


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    Null or empty arrays decode to an empty string. Null and control ids within an array produce no
    text. Out-of-vocabulary ids decode as the unknown piece.
    """
    model = _read_model(model_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk_slice in slices_by_size(_list_lengths(ids), _CHUNK_IDS):
                yield _get_codec(model).decode(ids[chunk_slice])

    return df.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Apply `encode` followed by `decode` in a single Python UDF."""
    model = _read_model(model_path)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_codec(model)
        for ids in map(codec.encode, text_chunks(batches, _CHUNK_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    result_struct = round_trip_udf(make_valid_utf8(text_or_empty()))
    return with_struct_fields(docs, result_struct, ["token_ids", "decoded"])


class PieceCodec:
    """Vectorised SentencePiece encoder and decoder backed by vocabulary lookup arrays."""

    def __init__(self, model: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        vocab_ids = range(sp.get_piece_size())
        self._unknown = sp.unk_id()
        self._is_control = np.array([sp.is_control(i) for i in vocab_ids])
        self._byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special_ids = {
            self._unknown,
            *self._byte_ids,
            *np.flatnonzero(self._is_control),
        }
        normal_ids = (i for i in vocab_ids if i not in special_ids)
        vocab = {sp.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in normal_ids}

        # Two pieces can merge if their concatenation is in the vocabulary; higher scores go first.
        ranks = np.unique([-sp.get_score(i) for i in vocab_ids], return_inverse=True)[1]
        self._merges = MergeTable(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (
                    int(ranks[merged_id]),
                    merged_id,
                )
                for piece, merged_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        self._character_ids = np.full(0x110000, -1, np.int32)
        self._opens_word = np.zeros(len(vocab_ids), bool)
        surfaces = [b""] * len(vocab_ids)
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        for piece, piece_id in vocab.items():
            surfaces[piece_id], self._opens_word[piece_id] = (
                piece.encode(),
                piece[0] == " ",
            )
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        surfaces[self._unknown] = sp.decode([self._unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

        is_supported = all(
            " " not in p.lstrip(" ") and vocab.keys() >= set(p) for p in vocab
        )
        if not is_supported or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != sp.encode(_PROBE_TEXT):
            raise ValueError(
                "expected a BPE model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], 0x20)
        offsets = offsets + lengths_to_offsets(has_text)

        # Spaces only occur at the start of a piece, so no merge crosses the start of a space run.
        is_space = np.append(data == 0x20, False)
        is_word_boundary = is_space & ~np.roll(is_space, 1)
        is_word_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()

        ids, lengths = self._merges.merge(*self._symbols(words.dictionary))
        word_idx = words.indices.to_numpy()
        token_ids = ids[
            concat_ranges(lengths_to_offsets(lengths)[word_idx], lengths[word_idx])
        ]
        id_offsets = lengths_to_offsets(lengths[word_idx])[
            np.searchsorted(word_offsets, offsets)
        ]
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), token_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        ids = pc.fill_null(flat_ids, 0).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        is_emitted = ~self._is_control[ids] & flat_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        ids = ids[is_emitted]
        emitted_offsets = lengths_to_offsets(is_emitted)
        id_offsets = emitted_offsets[lengths_to_offsets(_list_lengths(id_lists))]

        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        # Strip the dummy prefix space added during encoding.
        has_prefix = np.append(self._opens_word[ids], False)[id_offsets[:-1]]
        starts = piece_offsets[id_offsets[:-1]] + has_prefix
        ends = piece_offsets[id_offsets[1:]]
        # Bytes separated by a control id must not combine into one character.
        breaks = piece_offsets[emitted_offsets[:-1][~is_emitted]]
        break_ranges = zip(
            np.searchsorted(breaks, starts), np.searchsorted(breaks, ends), strict=True
        )
        texts = (
            "".join(
                _decode_utf8(data[a:b].tobytes())
                for a, b in pairwise([start, *breaks[i:j], end])
            )
            for start, end, (i, j) in zip(starts, ends, break_ranges, strict=True)
        )
        return pa.array(texts, pa.string())

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids and the symbol count of each word.

        Each character is one symbol; out-of-vocabulary characters fall back to one per byte.
        """
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        is_symbol = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)[is_symbol]
        return symbols, np.diff(lengths_to_offsets(is_symbol)[offsets])


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _read_model(path: str) -> bytes:
    """Read the model file and validate it on the driver before any task starts."""
    model = Path(path).read_bytes()
    _get_codec(model)
    return model


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
