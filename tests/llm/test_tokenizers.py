"""Test token counts and SentencePiece IDs against the reference libraries on synthetic text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from ebbwatch.llm.pieces import PieceCodec, decode, encode, round_trip
from ebbwatch.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, tokenizer_path
from ebbwatch.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

EDGE_CASE_STRINGS = [
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u2581",
    ),
    *(
        "'s",
        "'",
        "\u0301",
        "Σ",
        "é",
        "the",
        "aaa",
        "123",
        "...",
        "漢",
        "。",
        "\U0001f4c1",
    ),
    *("\0", "\ufffd", "\ufeff", "<s>", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=25).map(
        "".join
    ),
    min_size=1,
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(max_examples=400, deadline=None, database=None)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(
    scope="module", params=[COUNTING_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL]
)
def counting(request, library):
    """Return a tokenizer path, its TokenCounter, and a reference count function for full texts."""
    path = Path(tokenizer_path(request.param))
    counter = TokenCounter(path.read_bytes(), path.suffix, batch_bytes=16)
    if path.suffix == ".model":
        return str(path), counter, lambda text: len(library.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return (
        str(path),
        counter,
        lambda text: len(tokenizer.encode(text, add_special_tokens=False)),
    )


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_chunking_preserves_token_count(counting, texts):
    _, counter, reference_count = counting
    assert counter.count(pa.array(texts)).tolist() == list(map(reference_count, texts))


def test_token_counts_for_edge_case_rows(spark, counting):
    path, _, reference_count = counting
    docs = with_clashing_columns(documents(spark, edge_case_rows()), "n_tokens")
    actual = count_tokens(docs, path).collect()
    assert len(actual) == len(edge_case_rows())
    for row in actual:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            reference_count(text),
        )
    assert_clashing_columns_survive(actual)
    assert count_tokens(documents(spark, []), path).collect() == []


def test_text_is_not_chunked_when_tokenizer_is_unsafe_to_split():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("# ")
    text = random_text(1, 50)
    counter = TokenCounter(tokenizer.to_str().encode(), ".json", batch_bytes=16)
    assert counter.count(pa.array([text])).tolist() == [len(tokenizer.encode(text))]


@pytest.mark.parametrize("line", ["漢字の行。\n", "строка текста ", "a\tb\r\n"])
def test_long_texts_of_any_script_are_encoded_in_small_batches(line):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    batch_sizes = []
    counter = TokenCounter(tokenizer.to_str().encode(), ".json", batch_bytes=256)
    encode_batch = counter._encode
    counter._encode = lambda batch: batch_sizes.append(
        len("".join(batch).encode())
    ) or encode_batch(batch)
    text = "".join(f"{number}{line}" for number in range(2000))
    assert counter.count(pa.array([text])).tolist() == [len(tokenizer.encode(text))]
    assert 256 - 32 < min(batch_sizes[:-1]) and max(batch_sizes) < 256 + 32


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), tokenizer_path("byte_bpe_50k.tiktoken"))


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_bpe_codec_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]


@pytest.mark.parametrize("length", [126, 127, 128, 129, 5000])
def test_long_word_encoding_matches_sentencepiece(codec, library, length):
    texts = [
        (pattern * length)[:length]
        for pattern in (" ", "a", "-=", random_text(1, 900).replace(" ", ""))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    ids=st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 300), max_size=8), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, ids):
    decoded = codec.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(sequence) for sequence in ids]


def test_edge_case_rows_round_trip(spark, library):
    path = tokenizer_path(PIECE_MODEL)
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "token_ids", "decoded"
    )
    for result in (round_trip(docs, path), decode(encode(docs, path), path)):
        actual = result.collect()
        assert len(actual) == len(edge_case_rows())
        assert all(row.token_ids == library.encode(row.text or "") for row in actual)
        assert all(row.decoded == (row.text or "") for row in actual)
        assert_clashing_columns_survive(actual)
    assert round_trip(documents(spark, []), path).collect() == []


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, library):
    word_ids = library.encode("word")
    records = [(0, None), (1, []), (2, [None, *word_ids]), (3, [-1, 99_999])]
    df = make_df(spark, records, "n int, token_ids array<int>")
    decoded = rows(decode(df, tokenizer_path(PIECE_MODEL)), "n", "decoded")
    assert decoded == list(enumerate(["", "", "word", library.decode([0, 0])]))
