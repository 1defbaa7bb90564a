"""Token counts and ids against the tokenizers library."""

import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from conftest import data_dir
from sightings.llm import bpe, token_counts

# Made-up scraps whose case, normal form or spacing is easy to get wrong.
SCRAPS = [
    "a", "aa", "the", "ing", "Σ", "ΑΣ", "İ", "É", "é", "\x1c", "\x85", "\xa0", " ", "\n", "'s", "'S", "!!",
    "<|endoftext|>", "<|startoftext|>", "½", "²", "汉字", "🙂", "​", "_", "</w>", "ß", "ẞ", "0", "12", "hahaha", "zzzz",
]


def odd_texts(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(SCRAPS, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer_file())


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return array("I", ids).tobytes(), library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_equal_the_library(spark, library):
    texts = [None, "", " ", "x" * 50_000, "the cat " * 20_000, *odd_texts(2_000)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    file = bpe.default_tokenizer_file()
    found = rows.select("doc_id", bpe.encode(spark, F.col("text"), file).alias("e")).select("doc_id", "e.*")
    found = found.withColumn("again", bpe.decode(spark, F.col("ids"), file))
    for row in found.collect():
        assert (bytes(row.ids), row.decoded) == expected(library, texts[row.doc_id])
        assert row.again == row.decoded


def test_encode_equals_the_library_on_documents(spark, library):
    documents = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    encoded = documents.select("text", bpe.encode(spark, F.col("text"), bpe.default_tokenizer_file()).alias("e"))
    for row in encoded.collect():
        assert bytes(row.e.ids) == expected(library, row.text)[0]


def test_token_count_equals_a_unigram_tokenizer(spark):
    vocabulary = token_counts.ranked_vocabulary(token_counts.default_model_file())
    pieces = [("<unk>", 0.0), *vocabulary, *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [None, "", "ab" * 30_000, *odd_texts(2_000, seed=6)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counted = rows.select("doc_id", token_counts.token_count(spark, F.col("text"), vocabulary).alias("n"))
    for row in counted.collect():
        assert row.n == len(library.encode(texts[row.doc_id] or "").ids)


def test_ties_go_to_the_longest_last_piece():
    counter = token_counts.UnigramCounter((("▁", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0)))
    assert counter.count("ab") == 2  # ▁ and ab, not ▁, a and b


def test_empty_vocabulary_counts_bytes():
    assert token_counts.UnigramCounter(()).count("é") == len("▁é".encode())
