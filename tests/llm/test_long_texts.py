"""Texts that are long in unusual ways."""

import os

import pytest
from tokenizers import Tokenizer

from shelfscope.llm import packing, toxicity
from tests.llm.tables import documents


@pytest.mark.parametrize("text", [
    " " * 2_000_000 + "a b", "x  \n" + " " * 1_100_000 + "\n\n", "x" + "\n" * 1_200_000 + "b" + "\t " * 600_000 + "é",
    "a" * 600_000 + " " * 300_000 + "\tb", " " * 1_010_000])
def test_runs_of_white_space_of_any_length_have_the_tokenizer_s_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert packing.token_ids(text, encoder) == tokenizer.encode(text, add_special_tokens=False).ids


def test_training_on_long_texts_alone_is_an_error(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    with pytest.raises(ValueError, match="more than 10 characters"):
        toxicity.fit(documents(spark), labels, max_chars=10)
    toxicity.fit(documents(spark), labels.where("doc_id < 0"), max_chars=10)
