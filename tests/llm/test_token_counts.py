"""Token counts against the library, on texts made up for the test."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from wattmesh.llm import token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _texts():
    rnd = random.Random(6)
    odd = " \t\n\r_{}\\;.,aeinrst<>/日é😀²▁\0"
    texts = ["".join(rnd.choices(odd, k=rnd.randint(1, 60))) for _ in range(3000)]
    return [*texts, None, "", " ", "\n", "<s> </s> <unk> <0x0A>", " " * 5000, "x" * 100_000, "ab " * 20_000, "naïve ﬁ \r\n  Straße", texts[0]]


def test_counts_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = [(i, text, "clash") for i, text in enumerate(_texts())]
    found = token_counts.count_tokens(spark.createDataFrame([*rows, (None, "one more", "clash")], "doc_id long, text string, n_tokens string"), model, 20)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert len(by_id) == len(rows) + 1 and by_id[None]["n_tokens"] == len(library.encode("one more"))
    for i, text, _ in rows:
        n = len(library.encode(text or ""))
        assert (by_id[i]["n_tokens"], by_id[i]["n_bytes"], by_id[i]["over_limit"]) == (n, len((text or "").encode()), n > 20)


def test_counts_start_afresh_when_too_many_are_remembered(model, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counter = token_counts.TokenCounter(model)
    texts = ["one two three four five", "six seven", "one two three"]
    assert [counter.count(text) for text in texts] == [len(counter.model.encode(text)) for text in texts]
    assert len(counter.known) <= 5


def test_empty_table(spark, model):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id string, text string"), model, 1).count() == 0
