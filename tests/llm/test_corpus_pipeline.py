"""The whole pipeline over a small table of texts made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    vocabulary = [*["the", "of", "and", "to", "in", "that", "is"] * 15, *("w" + "".join(rnd.choices("aeioulnrst", k=6)) for _ in range(400))]
    return " ".join(rnd.choices(vocabulary, k=n)).capitalize() + "."


@pytest.fixture
def folder(spark, tmp_path):
    clean, shared = [_prose(i, 200) for i in range(6)], _prose(99, 60)
    texts = {0: clean[0], 1: clean[1], 2: clean[0], 3: clean[0].replace(" the ", " a ", 1),  # an exact and a near copy of 0
             4: f"{clean[2]} {shared}", 5: f"{clean[3]} {shared}",  # a passage that two documents share
             6: clean[4] + " Write to jane.doe@mail.example.com today.", 7: "too short", 8: None, 9: "", 10: "spam " * 300}
    rows = [(i, text, "en", "test", len(text or "")) for i, text in texts.items()] + [(None, clean[5], None, None, None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4")))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {}
    for i, own in pieces.items():
        ids = np.concatenate([ids for _, ids in sorted(own, key=lambda piece: piece[0])]).tolist()
        texts[i] = tokenizer.decode(ids[:-1]).replace(" ", "").replace("</w>", " ")  # its pieces mark where words end
    assert texts.keys() == {0, 1, 4, 5, 6, None}
    passage = _prose(99, 60).lower().split()[5:55]
    assert " ".join(passage) in texts[4] and " ".join(passage) not in texts[5]
    assert "jane" not in texts[6] and "email" in texts[6]
    assert texts[1].split()[:100] == _prose(1, 200).lower().split()[:100]


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0
