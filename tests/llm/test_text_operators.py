"""The text operators against plain restatements, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wattmesh.llm import (blocks, bpe, fingerprints, language_model, near_duplicates, packing, passages, personal_data, quality,
                          repeated_bytes, sharding)

SCHEMA = "doc_id long, text string, row string, id string, n_words string"


def _texts() -> list[str | None]:
    rnd = random.Random(3)
    vocabulary = [*["the", "of", "and"] * 12, "Straße", "naïve", "日本", *("w" + format(i, "x") for i in range(400))]

    def prose(n):
        return " ".join(rnd.choices(vocabulary, k=n))

    base, passage = prose(300), prose(120)
    near = [base.replace(w, "changed", 1) for w in base.split()[50:300:60]]
    edges = [None, "", " \n\t ", "one", "a b c d", "x" * 3000, "la " * 900, "\n".join(["same line here"] * 40)]
    return [*edges, base, base, base.upper(), *near, *(prose(80) + " " + passage + "\n" + prose(60) for _ in range(6)),
            prose(12_000), *(prose(n) for n in (5, 9, 49, 50, 300))]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "clash", None, "clash") for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_decodes(docs, rows):
    ranks = bpe.read_ranks(_file("byte_bpe_50k.tiktoken"))
    codec = bpe.codec(ranks)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t.encode("latin-1"): r for t, r in codec.ranks.items()})
    found = _by_id(bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks))
    for i, text, *_ in rows:
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]).decode() == (text or "")


def test_shards_keep_equal_texts_together_and_number_rows(docs, rows):
    found = sharding.assign_shards(docs, 4).collect()
    assert len(found) == len(rows)
    slots, shard_of = defaultdict(list), {}
    texts = {i: text or "" for i, text, *_ in rows}
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert shard_of.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_cuts_give_the_smallest_largest_shard():
    rnd = random.Random(1)
    for _ in range(200):
        sizes = [rnd.randint(0, 9) for _ in range(rnd.randint(1, 9))]
        cuts = sharding.smallest_cuts(sizes, 3)
        bounds = [0, *cuts, len(sizes)]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:])) == best


def test_no_shard_stays_empty_while_groups_last():
    rnd = random.Random(2)
    cases = [[1] * 9, [1] * 12, [0, 3, 0, 0, 3, 3, 0], *([rnd.choice([0, 1, 1, 5]) for _ in range(rnd.randint(0, 40))] for _ in range(300))]
    for sizes in cases:
        bounds = [0, *sharding.smallest_cuts(sizes, 8), len(sizes)]
        shards = [sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:])]
        assert bounds == sorted(bounds) and len(shards) <= 8 and sum(map(bool, shards)) == min(8, sum(map(bool, sizes)))


def test_a_group_that_fills_a_shard_leaves_the_others_even():
    for place in (0, 20_000, 30_000, 65_535):
        sizes = [1] * 65_536
        sizes[place] = 32_768
        bounds = [0, *sharding.smallest_cuts(sizes, 8), len(sizes)]
        *others, largest = sorted(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:]))
        assert largest == 32_768 and len(others) == 7 and others[-1] < 1.5 * others[0]


def test_quality_measures(docs, rows):
    found = {r["row"]["doc_id"]: r for r in quality.quality_report(docs).collect()}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        r = found[i]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r["word_chars"] == sum(len(w.decode()) for w in words)
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["base_failed"] and r["kept"])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in found.values()) > 0


def test_repeated_windows_are_found_around_one_with_a_like_hash(spark):
    # Made-up words: the hashes of the two windows share their low 36 bits.
    docs = spark.createDataFrame([(1, "w336386 x y w1785178 x y w336386 x y")], "doc_id long, text string")
    assert quality.measure(docs).first()["n_repeat_words"] == 6


def test_fingerprints_estimate_likeness(docs, rows):
    found = _by_id(fingerprints.fingerprint_with_edits(docs))
    texts = [text or "" for _, text, *_ in rows]

    def shingles(text):
        w = text.split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    for i, text in enumerate(texts):
        after, k = texts[(i + 1) % len(texts)], len(text) // 4
        assert found[i]["edited"] == text[:len(text) - k] + after[:k]
        a, b = shingles(text), shingles(after)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(found[i]["near_next"] - true) < 0.25
    same = [tuple(found[i]["own"]) for i, text in enumerate(texts) if text == texts[8]]
    assert len(same) == 2 and len(set(same)) == 1


def test_passages_equal_a_plain_search(docs, rows):
    first, words = {}, {i: (text or "").encode().split() for i, text, *_ in rows}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = _by_id(passages.remove_repeated_passages(docs))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept"].encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    assert passages.without_repeated_passages(docs).columns == docs.columns


def test_repeated_bytes_equal_a_plain_count(docs, rows):
    texts = {i: (text or "").encode() for i, text, *_ in rows}
    count = Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    found = _by_id(repeated_bytes.remove_repeated_bytes(docs))
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            gone[k:k + 400] |= count[t[k:k + 400]] > 1
        assert bytes(found[i]["kept"]) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert found[i]["n_spans"] == int((np.diff(np.concatenate([[0], gone])) == 1).sum())


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = _by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), component[i]) for i, s in sets.items()}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(component.values()))


def test_crowds_of_edited_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    rnd = random.Random(17)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(400):
        own = list(base)
        for k in rnd.sample(range(30) if i % 4 else range(150), rnd.choice([1, 2, 3, 3, 4, 4])):
            own[k] = rnd.choice(["other", f"own{i}"])
        texts.append(own[:rnd.choice([150, 150, 135])])
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    component = list(range(len(sets)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(component[a] != component[b] for a, b in links):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    compared, verified = [], near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = _by_id(near_duplicates.near_duplicate_groups(docs))
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert 20 < len(set(component)) and sum(compared) < 20 * len(texts)


def test_packing_holds_every_token_once(docs, rows):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as f:
        found = packing.pack_documents(docs.coalesce(1), f.read()).orderBy("doc_id", "start").collect()
    reached, filled = Counter(), Counter()
    for r in found:
        assert r["start"] == reached[r["doc_id"]]
        reached[r["doc_id"]] += r["length"]
        filled[r["sequence_id"]] += r["length"]
    assert all(reached[r["doc_id"]] == r["doc_tokens"] for r in found) and len(reached) == len(rows)
    assert all(n == 2048 or n & (n - 1) == 0 for n in filled.values())


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    text = "Mail a.b+c@mail.example.com, 10.0.0.256 and 10.0.0.1; card 4111 1111 1111 1111, call +1 (555) 010-9999."
    base = {kind: text[a:b] for kind, a, b in personal_data.base_spans(text)}
    assert base == {"email": "a.b+c@mail.example.com", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    assert personal_data.base_spans("a" * 200_000 + "1" * 200_000) == []
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "nothing here", "x")], "doc_id long, text string, base string")
    model = personal_data.fit(docs)
    found = _by_id(personal_data.find_personal_data(docs, model))
    assert (found[1]["n_email"], found[1]["n_ip"], found[1]["n_card"], found[1]["n_phone"]) == (1, 1, 1, 1)
    assert found[2]["spans"] == found[3]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs, model).collect()}
    assert masked[1].startswith("Mail [email],") and masked[2] is None and masked[3] == "nothing here"


def test_base_spans_equal_a_plain_reading_of_the_rules():
    # All addresses and numbers are made up for the test.
    rnd = random.Random(9)
    pieces = ["a.b@mail.example.com", "x@y", "@", "10.0.0.1", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111-1111 1111-1112",
              "+49 (30) 123-4567", "+1", "12345678901234567890", " ", ".", "-", "é", "tel:"]

    def luhn(digits):
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits))) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    for _ in range(3000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 9)))
        assert personal_data.base_spans(text) == [(kind, *m.span()) for kind, (pattern, holds) in rules.items()
                                                  for m in re.finditer(pattern, text) if holds(m[0])]


def test_long_credentials_are_masked_whole(spark):
    # A made-up credential, longer than any real one.
    docs = spark.createDataFrame([(i, f"login token={'aB3' * 1700} ends") for i in range(20)], "doc_id long, text string")
    masked = personal_data.mask_personal_data(docs, personal_data.fit(docs)).collect()
    assert {r["text"] for r in masked} == {"login [secret] ends"}


def test_packing_looks_up_pieces_and_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        rules = f.read()
    encoder = packing.TextIds(rules)
    encoder.encode(["One, two; one; TWO, (one)"])
    assert set(encoder.known) == {"one", "two", ",", ";", "(", ")"}
    library = Tokenizer.from_str(rules)
    # Made up: text at the edges of Latin-1, control characters and words beyond it.
    texts = ["", "a\x85b\xa0c\x1cd\x00e \x7f", "IT'S we're 'll'd 12\xbd\xb3 \xc0\xc9\xde\xd7\xf7\xdf\u0178", "\u201csmart\u201d na\xefve \u4e2d\u6587 \u0130x \u03a3\u0391\u03a3",
             "cafe\u0301 e \u0301 x", "\xb5\xaa\xba''s</w>", "tabs\tand\x0blines\r\n"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert found == [[*library.encode(text, add_special_tokens=False).ids, packing.END_ID] for text in texts]


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rnd, follows = random.Random(5), {}
    words = [f"w{i}" for i in range(60)]
    for w in words:
        follows[w] = rnd.sample(words, 3)
    rows = []
    for i in range(400):
        text = [rnd.choice(words)]
        while len(text) < 150:
            text.append(rnd.choice(follows[text[-1]]))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (400, None), (401, "unseen")], "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    held = [r for r in found if r["held_out"] and r["n_tokens"] > 100]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[400]["n_tokens"] == 1 and by_id[401]["n_known"] == 1


def test_base_scores_equal_a_plain_count(spark):
    rnd = random.Random(11)
    texts = [" \t".join(rnd.choice(["The", "the", "Äpfel", "äpfel", "a\u00a0b", f"w{rnd.randrange(300)}"]) for _ in range(rnd.randrange(60))) for _ in range(120)]
    rows = [*enumerate(texts + texts[:9]), (200, None), (201, ""), (202, "the " * 30_000), (None, "no id"), (203, "never\x0bseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 == 3).collect()}

    def plain(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]  # then the end

    seen = Counter(w for i, text in rows if i is None or i % 5 != 3 for w in plain(text))
    total = sum(seen.values())
    assert len(found) == len(rows)
    for i, text in rows:
        own, row = plain(text), found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in seen for w in own), total)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)


def test_language_model_keeps_weights_for_every_context(spark):
    rnd = random.Random(7)
    texts = [[f"w{rnd.randrange(1000)}" for _ in range(100)] for _ in range(400)]
    docs = spark.createDataFrame([(" ".join(t), i, False) for i, t in enumerate(texts)], "text string, name long, held_out boolean")
    counts = language_model.count_tokens(docs.select(F.col("name").alias("id"), "text"))
    _, weights = language_model.fit(blocks.to_blocks(docs, None, "text"), counts)
    keys = np.concatenate([language_model.unpacked(r["data"], np.float16)[0] for r in weights.collect()])
    before = {x for t in texts for k in range(len(t) + 1) for one, two in [((["", ""] + t)[k + 1], (["", ""] + t)[k])]
              for x in (("one", one), ("two", two), ("pair", two, one))}
    classes = 2 * (language_model.CLASSES + 1) + 1
    assert len(before) > 35_000 and len(before) < len(np.unique(keys >> np.uint64(8))) <= len(before) + classes


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    for made in (sharding.assign_shards(empty, 8), fingerprints.fingerprint_with_edits(empty), quality.quality_report(empty),
                 passages.remove_repeated_passages(empty), repeated_bytes.remove_repeated_bytes(empty),
                 near_duplicates.near_duplicate_groups(empty), packing.pack_documents(empty, tokenizer),
                 bpe.encode_documents(empty, bpe.read_ranks(_file("byte_bpe_50k.tiktoken"))),
                 personal_data.find_personal_data(empty, personal_data.fit(empty)),
                 language_model.score_documents(empty, F.lit(False))):
        assert made.count() == 0
