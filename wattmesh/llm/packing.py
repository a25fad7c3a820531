"""Packs tokenized documents into training sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences first. From the lengths that remain,
each sequence takes the multiset whose sum comes closest to the capacity: a subset-sum
table held as bits of one integer tells which sums are possible, and stepping back through
it gives the count of each length. A choice is repeated as long as the lengths last. Only
where no multiset fits exactly is one more document cut to close the gap."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmesh.llm.common import bounded, texts_of

SEQUENCE = 2048
END_ID = 1
#: Tokens gathered before they are packed: bounds a task's memory, not what is packed.
BLOCK_TOKENS = 4_000_000
#: Pieces of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: How the tokenizer splits lower-case text, and the same for the letters and numbers of Latin-1.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS, _NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_1_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\t-\r \x85\xa0{_LETTERS}{_NUMBERS}]+")
BEYOND_LATIN_1 = re.compile("[^\x00-\xff]")

#: A piece of a sequence: (document, first token, length).
Piece = tuple[int, int, int]


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum is largest within the capacity. The
    longest is always taken, so that long remainders do not pile up.

    >>> fullest({6: 1, 5: 1, 3: 2}, 12)
    {6: 1, 3: 2}
    """
    longest = max(counts)
    possible, steps = 1 << longest, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        steps.append((length, possible))
        left, some = counts[length] - (length == longest), 1
        while left > 0 and possible >> capacity == 0:
            some = min(some, left)
            possible |= (possible << (some * length)) & within
            left -= some
            some *= 2
        if possible >> capacity:
            break
    total, taken = possible.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[list[Piece]]:
    """Sequences of pieces that together hold every token of every document once. All are
    full but the last few, whose lengths are powers of two and need no padding."""
    sequences: list[list[Piece]] = []
    waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, length in enumerate(lengths):
        whole = length - length % capacity
        sequences += [[(i, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            waiting[length - whole].append((i, whole))
    left = sum(length * len(items) for length, items in waiting.items())

    def take(length: int) -> Piece:
        i, start = waiting[length].pop()
        if not waiting[length]:
            del waiting[length]
        return i, start, length

    while left >= capacity:
        chosen = fullest({length: len(items) for length, items in waiting.items()}, capacity)
        gap = capacity - sum(length * n for length, n in chosen.items())
        for _ in range(1 if gap else min(len(waiting[length]) // n for length, n in chosen.items())):
            sequence = [take(length) for length, n in chosen.items() for _ in range(n)]
            room = gap
            while room:  # cut the shortest document that closes the gap, else the longest
                i, start, length = take(min((x for x in waiting if x >= room), default=max(waiting)))
                used = min(length, room)
                sequence.append((i, start, used))
                if length > used:
                    waiting[length - used].append((i, start + used))
                room -= used
            sequences.append(sequence)
            left -= capacity
    rest = [take(length) for length in sorted(waiting) for _ in range(len(waiting[length]))]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            i, start, length = rest.pop()
            used = min(length, room)
            sequence.append((i, start, used))
            if length > used:
                rest.append((i, start + used, length - used))
            room -= used
        sequences.append(sequence)
    return sequences


class TextIds:
    """The ids of whole texts, looked up piece by piece.

    The tokenizer lowers letters, drops white space and never joins ids across the pieces that
    its pattern finds. Of texts in Latin-1, which need no normalization, those pieces are looked
    up, all new ones together; words with other characters go to the tokenizer as they are."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        rules = json.loads(tokenizer)
        splits = [step.get("pattern") for step in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.model = self._model_alone(rules) if {"Regex": PATTERN} in splits and rules["model"].get("end_of_word_suffix") else None

    def _model_alone(self, rules: dict) -> object:
        """A tokenizer of pieces with a space between them, given as UTF-8 bytes in Latin-1."""
        from tokenizers import Tokenizer

        model, suffix = rules["model"], rules["model"]["end_of_word_suffix"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        real = {256 + i: b for i, b in enumerate(b for b in range(256) if b not in shown)}
        last = [i for token, i in model["vocab"].items() if token.endswith(suffix)]
        self.ends_piece = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.ends_piece[last] = True
        model["vocab"] = {token.translate(real): i for token, i in model["vocab"].items()}
        model["merges"] = [[part.translate(real) for part in (m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        split = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        return Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": split, "added_tokens": []}))

    def _pieces(self, text: str) -> list[str]:
        """The text's pieces; words that go to the tokenizer as they are count as one."""
        if not self._whole(text):
            return LATIN_1_PIECES.findall(text.lower())
        words = [word.decode() for word in text.encode().lower().split()]
        return [piece for word in words for piece in ([word] if self._whole(word) else LATIN_1_PIECES.findall(word.lower()))]

    def _whole(self, word: str) -> bool:
        """Whether the tokenizer must see the word as it is."""
        return self.model is None or BEYOND_LATIN_1.search(word) is not None

    def _learn(self, new: list[str]) -> None:
        whole = [piece for piece in new if self._whole(piece)]
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        pieces = [piece for piece in new if not self._whole(piece)]
        if pieces:
            joined = " ".join(pieces).encode().decode("latin-1")
            ids = np.array(self.model.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.ends_piece[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.known.update((piece, data[start:end]) for piece, start, end in zip(pieces, [0, *ends[:-1]], ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text, with the end id."""
        end = np.array([END_ID], "<u4").tobytes()
        split = [self._pieces(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        for at in range(0, len(new), 10_000):
            self._learn(new[at:at + 10_000])
        return [b"".join(map(self.known.__getitem__, pieces)) + end for pieces in split]


@cache
def text_ids(tokenizer: str) -> TextIds:
    """One encoder for each tokenizer that a worker process meets."""
    return TextIds(tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces: id, start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    Each document ends with ``END_ID``; null and empty texts hold only that. Each task packs
    blocks of its own documents, so nothing is shuffled. Repeated rows are packed each on
    their own; other columns are not read. ``tokenizer`` is the content of a tokenizer file."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the vocabulary, whatever the corpus size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(shared.value)
        next_id = TaskContext.get().partitionId() << 40
        names, ids, held = [], [], 0
        for batch in bounded(batches, size=1 << 20):
            names += batch.column("id").to_pylist()
            ids += encoder.encode(texts_of(batch))
            held = sum(map(len, ids)) // 4
            if held >= BLOCK_TOKENS:
                sequences = pack([len(x) // 4 for x in ids])
                yield from _pieces(sequences, names, ids, next_id, batch.schema.field("id").type)
                next_id += len(sequences)
                names, ids, held = [], [], 0
        if held:
            yield from _pieces(pack([len(x) // 4 for x in ids]), names, ids, next_id, batch.schema.field("id").type)

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(
        run, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    ).withColumnRenamed("id", id_col)


def _pieces(sequences: list[list[Piece]], names: list, ids: list[bytes], first_id: int,
            kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(sequences), 2000):
        rows = []
        for k, sequence in enumerate(sequences[at:at + 2000], first_id + at):
            offset = 0
            for i, start, length in sequence:
                rows.append((names[i], start, length, len(ids[i]) // 4, k, offset, ids[i][4 * start:4 * (start + length)]))
                offset += length
        kinds = [kind, *[pa.int64()] * 5, pa.binary()]
        labels = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], labels)
