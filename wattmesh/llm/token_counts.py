"""Counts the tokens of whole texts without making their ids.

A byte-pair model joins neighbouring symbols, the lowest rank first, until none can be joined.
The symbols form a linked list and the possible joins a heap, so a text of any length takes
time in proportion to its length. What remains is the number of tokens: the characters at the
start, less one for each join."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmesh.llm.common import bounded, texts_of

#: Segments whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: What the model reads instead of a space.
SPACE = "▁"


def remaining(text: str, ranks: dict[str, int]) -> int:
    """The tokens of ``text``. Pieces join by rank, of equal ranks the leftmost first; a
    character that no piece holds counts as its UTF-8 bytes.

    >>> remaining("abab", {"a": 3, "b": 4, "ab": 0, "aba": 1})
    2
    """
    n, get = len(text), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    joins = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(text[i:i + 2])) is not None]
    heapq.heapify(joins)
    left = n
    while joins:
        _, start, end = heapq.heappop(joins)
        middle = after[start]
        if not middle or middle >= end or after[middle] != end:
            continue  # one of the two has been joined with another since
        after[start], after[middle] = end, 0
        left -= 1
        if start and (rank := get(text[before[start]:end])) is not None:
            heapq.heappush(joins, (rank, before[start], end))
        if end < n:
            before[end] = start
            if (rank := get(text[start:after[end]])) is not None:
                heapq.heappush(joins, (rank, start, after[end]))
    return left + sum(len(c.encode()) - 1 for i, c in enumerate(text) if c not in ranks and after[i] == i + 1)


class TokenCounter:
    """Counts segment by segment, as no piece reaches across the end of one."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, pieces)):
            raise ValueError("the model must fall back to bytes for unknown characters")
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in pieces if not any(is_(i) for is_ in special)}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        held = "".join(self.ranks)
        alone = "".join(c for c in "\n\t" if c not in held)
        inner = f"[^{SPACE}{alone}]"
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ranks)
        self.segments = re.compile(r"(?s:.+)" if crossing else f"{SPACE}*{inner}+|{SPACE}+" + f"|[{alone}]" * bool(alone))
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        segments = self.segments.findall(self.model.normalize(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for segment in segments:
            if segment not in known:
                known[segment] = remaining(segment, self.ranks)
        return sum(map(known.__getitem__, segments))


@cache
def token_counter(model: bytes) -> TokenCounter:
    """One counter for each model that a worker process meets."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, without begin, end or other special
    tokens. ``model`` is the content of a sentencepiece byte-pair model that falls back to
    bytes; ``over_limit`` tells that a text has more tokens than ``limit``.

    Null and empty texts have none. Texts are counted whole, however long. Repeated rows count
    each on their own, rows without an id keep none, and other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the vocabulary, whatever the corpus size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in bounded(batches, size=4 << 20):
            found = pa.array([counter.count(text) for text in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), found], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
