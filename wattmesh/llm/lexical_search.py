"""Ranks all documents for each of many items by the terms they share.

Documents of a block that hold the same terms of an item form a group, named by a mask with a
bit for each term. A group's score has a bound: each term counts as much as it does anywhere in
the block. Groups are scored from the highest bound down, until no bound reaches the worst of
the best documents found so far. Each task keeps only those, so little is shuffled."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.common import bounded

#: Text of items that are searched for in one pass over the documents: bounds what is broadcast.
PASS_BYTES = 2 << 20
#: Text of documents that are compared with the items at a time.
BLOCK_BYTES = 8 << 20
#: Terms that one number can hold a bit for.
MASK_BITS = 52
#: Stands for a missing document id, after all others.
NO_ID = (1 << 63) - 1

#: Letters and digits of ASCII and everything beyond it; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all other characters
    beyond ASCII.

    >>> terms("Don't, Åse!")
    [b'don', b't', b'\\xc3\\x85se']
    """
    return (text or "").encode().translate(_TERM_BYTES).split()


class Postings:
    """Which documents of a block hold which of the wanted terms, and how often."""

    def __init__(self, texts: list[str | None], wanted: dict[bytes, int]) -> None:
        found, lengths = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = terms(text)
            lengths[i] = len(own)
            found.append(np.fromiter((wanted.get(term, -1) for term in own), np.int64, len(own)))
        term = np.concatenate([*found, np.zeros(0, np.int64)])
        document = np.repeat(np.arange(len(texts)), lengths)[term >= 0]
        key, self.times = np.unique(term[term >= 0] * len(texts) + document, return_counts=True)
        self.term, self.document = np.divmod(key, max(1, len(texts)))
        self.lengths = lengths
        self.edges = np.searchsorted(self.term, np.arange(len(wanted) + 1))


class Best:
    """The ``k`` best documents so far: highest score first, then the smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


class Search:
    """The items of one pass and the statistics of the whole corpus."""

    def __init__(self, texts: list[str]) -> None:
        counted = [Counter(terms(text)) for text in texts]
        self.wanted = {term: i for i, term in enumerate(dict.fromkeys(term for own in counted for term in own))}
        self.items = [(np.array([self.wanted[t] for t in own], np.int64), np.array(list(own.values()), np.int64)) for own in counted]

    def learn(self, documents: int, total_terms: int, holding: dict[int, int]) -> None:
        """Weights from the corpus: documents with a term, all their terms, and how many hold each."""
        self.documents, self.total_terms = documents, total_terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                                 for i in range(len(self.wanted))], np.int64)

    def scan(self, texts: list[str | None], ids: np.ndarray, best: list[Best]) -> None:
        """Adds a block's documents to the best of each item."""
        block = Postings(texts, self.wanted)
        if not len(block.term):
            return
        length = 75 + 25 * block.lengths * self.documents // self.total_terms
        worth = self.weights[block.term] * (10**9 * block.times // (1000 * block.times + 12 * length[block.document]))
        highest = np.zeros(len(self.wanted), np.int64)
        np.maximum.at(highest, block.term, worth)
        for (own, repeats), found in zip(self.items, best):
            sizes = block.edges[own + 1] - block.edges[own]
            if not sizes.sum():
                continue
            at = np.repeat(block.edges[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            slot = np.repeat(np.arange(len(own)), sizes)
            group, bounds = _groups(slot, block.document[at], len(texts), highest[own] * repeats)
            self._descend(group, bounds, block.document[at], worth[at] * repeats[slot], ids, found)

    @staticmethod
    def _descend(group: np.ndarray, bounds: np.ndarray, document: np.ndarray, worth: np.ndarray, ids: np.ndarray, found: Best) -> None:
        """Scores groups of documents by descending bound until none can reach the best."""
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place_of_document = place[group]
        done, step = 0, 2 * found.k
        while done < len(order) and bounds[order[done]] >= found.needed:
            reach = min(done + step, int(np.searchsorted(-bounds[order], -found.needed, side="right")))
            now = (place_of_document >= done) & (place_of_document < reach)
            scores = np.bincount(document, worth * now[document], len(ids)).astype(np.int64)
            chosen = np.flatnonzero(now & (scores >= found.needed))
            found.add(scores[chosen], ids[chosen])
            done, step = reach, 4 * step


def _groups(slot: np.ndarray, document: np.ndarray, n: int, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every document's group by the terms it holds, and each group's bound. ``slot`` and
    ``document`` name the terms found; sums of their bits are exact, as no pair comes twice."""
    masks = [np.bincount(document[part], np.ldexp(1.0, slot[part] % MASK_BITS), n)
             for first in range(0, len(highest), MASK_BITS) for part in [(slot >= first) & (slot < first + MASK_BITS)]]
    if len(masks) == 1:
        _, sample, group = np.unique(masks[0], return_index=True, return_inverse=True)
    else:
        _, sample, group = np.unique(np.stack(masks, 1), axis=0, return_index=True, return_inverse=True)
    return group.reshape(-1), np.bincount(document, highest[slot], n).astype(np.int64)[sample]


def _count(docs: DataFrame, wanted: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each wanted term."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        holding, documents, total = np.zeros(len(wanted), np.int64), 0, 0
        for batch in bounded(batches, size=BLOCK_BYTES):
            block = Postings(batch.column("text").to_pylist(), wanted)
            holding += np.diff(block.edges)
            documents += int((block.lengths > 0).sum())
            total += int(block.lengths.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": pa.array([-2, -1, *held.tolist()], pa.int64()),
                                          "n": pa.array([total, documents, *holding[held].tolist()], pa.int64())})

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counts.collect()}  # one row for each wanted term
    return found.pop(-1, 0), found.pop(-2, 0), found


def _best(docs: DataFrame, names: list[str], texts: list[str], k: int) -> DataFrame:
    """(item, doc, score): each task's best documents for the items of one pass."""
    search = Search(texts)
    search.learn(*_count(docs, search.wanted))
    shared = docs.sparkSession.sparkContext.broadcast((search, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, names = shared.value
        best = [Best(k) for _ in names]
        for batch in bounded(batches, size=BLOCK_BYTES):
            search.scan(batch.column("text").to_pylist(), batch.column("id").to_numpy(zero_copy_only=False), best)
        for name, found in zip(names, best):
            yield pa.RecordBatch.from_pydict({"item": pa.array([name] * len(found.ids), pa.string()),
                                              "doc": pa.array(found.ids, pa.int64()), "score": pa.array(found.scores, pa.int64())})

    return docs.mapInArrow(run, "item string, doc long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, document, score): the ``k`` documents with the highest scores above 0 for
    each item, of equal scores the smallest ids first. Document ids are whole numbers.

    A term weighs more the fewer documents hold it, and counts less in longer documents. All
    scores are whole numbers, so results repeat exactly. Items come in passes of bounded size;
    each reads the documents twice, once to count. Whole texts are searched, however long.

    Null and empty texts hold no term and match nothing. Items with equal texts get the same
    documents, repeated rows of items come once; repeated documents are ranked each on their
    own, and those without an id come last among equals. Other columns are not read."""
    spark = docs.sparkSession
    given = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    text = F.coalesce(F.col(item_text_col), F.lit(""))
    asked = items.select(F.col(item_col).alias("name"), F.sha2(text, 256).alias("item"), text.alias("text")).distinct()
    texts = asked.select("item", "text").distinct()
    passes = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    found = []
    for number in range(passes):
        rows = texts.filter(_pass_of(F.col("item"), passes) == number).collect()  # about PASS_BYTES of text
        if rows:
            found.append(_best(given, [r["item"] for r in rows], [r["text"] for r in rows], k))
    best = found[0] if found else spark.createDataFrame([], "item string, doc long, score long")
    for more in found[1:]:
        best = best.unionAll(more)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = best.withColumn("rank", place).filter(F.col("rank") <= k)
    return ranked.join(asked.select("item", "name"), "item").select(
        F.col("name").alias(item_col), "rank", F.nullif("doc", F.lit(NO_ID)).alias(id_col), "score")


def _pass_of(item: Column, passes: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(passes))
