"""A maximum-entropy language model with a class-factored softmax.

A word's probability is that of its class given the words before, times its share of the
class. Frequent words are classes of their own; the others share a class with words of like
endings. Classes come in groups, so that a step weighs the groups and one group's members
instead of every class. Both follow from n-gram and skip features: every context of the
training corpus has weights of its own for what was seen after it, so the weights grow with
the corpus. They lie in shards by context. Blocks of documents ask the shards for the
weights of their contexts, train on them and send them back to be averaged. Word counts cover
the whole training corpus: the most frequent words travel with the model, all others are
looked up by a join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmesh.llm.blocks import CODEC, Block, SpanHashes, each_stored, mixed, named, read_blocks, to_blocks
from wattmesh.llm.common import staged

#: Frequent words that are classes of their own, and classes that the others share.
OWN_CLASSES, SHARED_CLASSES = 96, 32
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Classes in a group, and groups.
MEMBERS = 8
GROUPS = CLASSES // MEMBERS
#: Words whose counts travel with the model; the counts of all others are joined.
FREQUENT = 200_000
#: Tokens in a gradient step, and passes that average the weights.
STEP, ROUNDS = 2048, 2
#: Bytes of text in a block that trains by itself, and training tokens for each shard of weights.
TRAINED_BYTES, SHARD_TOKENS = 1 << 20, 1 << 20
#: A weight's key: a context's hash of so many bits, then a byte for the group or the class.
CONTEXT_BITS, OUTCOME = 48, np.uint64(255)
#: The end of a text is a token of its own.
END = 0x6A09E667F3BCC908
#: Distinct words, or weights, that a task gathers before it adds them up.
GATHERED = 2_000_000
#: What blocks and shards send each other. A shard's own weights name no block.
MESSAGE = "shard long, block long, data binary"


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, hash, shared class) of all tokens in order, each text followed by its end."""
    document, start, end, hashes = block.words(lower=True)
    data = np.where((block.data >= 65) & (block.data <= 90), block.data + np.uint8(32), block.data)
    endings = SpanHashes(data).of(np.maximum(start, end - 3), end) % np.uint64(SHARED_CLASSES)
    places = np.searchsorted(document, np.arange(len(block.ids)), side="right")
    return (np.insert(document, places, np.arange(len(block.ids))), np.insert(hashes, places, np.uint64(END)),
            np.insert(endings.astype(np.int64), places, 0))


def count_tokens(training: DataFrame) -> DataFrame:
    """(word, class, n): how often each token, by its hash, occurs in frames of id and text."""

    def counts(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        word, kind, n = (np.concatenate(x) for x in zip(*held))
        word, first, at = np.unique(word, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(word.view(np.int64)), pa.array(kind[first]), pa.array(np.bincount(at, n).astype(np.int64))], ["word", "class", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, block in read_blocks(batches):
            _, word, kind = tokens(block)
            word, first, n = np.unique(word, return_index=True, return_counts=True)
            held.append((word, kind[first], n))
            size += len(word)
            if size >= GATHERED:
                yield counts(held)
                held, size = [], 0
        if held:
            yield counts(held)

    return training.mapInArrow(run, "word long, class long, n long").groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Model:
    """What scoring needs: corpus totals, the frequent words in ascending order of hash with
    their counts and classes, each class's denominator, and the number of weight shards."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    class_size: np.ndarray
    shards: int

    def known(self, word: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count or 0, class) of each token."""
        if not len(self.words):
            return np.zeros(len(word), np.int64), shared + OWN_CLASSES
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        found = self.words[at] == word
        return np.where(found, self.counts[at], 0), np.where(found, self.kinds[at], shared + OWN_CLASSES)


def features(document: np.ndarray, word: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The contexts of each token, as keys: none, the word before, the one before that,
    both together, and the classes three and four places back. None looks past its text."""

    def back(values: np.ndarray, k: int) -> np.ndarray:
        moved = np.zeros(len(values), np.uint64)
        if k < len(values):
            moved[k:] = np.where(document[k:] == document[:-k], values[:-k].astype(np.uint64) + np.uint64(1), 0)
        return moved

    one, two = back(word, 1), back(word, 2)
    pair = mixed(one) + two
    given = [np.zeros(len(word), np.uint64), one, two, pair, back(kind, 3), back(kind, 4)]
    return np.stack([mixed(x + np.uint64(i << 40)) >> np.uint64(64 - CONTEXT_BITS) << np.uint64(8) for i, x in enumerate(given)], axis=1)


def packed(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Ascending keys and their values, compressed: first the number of keys, then the steps
    from key to key and the values, both byte by byte."""
    columns = [np.diff(keys, prepend=np.uint64(0)), *values]
    planes = b"".join(c.view(np.uint8).reshape(len(keys), c.itemsize).T.tobytes() for c in columns)
    return len(keys).to_bytes(8, "little") + pa.compress(planes, CODEC, asbytes=True)


def unpacked(data: bytes, *kinds: type) -> list[np.ndarray]:
    """The keys and the columns of values, of these kinds, behind ``packed``."""
    n, found, at = int.from_bytes(data[:8], "little"), [], 0
    widths = [np.dtype(kind).itemsize for kind in (np.uint64, *kinds)]
    planes = np.frombuffer(pa.decompress(data[8:], n * sum(widths), CODEC), np.uint8)
    for kind, width in zip((np.uint64, *kinds), widths):
        found.append(np.ascontiguousarray(planes[at:at + n * width].reshape(width, n).T).view(kind).ravel())
        at += n * width
    return [np.cumsum(found[0], dtype=np.uint64), *(v.astype(np.float32) for v in found[1:])]


def messages(block: int, shards: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """A block's ascending keys and their values as one row for each shard that has any."""
    shard = (keys >> np.uint64(8)) * np.uint64(shards) >> np.uint64(CONTEXT_BITS)
    cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
    some = np.flatnonzero(np.diff(cuts))
    data = [packed(*(x[cuts[s]:cuts[s + 1]] for x in (keys, *values))) for s in some]
    return _message(some.tolist(), [block] * len(some), data)


def _message(shards: list, blocks: list, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(blocks, pa.int64()), pa.array(data, pa.binary())],
                                      ["shard", "block", "data"])


def in_turn(rows: DataFrame, receiver: str, sender: str) -> DataFrame:
    """Rows of one receiver behind each other in one task, its own row, without a sender,
    first: the task then reads them one at a time instead of holding them all."""
    return rows.repartition(receiver).sortWithinPartitions(receiver, sender)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(shard, its rows (shard, block, data)) for messages in turn."""
    rows = ((shard, block, data.as_py()) for batch in batches for shard, block, data in zip(
        batch.column("shard").to_pylist(), batch.column("block").to_pylist(), batch.column("data")))
    return groupby(rows, itemgetter(0))


def needed(given: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Keys of each token's contexts with the group of its class."""
    return given | (kind // MEMBERS).astype(np.uint64)[:, None]


class Weights:
    """The weights of a block's contexts: a row of groups for each context, and a row of
    members for each context and group that a token of the block needs. A weight that was
    never seen in training stays 0."""

    def __init__(self, given: np.ndarray, kind: np.ndarray) -> None:
        keys = needed(given, kind).ravel()
        self.order = np.argsort(keys)
        keys = keys[self.order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        self.needed, members = keys[new], np.empty(len(keys), np.int64)
        members[self.order] = np.cumsum(new) - 1
        members = members.reshape(given.shape)
        context = self.needed & ~OUTCOME
        new = np.append(True, context[1:] != context[:-1])[:len(context)]
        self.contexts = context[new]
        self.rows = (np.cumsum(new) - 1)[members], members
        self.right = kind // MEMBERS, kind % MEMBERS
        self.tables = np.zeros((len(self.contexts), GROUPS), np.float32), np.zeros((len(self.needed), MEMBERS), np.float32)

    def load(self, told: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Takes over what the shards know; returns which weights that are, for each table."""
        known = tuple(np.zeros(t.shape, bool) for t in self.tables)
        for keys, weights in (unpacked(data, np.float16) for data in told):  # one shard at a time, to save memory
            context, outcome = keys & ~OUTCOME, (keys & OUTCOME).astype(np.int64)
            of_group, kind = outcome < GROUPS, np.maximum(outcome - GROUPS, 0)
            for table, seen, rows, wanted, column, chosen in (
                    (self.tables[0], known[0], self.contexts, context, outcome, of_group),
                    (self.tables[1], known[1], self.needed, context | (kind // MEMBERS).astype(np.uint64), kind % MEMBERS, ~of_group)):
                at = np.searchsorted(rows, wanted[chosen])  # shards answer only what was asked
                table[at, column[chosen]] = weights[chosen]
                seen[at, column[chosen]] = True
        return known

    def train(self, told: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Descends on the block's tokens from the given weights; returns (key, weight, uses)."""
        known = self.load(told)
        for seen, rows, right in zip(known, self.rows, self.right):
            seen[rows, right[:, None]] = True
        energies = [np.zeros(len(table), np.float32) for table in self.tables]
        # Each step's features, sorted by row; rows of both tables have the order of the keys.
        width = self.rows[0].shape[1]
        step = self.order // (width * STEP)
        order = self.order[np.argsort(step.astype(np.min_scalar_type(len(self.order) // (width * STEP))), kind="stable")]
        for at in range(0, len(self.right[0]), STEP):
            own = order[at * width:(at + STEP) * width] - at * width
            for table, seen, energy, rows, right in zip(self.tables, known, energies, self.rows, self.right):
                descend(table, seen, energy, rows[at:at + STEP], right[at:at + STEP], own)
        (context, group), (need, member) = (np.nonzero(seen) for seen in known)
        kind = (self.needed[need] & OUTCOME) * np.uint64(MEMBERS) + member.astype(np.uint64)
        found = np.concatenate([self.contexts[context] | group.astype(np.uint64), self.needed[need] & ~OUTCOME | kind + np.uint64(GROUPS)])
        value = np.concatenate([table[seen] for table, seen in zip(self.tables, known)])
        uses = np.concatenate([np.bincount(rows.ravel(), minlength=len(table))[at] for table, rows, at in zip(self.tables, self.rows, (context, need))])
        order = np.argsort(found)
        return found[order], value[order].astype(np.float16), uses[order].astype(np.float32)

    def class_probability(self) -> np.ndarray:
        """The probability of each token's class given its contexts."""
        p = np.ones(len(self.right[0]))
        for table, rows, right in zip(self.tables, self.rows, self.right):
            for at in range(0, len(p), STEP):
                part = right[at:at + STEP]
                p[at:at + STEP] *= _softmax(table, rows[at:at + STEP])[np.arange(len(part)), part]
        return p


def _softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights.take(rows[:, 0], axis=0)
    for k in range(1, rows.shape[1]):
        logits += weights.take(rows[:, k], axis=0)
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def descend(weights: np.ndarray, known: np.ndarray, energy: np.ndarray, rows: np.ndarray, right: np.ndarray, order: np.ndarray,
            rate: float = 0.5) -> None:
    """One gradient step on the known weights; ``energy`` holds each row's past gradients and
    slows it down. ``order`` sorts the rows."""
    gradient = _softmax(weights, rows)
    gradient[np.arange(len(right)), right] -= 1
    flat = rows.ravel()[order]
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    touched, uses = flat[first], np.diff(np.append(first, len(flat)))
    total = np.add.reduceat(gradient.take(order // rows.shape[1], axis=0), first, axis=0) / np.sqrt(uses)[:, None].astype(np.float32)
    total *= known.take(touched, axis=0)
    energy[touched] += np.einsum("ij,ij->i", total, total)
    weights[touched] = weights.take(touched, axis=0) - total * (rate / np.sqrt(energy[touched] + 1))[:, None]


def _tokens_of(row: pa.RecordBatch, block: Block, model: Model, training: bool) -> tuple[np.ndarray, ...]:
    """(document, word, count or 0, class) of a stored block's tokens; for training without
    the documents held out."""
    document, word, shared_class = tokens(block)
    if training:
        stays = ~_others(row).field("held_out").to_numpy(zero_copy_only=False)[document]
        document, word, shared_class = document[stays], word[stays], shared_class[stays]
    return document, word, *model.known(word, shared_class)


def _others(row: pa.RecordBatch) -> pa.StructArray:
    """The columns beside the text of a stored block's documents."""
    with pa.ipc.open_stream(row.column("rest")[0].as_buffer()) as stored:
        return stored.read_next_batch().column("row")


def _with_told(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(number, row, block, told) of every stored block: ``told`` are the packed weights that
    shards sent to it, in the rows behind its own."""

    def whole(row: pa.RecordBatch, told: list[bytes]) -> tuple:
        _, _, block, _, _ = next(each_stored([row]))
        return row.column("block")[0].as_py(), row, block, told

    row, told = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            if "told" in batch.schema.names and batch.column("told")[i].is_valid:
                told.append(batch.column("told")[i].as_py())
                continue
            if row:
                yield whole(row, told)
            row, told = batch.slice(i, 1), []
    if row:
        yield whole(row, told)


def with_weights(blocks: DataFrame, weights: DataFrame, model: Model, training: bool) -> DataFrame:
    """The blocks, each followed by rows that hold the weights of its contexts in ``told``."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, row, block, _ in _with_told(batches):
            document, word, _, kind = _tokens_of(row, block, shared.value, training)
            yield messages(number, shared.value.shards, np.unique(needed(features(document, word, kind), kind)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, sent in _by_shard(batches):
            keys, weights = np.zeros(0, np.uint64), np.zeros(0, np.float16)
            for _, block, data in sent:
                if block is None:
                    keys, weights = unpacked(data, np.float16)
                    weights = weights.astype(np.float16)
                    continue
                need, = unpacked(data)
                context, group = need & ~OUTCOME, need & OUTCOME
                low = np.sort(np.concatenate([np.unique(context), context | group * np.uint64(MEMBERS) + np.uint64(GROUPS)]))
                high = low + np.where(low & OUTCOME, np.uint64(MEMBERS), np.uint64(GROUPS))
                first, end = np.searchsorted(keys, low), np.searchsorted(keys, high)
                n = end - first
                at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
                yield _message([shard], [block], [packed(keys[at], weights[at])])

    asked = weights.unionByName(blocks.mapInArrow(ask, MESSAGE))
    told = in_turn(asked, "shard", "block").mapInArrow(answer, MESSAGE).withColumnRenamed("data", "told")
    return in_turn(blocks.unionByName(told, allowMissingColumns=True), "block", "shard")


def _added_up(sent: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(key, sum of weight * uses, sum of uses) with every key once, in ascending order."""
    keys, *sums = (np.concatenate(x) for x in zip(*sent))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], *(np.add.reduceat(x[order], first) if len(first) else x for x in sums)


def _trained(blocks: DataFrame, weights: DataFrame, model: Model) -> DataFrame:
    """The weights after each block has descended on its training documents: averaged by uses
    where blocks had them, unchanged elsewhere."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, row, block, told in _with_told(batches):
            document, word, _, kind = _tokens_of(row, block, shared.value, True)
            if len(word):
                yield messages(number, shared.value.shards, *Weights(features(document, word, kind), kind).train(told))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(0, np.float32)
        for shard, sent in _by_shard(batches):
            before, held, waiting = none[:2], [none], 0
            for _, block, data in sent:
                if block is None:
                    before = unpacked(data, np.float16)
                    continue
                keys, values, uses = unpacked(data, np.float16, np.float32)
                held.append((keys, values * uses, uses))
                waiting += len(keys)
                if waiting >= GATHERED:
                    held, waiting = [_added_up(held)], 0
            keys, values, uses = _added_up(held)
            keys, at = np.unique(np.concatenate([keys, before[0]]), return_index=True)  # the first of equal keys
            yield _message([shard], [None], [packed(keys, np.concatenate([values / uses, before[1]])[at].astype(np.float16))])

    sent = weights.unionByName(blocks.mapInArrow(run, MESSAGE))
    return staged(in_turn(sent, "shard", "block").mapInArrow(merge, MESSAGE), "weights")


def fit(blocks: DataFrame, counts: DataFrame) -> tuple[Model, DataFrame]:
    """Learns from the blocks' training documents and their token counts; returns the model
    and its weights (shard, block, data)."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()  # FREQUENT rows at most
    rank = np.arange(len(top))
    kinds = np.where(rank < OWN_CLASSES, rank, top["class"].to_numpy(np.int64) + OWN_CLASSES)
    own = set(top["word"][:OWN_CLASSES].tolist())
    size = np.ones(CLASSES)
    total = distinct = 0
    rest = counts.where(~F.col("word").isin(own)) if own else counts
    for kind, n, words in rest.groupBy("class").agg(F.sum("n"), F.count("*")).collect():  # a row a class
        size[kind + OWN_CLASSES] = n + 0.5 * (words + 1)
        total, distinct = total + n, distinct + words
    own_counts = top["n"].to_numpy(np.int64)[:OWN_CLASSES]
    size[:len(own_counts)] = own_counts + 0.5
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    total = int(total + own_counts.sum())
    model = Model(total, distinct + len(own_counts), words[order], top["n"].to_numpy(np.int64)[order], kinds[order], size,
                  1 + total // SHARD_TOKENS)
    weights = blocks.sparkSession.createDataFrame([], MESSAGE)
    for r in range(ROUNDS):  # every block takes part in one round
        own_round = blocks.where((F.shiftright("block", 24) + F.col("block")) % ROUNDS == r)
        weights = _trained(with_weights(own_round, weights, model, True) if r else own_round, weights, model)
    return model, weights


def _partly_scored(blocks: DataFrame, model: Model, kind_of_name: str) -> DataFrame:
    """Each row's sums over all but the counts of rare words, whose hashes are in ``rare``."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for _, row, block, told in _with_told(batches):
            document, word, count, kind = _tokens_of(row, block, model, False)
            weights = Weights(features(document, word, kind), kind)
            weights.load(told)
            of_class = weights.class_probability()
            others = _others(row)
            n = len(block.ids)
            rare, sizes = count == 0, np.bincount(document, minlength=n)
            ends = np.cumsum(np.bincount(document[rare], minlength=n))
            common = np.bincount(document, np.where(rare, 0.0, np.log10(count + 0.5)), n)
            classes = np.bincount(document, np.log10(np.maximum(of_class, 1e-30)) - np.log10(model.class_size[kind]), n)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(word[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [others.field("name"), others.field("held_out"), pa.array(sizes), pa.array(sizes - np.bincount(document[rare], minlength=n)),
                 pa.array(common), pa.array(classes), lists],
                ["name", "held_out", "n_tokens", "n_common", "common", "classes", "rare"])

    return blocks.mapInArrow(run, f"name {kind_of_name}, held_out boolean, n_tokens long, n_common long, common double, classes double, rare array<long>")


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Learns from the rows where ``held_out`` is not true and scores all. Scores are the log10
    probability of the text with its end: ``base_score`` by smoothed word counts alone,
    ``score`` by the model. Letter case of A-Z is ignored; null and empty texts hold the end
    alone; repeated rows count as often as they occur; other columns are not read."""
    given = docs.select(*named(F.xxhash64(id_col), F.col(text_col)), F.col(id_col).alias("name"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = given.where("not held_out").select("id", "text")
    counts = staged(count_tokens(training), "word-counts")
    blocks = to_blocks(given.drop("id"), None, "text", TRAINED_BYTES)
    model, weights = fit(blocks, counts)
    scored = _partly_scored(with_weights(blocks, weights, model, False), model, given.schema["name"].dataType.simpleString())
    partly = staged(scored.withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    rare = partly.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
    joined = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("more"),
        F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    both = partly.join(joined, "row", "left")
    words = F.col("common") + F.coalesce("rest", F.lit(0.0))
    unit = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return both.select(
        F.col("name").alias(id_col), "held_out", "n_tokens", (F.col("n_common") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (words - F.col("n_tokens") * unit).alias("base_score"),
        (words + F.col("classes")).alias("score"))
