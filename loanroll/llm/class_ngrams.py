"""Perplexity from a Brown class-based bigram model.

Words are assigned to classes by exchange clustering. The probability of a word
after another is that of its class after the other's class, times that of the
word within its class. The model is learned from all training documents:

1. Words are counted. The most frequent ones form a table of bounded size.
2. The most frequent words are clustered one by one. All others share a unit with
   words of the same ending. Pairs of neighbouring units are counted, and
   exchange clustering moves units between classes while that makes the training
   text likelier. Their number bounds this work.
3. Every other word is counted by the classes of the clustered words beside it,
   and gets the class that makes those places likeliest. Only words that are
   unseen or too rare for that keep the class of their ending.
4. Each text becomes the path of its words' classes, in one pass. Words outside the
   frequent table are left as rows and joined with the full table of counts and
   classes, which no task or driver has to hold.
5. Transitions between classes are counted on the paths of the training documents,
   and texts are scored by their paths, so that neither reads the words again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanroll.llm.checkpoints import checkpointed

#: The end of a text, counted like a word; no word is empty.
END = b""
#: Frequent words whose counts every task gets.
FREQUENT = 100_000
#: Most frequent words that are clustered one by one.
WORD_UNITS = 1_000
#: Units for all other words, by a hash of the last letters.
ENDING_UNITS = 200
CLASSES = 40
#: A word needs so many places beside clustered words to get a class by them.
LEAST_PLACES = 3
#: Bytes of text that a task takes apart at a time, or one text if that is longer.
SLICE = 4_000_000


def _unit(word: bytes, own: dict[bytes, int]) -> int:
    found = own.get(word)
    return len(own) + zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % ENDING_UNITS if found is None else found


@dataclass(frozen=True)
class _Tokens:
    """The words of some neighbouring texts in order, each text followed by its end."""

    first: int
    #: Tokens of each text.
    lengths: np.ndarray
    #: The distinct tokens, and for each token its number among them.
    words: pa.Array
    ids: np.ndarray

    def of_words(self, values: list | np.ndarray, kind: type = np.int64, before: tuple = ()) -> np.ndarray:
        """A value of each distinct token, for all tokens; ``before`` goes in front."""
        return np.concatenate([np.array(before, kind), np.array(values, kind)[self.ids]])


def _tokens(texts: pa.Array) -> Iterator[_Tokens]:
    """All whole texts, ASCII letters in lower case, in slices of bounded size."""
    texts = texts.cast(pa.binary()).view(pa.string())
    slices = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // SLICE
    starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
    for i, j in zip(starts, [*starts[1:], len(texts)]):
        plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts.slice(i, j - i).fill_null("")))
        # A space after the last word leaves an empty word there: the text's end.
        split = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(plain, "", " ")))
        found = split.flatten().dictionary_encode()
        yield _Tokens(i, split.value_lengths().to_numpy(), found.dictionary.cast(pa.binary()), found.indices.to_numpy())


def count_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (binary, ASCII letters in lower case) and ``count`` over all whole texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in _tokens(batch.column(0)):
                yield pa.RecordBatch.from_arrays([t.words, pa.array(np.bincount(t.ids))], ["word", "count"])

    return (
        documents.select(text)
        .mapInArrow(count, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _frequent_words(counts: DataFrame) -> dict[bytes, int]:
    """Words and counts, the most frequent first: all those over a count that no more than FREQUENT words reach."""
    # One row per distinct count; those above the limit of the sum are cut before they are collected.
    above = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = (
        counts.groupBy("count").agg(F.count("*").alias("words"))
        .withColumn("upto", F.sum("words").over(above))
        .where(F.col("upto") <= FREQUENT)
        .agg(F.min("count"))
        .first()[0]
    )
    if least is None:
        return {}
    rows = counts.where(F.col("count") >= least).collect()
    return {bytes(r["word"]): r["count"] for r in sorted(rows, key=lambda r: (-r["count"], bytes(r["word"])))}


def _count_pairs(documents: DataFrame, text: str, size: int, unit_of: Callable[[bytes], int]) -> np.ndarray:
    """Matrix of how often one of ``size`` units follows another, the end standing before each text's first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for t in _tokens(batch.column(0)):
                seen = t.of_words([unit_of(w) for w in t.words.to_pylist()], before=(unit_of(END),))
                np.add.at(pairs, seen[:-1] * size + seen[1:], 1)
        at = np.flatnonzero(pairs)
        for part in np.array_split(at, len(at) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(pairs[part])], ["pair", "count"])

    # At most size * size rows.
    rows = (
        documents.select(text).mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("n")).toArrow()
    )
    matrix = np.zeros(size * size)
    matrix[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return matrix.reshape(size, size)


def _count_places(documents: DataFrame, text: str, clustered: dict[bytes, int], classes: int) -> DataFrame:
    """``word``, and in ``places`` how often it stands between which classes, for words that aren't ``clustered``.

    A place is ``(before + 1) * (classes + 1) + after + 1``, with -1 for a neighbour that isn't clustered.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in _tokens(batch.column(0)):
                seen = t.of_words([clustered.get(w, -1) for w in t.words.to_pylist()], before=(clustered[END],)) + 1
                at = np.flatnonzero(seen == 0)
                place = seen[at - 1] * (classes + 1) + seen[at + 1]
                at, place = at[place > 0] - 1, place[place > 0]
                found, n = np.unique(t.ids[at] * (classes + 1) ** 2 + place, return_counts=True)
                word, place = np.divmod(found, (classes + 1) ** 2)
                yield pa.RecordBatch.from_arrays(
                    [t.words.take(pa.array(word)), pa.array(place, pa.int32()), pa.array(n)], ["word", "place", "n"]
                )

    return (
        documents.select(text)
        .mapInArrow(count, "word binary, place int, n bigint")
        .repartition("word")  # both groupings below keep it
        .groupBy("word", "place")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("place", "n")).alias("places"))
    )


def _count_transitions(paths: DataFrame, classes: int) -> np.ndarray:
    """Matrix of how often a word of one class follows one of another, over all neighbouring words of ``paths``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(classes * classes)
        for batch in batches:
            seen, lengths = _joined(batch.column(0), classes)
            copies = batch.column(1).to_numpy() / lengths
            pairs += np.bincount(seen[:-1] * classes + seen[1:], np.repeat(copies, lengths), classes * classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes * classes)), pa.array(pairs)], ["pair", "n"])

    # At most classes * classes rows.
    rows = paths.select("path", "n_tokens").mapInArrow(count, "pair bigint, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    joint = np.zeros(classes * classes)
    joint[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return joint.reshape(classes, classes)


def _joined(paths: pa.Array, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of several paths one after another, an end in front, and the length of each path."""
    kind = np.min_scalar_type(classes)
    seen = np.frombuffer(b"".join(paths.to_pylist()), kind)
    return np.concatenate([[0], seen]), pc.binary_length(paths).to_numpy() // kind.itemsize


def _place_gains(transitions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 likelihood of each place, by row, for a word of each class, by column."""
    classes = len(sizes)
    before = np.vstack([np.zeros(classes), transitions - sizes])
    after = np.vstack([np.zeros(classes), transitions.T])
    gains = (before[:, None] + after[None]).reshape(-1, classes)
    gains[:, 0] = -np.inf  # the end's own class
    return gains


def exchange_clustering(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """The class of each unit, found by moving one unit at a time to where the bigram likelihood is highest.

    Unit 0, the end of a text, keeps class 0 to itself. Units start in the order
    of their frequency, dealt to the classes in turn. Stops when a sweep moves
    nothing, or after ``sweeps``.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    order = order[order != 0]
    of = np.zeros(size, np.int64)
    if classes < 2:
        return of
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    joint = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member  # of each unit, by class
    xlogx = lambda n: n * np.log(np.maximum(n, 1))
    for _ in range(sweeps):
        moved = 0
        for u in order:
            home, out, into, loop = of[u], after[u].copy(), before[u].copy(), pairs[u, u]
            out[home] -= loop
            into[home] -= loop
            joint[home] -= out
            joint[:, home] -= into
            joint[home, home] -= loop
            right, left = joint.sum(1), joint.sum(0)
            gain = (
                (xlogx(joint + out) - xlogx(joint)).sum(1)
                + (xlogx(joint + into[:, None]) - xlogx(joint)).sum(0)
                - (xlogx(right + out.sum() + loop) - xlogx(right))
                - (xlogx(left + into.sum() + loop) - xlogx(left))
            )
            own = np.diag(joint)
            gain += xlogx(own + out + into + loop) + xlogx(own) - xlogx(own + out) - xlogx(own + into)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            if gain[best] <= gain[home] + 1e-9:
                best = home
            joint[best] += out
            joint[:, best] += into
            joint[best, best] += loop
            if best != home:
                moved += 1
                of[u] = best
                after[:, home] -= pairs[:, u]
                after[:, best] += pairs[:, u]
                before[:, home] -= pairs[u]
                before[:, best] += pairs[u]
        if not moved:
            break
    return of


@dataclass(frozen=True)
class WordClasses:
    """Counts and classes of words: ``vocabulary`` has those of all, the rest is of bounded size."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    #: Count and class of each frequent word.
    frequent: dict[bytes, tuple[int, int]]
    own_units: dict[bytes, int]
    class_of: np.ndarray
    #: log10 of each class's smoothed size.
    class_sizes: np.ndarray


@dataclass(frozen=True)
class ClassModel(WordClasses):
    """Classes of words and how they follow each other."""

    #: log10 of a class after another.
    transitions: np.ndarray
    #: The documents given for training with their id and text columns, and their paths.
    given: tuple[DataFrame, str, str]
    paths: DataFrame


def train_class_model(
    documents: DataFrame,
    text: str = "text",
    classes: int = CLASSES,
    trains: Column | None = None,
    id_column: str = "doc_id",
) -> ClassModel:
    """Learn from all whole texts, or from those where ``trains`` holds; null texts count as empty.

    The paths of all ``documents`` are kept, so that scoring the same DataFrame, with the
    texts that took no part in training, needs no second pass. Ids must be unique.
    """
    trains = F.lit(True) if trains is None else trains
    words = _learn_classes(documents.where(trains), text, classes)
    paths = checkpointed(_class_paths(documents, words, id_column, text, trains))
    joint = _count_transitions(paths.where("trains"), classes)
    return ClassModel(**vars(words), transitions=_log_shares(joint), given=(documents, id_column, text), paths=paths)


def _learn_classes(documents: DataFrame, text: str, classes: int) -> WordClasses:
    """Count and cluster the words. Counts and classes are checkpointed: they are read again."""
    counts = checkpointed(count_tokens(documents, text))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = _frequent_words(counts)
    own = {END: 0}
    for word in list(frequent)[:WORD_UNITS]:
        own.setdefault(word, len(own))
    pairs = _count_pairs(documents, text, len(own) + ENDING_UNITS, lambda word: _unit(word, own))
    class_of = exchange_clustering(pairs, classes)
    member = np.eye(classes)[class_of]
    joint = member.T @ pairs @ member
    clustered = {word: int(class_of[unit]) for word, unit in own.items()}
    if classes > 1:
        gains = _place_gains(_log_shares(joint), np.log10(joint.sum(0) + 0.5))
        places = _count_places(documents, text, clustered, classes)
        vocabulary = counts.join(places.select("word", _likeliest_class(gains)("places").alias("class")), "word", "left")
    else:
        vocabulary = counts.withColumn("class", F.lit(None).cast("int"))

    def classes_of(words: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(words.to_pylist(), found.to_pylist())
        return pa.array([int(class_of[_unit(w, own)]) if c is None else c for w, c in pairs], pa.int32())

    classes_of.__annotations__ = {"words": pa.Array, "found": pa.Array, "return": pa.Array}
    vocabulary = checkpointed(vocabulary.withColumn("class", F.arrow_udf(classes_of, "int")("word", "class")))
    sizes = np.full(classes, 0.5)  # a share for words never seen
    for r in vocabulary.groupBy("class").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["class"]] += r.n + 0.5 * r.v
    least = min(frequent.values(), default=None)
    if least is not None:
        frequent = {bytes(r["word"]): (r["count"], r["class"]) for r in vocabulary.where(F.col("count") >= least).collect()}
    return WordClasses(vocabulary, total.n, total.v, frequent, own, class_of, np.log10(sizes))


def _log_shares(joint: np.ndarray) -> np.ndarray:
    """log10 of how likely each class is after another, smoothed."""
    return np.log10((joint + 0.1) / (joint.sum(1, keepdims=True) + 0.1 * len(joint)))


def _likeliest_class(gains: np.ndarray):
    """UDF from a word's places to its class; null if they are too few."""

    def find(places: pa.Array) -> pa.Array:
        flat, ends = places.flatten(), np.cumsum([0, *places.value_lengths().to_pylist()])
        place, n = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        found: list[int | None] = [None] * len(places)
        for k in np.flatnonzero(np.diff(np.cumsum([0, *n])[ends]) >= LEAST_PLACES).tolist():
            i, j = ends[k], ends[k + 1]
            found[k] = int(np.argmax(n[i:j] @ gains[place[i:j]]))
        return pa.array(found, pa.int32())

    find.__annotations__ = {"places": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "int")


def score_documents(documents: DataFrame, model: ClassModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text with its end: by smoothed
    word frequencies, and by the class model. Perplexity is
    ``pow(10, -score / n_tokens)``. A null text counts as empty: its end is scored.
    Ids must be unique.
    """
    given = (documents, id_column, text) == model.given
    paths = model.paths if given else _class_paths(documents, model, id_column, text, F.lit(False))
    base_size = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return paths.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", (F.col("log") - base_size * F.col("n_tokens")).alias("base_score"),
        (F.col("log") + _path_score(model.transitions, model.class_sizes)("path")).alias("score"),
    )


def _class_paths(documents: DataFrame, words: WordClasses, id_column: str, text: str, trains: Column) -> DataFrame:
    """One row per document: ``id``, ``trains``, ``n_tokens``, ``n_known``, ``log`` and ``path``.

    ``log`` sums log10 of the words' smoothed counts, ``path`` has the class of each token.
    """
    classes = len(words.class_sizes)
    local = (words.frequent, words.own_units, words.class_of)
    shared = documents.sparkSession.sparkContext.broadcast(local)  # bounded by FREQUENT and the number of units
    kind = documents.schema[id_column].dataType
    columns = {
        "id": to_arrow_type(kind), "word": pa.binary(), "place": pa.int64(), "trains": pa.bool_(),
        "n_tokens": pa.int64(), "n_known": pa.int64(), "log": pa.float64(), "path": pa.binary(),
    }

    def rows(**values) -> pa.RecordBatch:
        n = len(values["id"])
        return pa.RecordBatch.from_pydict({c: pa.array(values[c], t) if c in values else pa.nulls(n, t) for c, t in columns.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, own, class_of = shared.value
        for batch in batches:
            for t in _tokens(batch.column(1)):
                found = t.words.to_pylist()
                entries = [frequent.get(w) or (None, class_of[_unit(w, own)]) for w in found]
                left = t.of_words([count is None for count, _ in entries], bool)
                logs = t.of_words(np.log10([0.5 if count is None else count + 0.5 for count, _ in entries]), float)
                logs[left] = 0
                path = t.of_words([c for _, c in entries], np.min_scalar_type(classes))
                ends = np.cumsum(t.lengths)
                starts = ends - t.lengths
                docs, trains = (batch.column(i).slice(t.first, len(ends)) for i in (0, 2))
                yield rows(
                    id=docs,
                    # A document's own row has a key that no word can have: words hold no space.
                    word=[b" " + str(doc).encode() for doc in docs.to_pylist()],
                    trains=trains,
                    n_tokens=t.lengths,
                    n_known=np.add.reduceat(~left, starts, dtype=np.int64),
                    log=np.add.reduceat(logs, starts),
                    path=[path[i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist())],
                )
                at = np.flatnonzero(left)
                of = np.repeat(np.arange(len(ends)), t.lengths)[at]
                yield rows(id=docs.take(pa.array(of)), word=t.words.take(pa.array(t.ids[at])), place=at - starts[of])

    parts = documents.select(id_column, text, F.coalesce(trains, F.lit(False))).mapInArrow(
        read,
        f"id {kind.simpleString()}, word binary, place bigint, trains boolean, n_tokens bigint, n_known bigint, log double, path binary",
    )
    least = min((count for count, _ in words.frequent.values()), default=float("inf"))
    rare = words.vocabulary.where(F.col("count") < least)
    seen = F.coalesce(F.col("count"), F.lit(0))
    return (
        parts.join(rare, "word", "left")
        .groupBy("id")
        .agg(
            F.max("trains").alias("trains"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("n_known", (seen > 0).cast("long"))).alias("n_known"),
            F.sum(F.coalesce("log", F.log10(seen + 0.5))).alias("log"),
            F.first("path", ignorenulls=True).alias("path"),
            # Classes of rare words take the place of those by ending.
            F.collect_list(F.col("place") * classes + F.col("class")).alias("changed"),
        )
        .select("id", "trains", "n_tokens", "n_known", "log", _changed_path(classes)("path", "changed").alias("path"))
    )


def _changed_path(classes: int):
    """UDF: paths with other classes at some places, each given as place * classes + class."""

    def change(paths: pa.Array, changed: pa.Array) -> pa.Array:
        seen, lengths = _joined(paths, classes)
        ends = np.cumsum(lengths)
        of = np.repeat(np.arange(len(ends)), changed.value_lengths().to_numpy())
        place, new = np.divmod(changed.flatten().to_numpy(), classes)
        seen[1 + (ends - lengths)[of] + place] = new
        seen = seen[1:].astype(np.min_scalar_type(classes))
        return pa.array([seen[i:j].tobytes() for i, j in zip((ends - lengths).tolist(), ends.tolist())], pa.binary())

    change.__annotations__ = {"paths": pa.Array, "changed": pa.Array, "return": pa.Array}
    return F.arrow_udf(change, "binary")


def _path_score(transitions: np.ndarray, sizes: np.ndarray):
    """UDF: log10 likelihood of a text's path, less the sizes of its classes."""

    def score(paths: pa.Array) -> pa.Array:
        seen, lengths = _joined(paths, len(sizes))
        steps = transitions[seen[:-1], seen[1:]] - sizes[seen[1:]]
        return pa.array(np.add.reduceat(steps, np.cumsum(lengths) - lengths) if len(lengths) else [], pa.float64())

    score.__annotations__ = {"paths": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")
