"""Remove passages of 100 bytes or more that the corpus already has.

The index is a logarithmic family of suffix arrays.  A batch of documents
gets a suffix array of its own, which is scanned together with the arrays
already there for long matches; arrays of equal size are merged, so n batches
leave about log n arrays.

The arrays are sparse.  Of each 100-byte window of a text, only the suffix
that begins with the window's least-hashed 32 bytes is kept, so equal windows
keep the same suffix wherever they occur.  Suffixes are ordered by the hash of
those bytes (``head``), then by the hash of all text whose windows chose the
suffix (``stretch``).  Equal stretches are repeated as a whole.  Suffixes that
share only the head may share some windows.  Such a window holds at least 66
bytes from the head on, or 66 bytes up to its end, so only stretches that agree
in one of the two (``right``, ``left``) are compared window by window, and the
result is exact.

A passage may be in a large share of all documents.  Each batch of rows
therefore settles its own repeats: the first document that has a passage
speaks for the others, which are listed by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchbay.llm.text_hashing import RangeHash, mix, slabs
from launchbay.session import read_table, run_dir, shared_dir

LENGTH = 100
HEAD = 32
HALF = (LENGTH + HEAD) // 2
BATCHES = 2

SUFFIX_SCHEMA = "head bigint, stretch bigint, left int, right int, doc_id bigint, known array<bigint>"
WINDOW_SCHEMA = "window bigint, doc_id bigint, known array<bigint>"


class Stretches:
    """The chosen suffixes of some texts: neighbouring windows that choose one suffix form a stretch."""

    def __init__(self, texts: list[str]):
        raw = [t.encode() for t in texts]
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        self.begins = np.concatenate([[0], self.ends[:-1]])
        self.hashed = RangeHash(self.data)
        n = len(self.data) - LENGTH + 1
        self.first = self.last = self.text = np.zeros(0, np.int64)
        self.head = self.stretch = np.zeros(0, np.int64)
        self.at = np.zeros(0, np.int64)
        if n <= 0:
            return
        at = np.arange(len(self.data) - HEAD + 1)
        heads = self.hashed(at, at + HEAD)
        least = (heads & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, size = LENGTH - HEAD + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:n], least[width - size :][:n])
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        for begin, end in zip(self.begins, self.ends, strict=True):  # windows end within their text
            chosen[max(begin, end - LENGTH + 1) : end] = -1
        edges = np.flatnonzero(np.diff(chosen, prepend=-2))
        inside = chosen[edges] >= 0
        self.first, self.last = edges[inside], np.append(edges[1:], n)[inside]
        self.text = np.searchsorted(self.ends, self.first, side="right")
        self.at = chosen[self.first]
        self.head = heads[self.at].view(np.int64)
        self.stretch = self.hashed(self.first, self.last + LENGTH - 1).view(np.int64)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the text up to the end of each head, and of the text from the head on."""
        left = self.hashed(np.maximum(self.at + HEAD - HALF, self.first), self.at + HEAD)
        right = self.hashed(self.at, np.minimum(self.at + HALF, self.last + LENGTH - 1))
        return left.astype(np.uint32).view(np.int32), right.astype(np.uint32).view(np.int32)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of the given stretches."""
        sizes = self.last[which] - self.first[which]
        start = np.arange(sizes.sum()) + np.repeat(self.first[which] - (np.cumsum(sizes) - sizes), sizes)
        return start, self.hashed(start, start + LENGTH).view(np.int64)


def tagged(text: np.ndarray, lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Flatten one list of hashes per text to (text, hash)."""
    lists = [np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in lists]
    return np.repeat(text, [len(x) for x in lists]), np.concatenate([np.zeros(0, np.int64), *lists])


def member(text: np.ndarray, value: np.ndarray, lists: list) -> np.ndarray:
    """Whether each value is in its own text's list."""
    listed, values = tagged(np.arange(len(lists)), lists)
    if not len(values):
        return np.zeros(len(value), bool)
    known = pd.MultiIndex.from_arrays([listed, values])
    return pd.MultiIndex.from_arrays([text, value]).isin(known)


def settle(columns: dict[str, np.ndarray], key: str) -> Iterator[pa.RecordBatch]:
    """Rows of the first document that has each ``key``, then one row per other document with the keys ``known`` to repeat.

    The latter rows get a ``key`` column (the first one) that spreads them evenly.
    """
    order = np.argsort(columns["doc_id"], kind="stable")
    values, docs = columns[key][order], columns["doc_id"][order]
    later = pd.Series(values).duplicated().to_numpy()
    first = order[~later]
    owner = docs[~later][pd.factorize(values)[0]]
    keys = pa.list_(pa.int64())
    yield pa.record_batch({c: v[first] for c, v in columns.items()} | {"known": pa.nulls(len(first), keys)})
    later &= owner != docs
    values, docs = values[later], docs[later]
    begins = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    ids = docs[begins]
    spread = mix(ids.astype(np.uint64)).view(np.int64)
    lists = pa.ListArray.from_arrays(np.append(begins, len(docs)).astype(np.int32), values)
    others = {c: np.zeros(len(ids), v.dtype) for c, v in columns.items()} | {next(iter(columns)): spread, "doc_id": ids}
    yield pa.record_batch(others | {"known": lists})


def joined(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> dict[str, np.ndarray]:
    return {name: np.concatenate(arrays) for name, arrays in zip(names, zip(*parts, strict=True), strict=True)}


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of every document."""
    for batch in batches:
        ids, parts = batch["doc_id"].to_numpy(), []
        for first, run in slabs(batch["text"].to_pylist()):
            s = Stretches(run)
            if len(s.head):
                parts.append((s.head, s.stretch, *s.halves(), ids[first + s.text]))
        if parts:
            yield from settle(joined(parts, ["head", "stretch", "left", "right", "doc_id"]), "stretch")


def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of every document's ``open`` stretches."""
    for batch in batches:
        batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch["open"]), 0))
        ids, opened, parts = batch["doc_id"].to_numpy(), batch["open"].to_pylist(), []
        for first, run in slabs(batch["text"].to_pylist()):
            s = Stretches(run)
            start, window = s.windows(np.flatnonzero(member(s.text, s.stretch, opened[first : first + len(run)])))
            parts.append((window, ids[first + np.searchsorted(s.ends, start, side="right")]))
        if parts:
            yield from settle(joined(parts, ["window", "doc_id"]), "window")


def cut(text: Column, stretches: Column, windows: Column) -> Column:
    """``struct(kept, starts, ends)``: the bytes left and the byte ranges removed.

    ``stretches`` and ``windows`` hold the hashes that earlier documents have;
    repeats within the text are found here.
    """

    @F.pandas_udf("kept binary, starts array<bigint>, ends array<bigint>")
    def udf(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, seen_stretches, seen_windows in batches:
            out = []
            for at, run in slabs(texts):
                s = Stretches(run)
                whole = member(s.text, s.stretch, list(seen_stretches[at : at + len(run)]))
                twice = pd.DataFrame({"t": s.text, "h": s.head}).duplicated(keep=False).to_numpy()
                partly = np.array([x is not None and len(x) > 0 for x in seen_windows[at : at + len(run)]], bool)
                start, window = s.windows(np.flatnonzero(twice | partly[s.text] & ~whole))
                text = np.searchsorted(s.ends, start, side="right")
                again = pd.DataFrame({"t": text, "w": window}).duplicated().to_numpy()
                again |= member(text, window, list(seen_windows[at : at + len(run)]))
                enter = np.bincount(np.concatenate([s.first[whole], start[again]]), minlength=len(s.data) + 1)
                leave = np.bincount(np.concatenate([s.last[whole] + LENGTH - 1, start[again] + LENGTH]), minlength=len(enter))
                gone = np.cumsum(enter - leave)[:-1] > 0
                for begin, end in zip(s.begins, s.ends, strict=True):
                    mine = gone[begin:end]
                    edges = np.flatnonzero(np.diff(mine, prepend=False, append=False))
                    out.append((s.data[begin:end][~mine].tobytes(), edges[0::2], edges[1::2]))
            yield pd.DataFrame(out, columns=["kept", "starts", "ends"])

    return udf(text, stretches, windows)


def long_matches(rows: DataFrame) -> DataFrame:
    """Scan suffixes in order.

    Returns ``doc_id`` with a stretch that an earlier document has
    (``whole``), a stretch that may share windows with others (``open``), or
    the list of stretches ``known`` to repeat.
    """
    alike = Window.partitionBy("head").orderBy("stretch", "doc_id")
    every = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = rows.select(
        "*", F.coalesce((F.lag("stretch").over(alike) == F.col("stretch")) & (F.lag("doc_id").over(alike) < F.col("doc_id")),
                        F.lit(False)).alias("again"),
        (F.first("stretch").over(every) != F.last("stretch").over(every)).alias("differ"),
    ).where("again or differ or known is not null")
    for side in ("left", "right"):
        same = Window.partitionBy("head", side)
        near = near.withColumn(f"{side}_differ", F.min("stretch").over(same) != F.max("stretch").over(same))
    opened = ~F.col("again") & (F.col("left_differ") | F.col("right_differ"))
    return near.where(F.col("again") | opened | F.col("known").isNotNull()).select(
        "doc_id", F.when(F.col("known").isNull() & F.col("again"), F.col("stretch")).alias("whole"),
        F.when(F.col("known").isNull() & opened, F.col("stretch")).alias("open"), "known")


class PassageIndex:
    """Suffix arrays of the documents added so far, kept as Parquet tables in ``folder``.

    Add batches in ascending order of ``doc_id``: of two equal passages, the one
    with the smaller id counts as the earlier.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, str]] = []  # (batches in it, path), largest first
        self.matches: list[str] = []
        self.tables = 0

    def write(self, table: DataFrame) -> str:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table.write.parquet(path)
        return path

    def scan(self, suffix_rows: DataFrame) -> None:
        """Note the long matches of new suffixes with each other and with all levels."""
        for _, path in self.levels:
            suffix_rows = suffix_rows.unionByName(self.spark.read.parquet(path).where("known is null"))
        self.matches.append(self.write(long_matches(suffix_rows)))

    def add(self, documents: DataFrame, last: bool = False) -> None:
        """Scan a batch against the index and, unless it is the ``last``, keep its suffix array."""
        rows = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(suffixes, SUFFIX_SCHEMA)
        if last:
            return self.scan(rows)
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, a), (_, b) = self.levels[-2:]
            merged = self.write(self.spark.read.parquet(a, b).where("known is null").sortWithinPartitions("head", "stretch"))
            self.levels[-2:] = [(2 * n, merged)]
        own = self.write(rows.sortWithinPartitions("head", "stretch"))
        self.scan(self.spark.read.parquet(own))
        self.levels.append((1, own))

    def repeats(self) -> DataFrame:
        """``doc_id``, its ``stretches`` that earlier documents have, and its ``open`` ones, for documents with any."""
        found = self.spark.read.parquet(*self.matches)
        lists = found.groupBy("doc_id").agg(
            F.concat(F.collect_list("whole"), F.flatten(F.collect_list("known"))).alias("stretches"),
            F.collect_list("open").alias("open"))
        return self.spark.read.parquet(self.write(lists))


def earlier_windows(placed: DataFrame) -> DataFrame:
    """``doc_id`` and those ``windows`` of its open stretches that earlier documents have."""
    rows = placed.select("doc_id", "text", "open").mapInArrow(open_windows, WINDOW_SCHEMA)
    first = F.min("doc_id").over(Window.partitionBy("window"))
    again = rows.withColumn("again", F.col("known").isNull() & (first < F.col("doc_id"))).where("again or known is not null")
    return again.groupBy("doc_id").agg(F.concat(
        F.collect_list(F.when(F.col("again"), F.col("window"))), F.flatten(F.collect_list("known"))).alias("windows"))


def remove_repeats(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``text``, the bytes ``kept`` of it, and ``starts`` and ``ends`` of the byte ranges removed.

    A byte goes when it lies in a 100-byte string that also starts earlier, in
    a document with a smaller id or further up in the same one; matches never
    cross documents.  Null texts count as empty.  The documents are indexed in
    ``batches`` ranges of ids.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = PassageIndex(spark, run_dir(spark, "passages"))
    cuts = (texts.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []) if batches > 1 else []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        after = F.lit(True) if low is None else F.col("doc_id") > low
        index.add(texts.where(after if high is None else after & (F.col("doc_id") <= high)), last=high is None)
    placed = texts.join(index.repeats(), "doc_id", "left")  # used twice, but the texts are shuffled once
    found = placed.join(earlier_windows(placed), "doc_id", "left")
    result = found.withColumn("cut", cut(F.col("text"), F.col("stretches"), F.col("windows")))
    return result.select("doc_id", "text", "cut.kept", "cut.starts", "cut.ends")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left."""
    result = remove_repeats(read_table(spark, base_dir, "documents"))
    size = F.octet_length("text").cast("long")
    return result.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
