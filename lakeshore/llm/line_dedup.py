"""Removal of lines that many documents share, with levelled runs of line counts.

A run is a stored table, sorted by line hash, of the number of documents that
hold each line.  A new batch of documents is merged against the lines already
known to be common, which need no further counting, and the rest becomes a run
of its own.  When a level holds ``FANOUT`` runs they are added up into one run
of the next level, so n batches leave a number of runs that grows with log n.
Runs can be saved and reopened, so that later documents are also cleaned of the
lines that earlier ones made common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.stored import Scratch, lower_ascii, text_hash, text_or_empty
from lakeshore.sources.tables import read_table

FANOUT = 3
BATCHES = 4
BLANKS = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]  # two 64-bit hashes of a line's normalised text
RUN = "key_a long, key_b long, docs long"


def line_keys() -> Column:
    """The text's lines, stripped of blanks at both ends, with A-Z lower-cased."""
    return F.transform(F.split(lower_ascii(text_or_empty()), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)))


def key_hashes(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias(KEY[0]), F.xxhash64(F.lit(1), line).alias(KEY[1])]


def count_lines(docs: DataFrame, batch: Column, min_length: int = 1) -> DataFrame:
    """Per batch and line, in how many documents the line occurs."""
    lines = docs.select(batch.alias("batch"), F.explode(F.array_distinct(line_keys())).alias("line"))
    return (lines.filter(F.char_length("line") >= min_length).select("batch", *key_hashes(F.col("line")))
            .groupBy("batch", *KEY).agg(F.count(F.lit(1)).alias("docs")))


class LineRuns:
    """Levelled sorted runs; ``add`` takes one batch, ``common`` gives the result so far.

    ``saved`` is a list of runs that ``save`` wrote.  Those runs are read, never
    changed or deleted, so the list stays valid.  A line is no longer counted once
    ``min_docs`` documents hold it, so ``min_docs`` can't be higher than it was then.
    """

    def __init__(self, scratch: Scratch, min_docs: int, saved: str | None = None):
        self.scratch, self.min_docs = scratch, min_docs
        self.levels: list[list[tuple[str, DataFrame]]] = [[]]
        self._made = 0
        self._reopened: dict[str, str] = {}
        for run in scratch.spark.read.parquet(saved).collect() if saved else ():
            if run["min_docs"] < min_docs:
                raise ValueError(f"these runs count lines up to {run['min_docs']} documents only, not {min_docs}")
            while len(self.levels) <= run["level"]:
                self.levels.append([])
            name = f"saved{len(self._reopened) + 1}"
            self._reopened[name] = run["path"]
            self.levels[run["level"]].append((name, scratch.spark.read.schema(RUN).parquet(run["path"])))

    def save(self, path: str) -> None:
        """Writes the list of the current runs, a few rows, to the new table ``path``."""
        runs = [(at, self.min_docs, self._reopened.get(name) or self.scratch.path(name))
                for at, level in enumerate(self.levels) for name, _ in level]
        self.scratch.spark.createDataFrame(runs, "level int, min_docs int, path string").write.parquet(path)

    def _store(self, counts: DataFrame) -> tuple[str, DataFrame]:
        self._made += 1
        name = f"run{self._made}"
        return name, self.scratch.store(name, counts.repartition(*KEY).sortWithinPartitions(*KEY))

    def _total(self, runs: list[tuple[str, DataFrame]]) -> DataFrame:
        tables = reduce(DataFrame.unionByName, [table for _, table in runs])
        return tables.groupBy(*KEY).agg(F.sum("docs").alias("docs"))

    def add(self, counts: DataFrame) -> None:
        """Adds a batch's ``(key_a, key_b, docs)``, each line once."""
        for _, run in [r for level in self.levels for r in level]:
            counts = counts.join(run.filter(F.col("docs") >= self.min_docs).hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._store(counts))
        for at, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                merged = self._store(self._total(level))
                self.scratch.drop(*(name for name, _ in level if name not in self._reopened))
                self.levels[at] = []
                if at + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[at + 1].append(merged)

    def common(self) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold."""
        runs = [r for level in self.levels for r in level]
        return self._total(runs).filter(F.col("docs") >= self.min_docs).select(*KEY)


def drop_common_lines(docs: DataFrame, scratch: Scratch, min_docs: int = 10, min_length: int = 1,
                      runs: LineRuns | None = None) -> DataFrame:
    """Per document, its text without the lines found in ``min_docs`` documents or more.

    A line counts once per row of ``docs``; lines are compared without outer
    blanks and with A-Z lower-cased, and those with fewer than ``min_length``
    characters always stay.  A NULL or empty text is one empty line.  Columns:
    ``doc_id, n_lines, n_dropped, kept_text``.

    With ``runs`` of earlier documents, lines count there too, and these documents
    are added to them; the number of documents is then that of ``runs``.
    """
    batch = F.pmod(text_hash(), F.lit(BATCHES)).cast("int")
    counted = scratch.store("counted", count_lines(docs, batch, min_length), partition_by="batch")
    runs = runs or LineRuns(scratch, min_docs)
    for number in range(BATCHES):
        runs.add(counted.filter(F.col("batch") == number).drop("batch"))
    common = scratch.store("common", runs.common())

    names = ["doc_id", "text_hash"]
    lines = docs.select("doc_id", text_hash().alias("text_hash"), F.posexplode(line_keys()).alias("at", "line"))
    hit = (lines.filter(F.char_length("line") >= min_length).select(*names, "at", *key_hashes(F.col("line")))
           .join(common, KEY, "left_semi"))
    dropped = scratch.store("dropped", hit.groupBy(*names).agg(F.array_sort(F.collect_set("at")).alias("at")))

    cut = docs.select("doc_id", text_hash().alias("text_hash"), F.split(text_or_empty(), "\n").alias("lines"))
    joined = cut.join(dropped, (cut["text_hash"] == dropped["text_hash"])
                      & cut["doc_id"].eqNullSafe(dropped["doc_id"]), "left")
    # The lines between one dropped line and the next are copied as a slice.
    edges = F.concat(F.array(F.lit(-1)), F.col("at"), F.array(F.size("lines")))
    kept = F.flatten(F.transform(
        F.arrays_zip(F.slice(edges, 1, F.size("at") + 1).alias("a"), F.slice(edges, 2, F.size("at") + 1).alias("b")),
        lambda e: F.slice("lines", e["a"] + 2, e["b"] - e["a"] - 1)))
    return joined.select(
        cut["doc_id"], F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("at"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("at").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept_text"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents after lines shared by ten or more are removed."""
    cleaned = drop_common_lines(read_table(spark, tables_dir, "documents"), Scratch(spark, "line_dedup"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
