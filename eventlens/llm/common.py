"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import shared_dir
from eventlens.sources.tables import table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that later steps
    read it back instead of computing it again, also after losing an executor.
    Spark removes the files when nothing refers to them any more."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Ask for a broadcast only if ``df`` (cheap to count) has at most
    ``max_rows`` rows; beyond it Spark shuffles both sides as usual."""
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it. An
    expression named inside a lambda is otherwise computed for every element."""
    return F.transform(F.array(value), use)[0]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model may learn labels from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def excerpt(text: Column, doc_id: Column, length: int) -> Column:
    """A passage of at most ``length`` characters at a position drawn from the id,
    for training samples of bounded size."""
    room = F.greatest(F.length(text) - length, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(doc_id), room.cast("bigint")).cast("int") + 1
    return F.substring(text, start, F.lit(length))
