"""A stream of the objects that arrive in a store, empty and rewritten ones included.

Spark's own file streams pass over files without a byte and never read a name twice.  This source
goes by the time at which an object was last written: a batch covers a span of time, and whatever
was written within it is read.  The offset is one number, so a restarted stream goes on exactly where
it stopped, and a repeated batch reads the same objects unless they were written anew, in which
case a later batch has them.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from storelens.sources.paths import open_store

OBJECTS_PER_TASK = 1000
LISTED_PER_TASK = 10_000
BATCH_BYTES = 16 << 20


@dataclass
class Share(InputPartition):
    """One of ``parts`` shares of some folders' objects written from ``begin`` to before ``end``, in seconds."""

    folders: list[str]
    part: int
    parts: int
    begin: int
    end: int


class ArrivingObjects(DataSource):
    """``key, event_time, text`` of every object below ``path``; see ``stream_objects``."""

    @classmethod
    def name(cls) -> str:
        return "arriving_objects"

    def schema(self) -> str:
        return "key string, event_time timestamp, text string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"], float(self.options.get("settle_seconds", 60)))


class _Reader(DataSourceStreamReader):
    def __init__(self, root: str, settle_seconds: float):
        self._root, self._settle = root, settle_seconds

    def initialOffset(self) -> dict:
        return {"before": 0}

    def latestOffset(self) -> dict:
        # whole seconds, since some stores keep no finer times
        return {"before": int(time.time() - self._settle)}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        """Folders with few new objects share a task; one with many is dealt out to several."""
        fs, base = open_store(self._root)
        span, most = (start["before"], end["before"]), (LISTED_PER_TASK, OBJECTS_PER_TASK, BATCH_BYTES)
        shares, together, load, folders = [], [], (0, 0, 0), [base]
        while folders:
            folder = folders.pop()
            files, below = _entries(fs, folder)
            folders += below
            fresh = [f.size for f in files if span[0] <= f.mtime.timestamp() < span[1]]
            name, own = folder[len(base) + 1:], (len(files), len(fresh), sum(fresh))
            if len(fresh) > OBJECTS_PER_TASK:
                parts = -(-len(fresh) // OBJECTS_PER_TASK)
                shares += [Share([name], part, parts, *span) for part in range(parts)]
            elif fresh:
                total = tuple(map(sum, zip(load, own)))
                if together and any(n > limit for n, limit in zip(total, most)):
                    shares.append(Share(together, 0, 1, *span))
                    together, total = [], own
                together.append(name)
                load = total
        return shares + [Share(together, 0, 1, *span)] * bool(together)

    def read(self, share: Share) -> Iterator:
        import pyarrow as pa

        fs, base = open_store(self._root)
        rows, size = [], 0
        for folder in share.folders:
            for f in _entries(fs, f"{base}/{folder}".rstrip("/"))[0]:
                if share.begin <= f.mtime.timestamp() < share.end and zlib.crc32(f.base_name.encode()) % share.parts == share.part:
                    with fs.open_input_stream(f.path, compression=None) as stream:
                        text = stream.read().decode("utf-8", "replace")
                    rows.append((f.path[len(base) + 1:], f.mtime, text))
                    size += len(text)
                if size > BATCH_BYTES:
                    yield _batch(pa, rows)
                    rows, size = [], 0
        if rows:
            yield _batch(pa, rows)

    def commit(self, end: dict) -> None:
        """Nothing is kept besides the offset."""


def _entries(fs, folder: str) -> tuple[list, list[str]]:
    """Files of a folder and the paths of its folders, without hidden ones; none if it does not exist."""
    import pyarrow.fs as pafs

    found = [f for f in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)) if f.base_name[0] not in "._"]
    return [f for f in found if f.type == pafs.FileType.File], [f.path for f in found if f.type == pafs.FileType.Directory]


def _batch(pa, rows: list[tuple]):
    keys, times, texts = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(times, pa.timestamp("us", "UTC")), pa.array(texts, pa.string())],
                                      ["key", "event_time", "text"])


def stream_objects(spark: SparkSession, path: str, settle_seconds: float = 60) -> DataFrame:
    """One row for each object written below ``path``, again whenever it is rewritten: ``key`` (relative
    path), ``event_time`` (when it was last written) and its whole UTF-8 ``text``.

    An object is read once the second in which it was written is over and ``settle_seconds`` have
    passed.  The delay must cover what clocks differ by and how long a store takes to show an object
    after the time it states.  Bytes that are not UTF-8 are replaced.
    """
    spark.dataSource.register(ArrivingObjects)
    return spark.readStream.format("arriving_objects").option("settle_seconds", settle_seconds).load(path)
